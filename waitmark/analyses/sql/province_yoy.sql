WITH years AS (
    SELECT province_code, fiscal_year, fiscal_year_label, round(avg(p90_wait_days * 10)) AS tenths,
           sum(patient_count)::BIGINT AS total_patients
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_periods USING (period_id)
    GROUP BY ALL
)
SELECT province_code, fiscal_year, fiscal_year_label, tenths / 10 AS avg_p90_wait,
       lag(tenths) OVER own_years / 10 AS prev_year_p90,
       (tenths - lag(tenths) OVER own_years) / 10 AS yoy_change_days,
       lead(tenths) OVER own_years / 10 AS next_year_p90,
       total_patients
FROM years
WINDOW own_years AS (PARTITION BY province_code ORDER BY fiscal_year)
