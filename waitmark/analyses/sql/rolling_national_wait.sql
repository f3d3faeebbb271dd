WITH years AS (
    SELECT fiscal_year, fiscal_year_label, round(avg(p90_wait_days * 10))::BIGINT AS tenths,
           sum(patient_count) AS patients
    FROM fact_wait_times JOIN dim_periods USING (period_id)
    GROUP BY ALL
)
SELECT fiscal_year, fiscal_year_label, tenths / 10 AS actual_p90_wait,
       round(avg(tenths) OVER (ORDER BY fiscal_year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)) / 10 AS rolling_3yr_avg,
       round(avg(tenths) OVER (ORDER BY fiscal_year)) / 10 AS cumulative_avg,
       (sum(patients) OVER (ORDER BY fiscal_year))::BIGINT AS running_total_patients
FROM years
