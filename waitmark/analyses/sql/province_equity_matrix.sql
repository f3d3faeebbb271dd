WITH provinces AS (
    SELECT province_code,
           round(avg(p90_wait_days * 10) FILTER (urban_rural = 'Urban')) AS urban,
           round(avg(p90_wait_days * 10) FILTER (urban_rural = 'Rural')) AS rural
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
    GROUP BY ALL
)
SELECT province_code, urban / 10 AS urban_avg_p90, rural / 10 AS rural_avg_p90, (rural - urban) / 10 AS gap_days
FROM provinces
