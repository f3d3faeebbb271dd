WITH years AS (
    SELECT hospital_id, fiscal_year, round(avg(p90_wait_days * 10)) AS wait,
           round(avg(pct_within_benchmark * 10)) AS pct
    FROM fact_wait_times JOIN dim_periods USING (period_id)
    GROUP BY ALL
)
SELECT hospital_id, hospital_name, province_code, hospital_type,
       early.wait / 10 AS p90_2014, late.wait / 10 AS p90_2023, (early.wait - late.wait) / 10 AS p90_days_reduced,
       early.pct / 10 AS bench_2014, late.pct / 10 AS bench_2023, (late.pct - early.pct) / 10 AS benchmark_pct_gained,
       CASE WHEN benchmark_pct_gained >= 15 THEN 'Major Improvement'
            WHEN benchmark_pct_gained >= 5 THEN 'Moderate Improvement'
            WHEN benchmark_pct_gained >= 0 THEN 'Stable' ELSE 'Declined' END AS improvement_category
FROM dim_hospitals JOIN years AS early USING (hospital_id) JOIN years AS late USING (hospital_id)
WHERE early.fiscal_year = 2014 AND late.fiscal_year = 2023 AND late.pct - early.pct IS NOT NULL
ORDER BY benchmark_pct_gained DESC, hospital_id
LIMIT 20
