SELECT province_name AS province, round(avg(pct_within_benchmark * 10)) / 10 AS benchmark_pct
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
GROUP BY ALL
