SELECT province_code, province_name, count(*) AS total_records,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_benchmark_pct,
       count(*) FILTER (pct_within_benchmark < 70) AS records_below_70pct,
       round(1000 * records_below_70pct / total_records) / 10 AS pct_records_below_threshold
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
GROUP BY province_code, province_name
HAVING sum(pct_within_benchmark) < 85 * count(pct_within_benchmark)
