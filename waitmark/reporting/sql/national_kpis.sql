SELECT sum(patient_count)::BIGINT AS total_volume, round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_benchmark_pct, count(DISTINCT hospital_id) AS total_hospitals
FROM fact_wait_times
