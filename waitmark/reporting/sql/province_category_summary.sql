SELECT province_name AS province, category, round(avg(p90_wait_days * 10)) / 10 AS avg_p90,
       round(avg(pct_within_benchmark * 10)) / 10 AS benchmark_pct, sum(patient_count)::BIGINT AS total_vol
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
GROUP BY ALL
