SELECT province_code, procedure_id, name AS procedure_name, count(*) AS record_count,
       sum(patient_count)::BIGINT AS total_patients,
       round(avg(p90_wait_days * 10)) / 10 AS avg_p90_days,
       benchmark_90_days AS target_days,
       round(sum((p90_wait_days - benchmark_90_days) * 1000) / (count(p90_wait_days) * benchmark_90_days))::BIGINT / 10
           AS pct_over_benchmark,
       round(avg(pct_within_benchmark * 10)) / 10 AS pct_patients_within_target
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
WHERE benchmark_90_days != 0
GROUP BY province_code, procedure_id, name, benchmark_90_days
ORDER BY pct_over_benchmark DESC NULLS FIRST, province_code, procedure_id
LIMIT 30
