SELECT procedure_id, hospital_id, name AS procedure_name, sum(patient_count)::BIGINT AS total_patients,
       round(avg(pct_within_benchmark * 10)) / 10 AS benchmark_pct
FROM fact_wait_times JOIN dim_procedures USING (procedure_id)
GROUP BY ALL
