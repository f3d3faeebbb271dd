SELECT procedure_id, name AS procedure_name, category, benchmark_90_days,
       round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait,
       round(avg((p90_wait_days - benchmark_90_days) * 10))::BIGINT / 10 AS avg_days_over_benchmark,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_pct_within_benchmark,
       sum(patient_count)::BIGINT AS total_patients
FROM fact_wait_times JOIN dim_procedures USING (procedure_id)
GROUP BY ALL
