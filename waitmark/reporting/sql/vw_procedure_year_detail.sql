SELECT procedure_id, name AS procedure_name, category AS procedure_category, benchmark_90_days,
       province_code, fiscal_year_label, is_covid_period, sum(patient_count)::BIGINT AS total_patients,
       round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait_days,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_benchmark_pct,
       round(sum(p90_wait_days * 1000) / nullif(count(p90_wait_days) * max(benchmark_90_days), 0)) / 10
           AS pct_of_benchmark_target
FROM fact_wait_times
JOIN dim_hospitals USING (hospital_id)
JOIN dim_procedures USING (procedure_id)
JOIN dim_periods USING (period_id)
GROUP BY ALL
