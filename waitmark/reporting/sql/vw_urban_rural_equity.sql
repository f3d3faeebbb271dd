SELECT province_code, urban_rural, name AS procedure_name, category, fiscal_year_label,
       round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait_days,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_benchmark_pct,
       sum(patient_count)::BIGINT AS total_patients, count(DISTINCT hospital_id) AS hospital_count
FROM fact_wait_times
JOIN dim_hospitals USING (hospital_id)
JOIN dim_procedures USING (procedure_id)
JOIN dim_periods USING (period_id)
GROUP BY ALL
