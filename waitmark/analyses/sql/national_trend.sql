SELECT fiscal_year, fiscal_year_label, is_covid_period, avg(p90_wait_days) AS avg_p90,
       avg(pct_within_benchmark) AS avg_bench, sum(patient_count)::BIGINT AS total_patients
FROM fact_wait_times JOIN dim_periods USING (period_id)
GROUP BY ALL
