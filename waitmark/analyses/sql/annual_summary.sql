SELECT fiscal_year, fiscal_year_label, is_covid_period, count(DISTINCT hospital_id) AS reporting_hospitals,
       sum(patient_count)::BIGINT AS total_patients,
       round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait_days,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_pct_within_benchmark
FROM fact_wait_times JOIN dim_periods USING (period_id)
GROUP BY ALL
