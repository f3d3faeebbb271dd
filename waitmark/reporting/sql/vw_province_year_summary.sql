SELECT province_code, province_name, dim_periods.fiscal_year, fiscal_year_label, is_covid_period, is_post_covid,
       count(DISTINCT hospital_id) AS reporting_hospitals, sum(patient_count)::BIGINT AS total_patients,
       round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait_days,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_benchmark_pct,
       round(sum(total_budget_cad) / (count(total_budget_cad) * 10000)) / 100 AS avg_budget_millions,
       sum(nursing_fte)::BIGINT AS total_nursing_fte, sum(physician_fte)::BIGINT AS total_physician_fte
FROM fact_wait_times
JOIN dim_hospitals USING (hospital_id)
JOIN dim_periods USING (period_id)
LEFT JOIN fact_financials USING (hospital_id, period_id)
GROUP BY ALL
