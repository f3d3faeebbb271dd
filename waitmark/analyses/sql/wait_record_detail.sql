SELECT record_id, hospital_name, province_code, hospital_type, urban_rural, name AS procedure_name,
       category AS procedure_category, benchmark_90_days, fiscal_year_label, is_covid_period,
       patient_count, p90_wait_days, pct_within_benchmark,
       if(pct_within_benchmark >= 90, 'Met', if(pct_within_benchmark >= 70, 'Near-Miss', 'Missed')) AS benchmark_status
FROM fact_wait_times
JOIN dim_hospitals USING (hospital_id)
JOIN dim_procedures USING (procedure_id)
JOIN dim_periods USING (period_id)
