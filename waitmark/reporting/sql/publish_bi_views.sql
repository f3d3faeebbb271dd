WITH placed AS (SELECT * FROM fact_wait_times JOIN dim_hospitals USING (hospital_id))
SELECT 'vw_province_year_summary' AS view_name, count(DISTINCT (province_code, province_name, fiscal_year)) AS "rows"
FROM placed JOIN dim_periods USING (period_id)
UNION ALL
SELECT 'vw_hospital_performance_card', count(DISTINCT hospital_id) FROM placed
UNION ALL
SELECT 'vw_procedure_year_detail', count(DISTINCT (procedure_id, province_code, fiscal_year_label, is_covid_period))
FROM placed JOIN dim_periods USING (period_id) JOIN dim_procedures USING (procedure_id)
UNION ALL
SELECT 'vw_urban_rural_equity', count(DISTINCT (province_code, urban_rural, name, category, fiscal_year_label))
FROM placed JOIN dim_periods USING (period_id) JOIN dim_procedures USING (procedure_id)
