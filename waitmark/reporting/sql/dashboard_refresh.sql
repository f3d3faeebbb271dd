WITH grouped AS (
    SELECT 'compliance_trend' AS dataset, fiscal_year::VARCHAR AS group_a, '' AS group_b, waits.*
    FROM fact_wait_times AS waits JOIN dim_periods USING (period_id)
    UNION ALL
    SELECT 'province_ranking', province_name, '', waits.*
    FROM fact_wait_times AS waits JOIN dim_hospitals USING (hospital_id)
    UNION ALL
    SELECT 'province_category_summary', province_name, category, waits.*
    FROM fact_wait_times AS waits JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
    UNION ALL
    SELECT 'procedure_vs_target', name, benchmark_90_days::VARCHAR, waits.*
    FROM fact_wait_times AS waits JOIN dim_procedures USING (procedure_id)
    UNION ALL
    SELECT 'urban_rural_waits', urban_rural, name, waits.*
    FROM fact_wait_times AS waits JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
)
SELECT dataset, group_a, group_b, round(avg(p90_wait_days * 10)) / 10 AS avg_p90,
       round(avg(pct_within_benchmark * 10)) / 10 AS benchmark_pct, sum(patient_count)::BIGINT AS total_volume,
       NULL::BIGINT AS total_hospitals
FROM grouped
GROUP BY ALL
UNION ALL
SELECT 'national_kpis', '', '', round(avg(p90_wait_days * 10)) / 10, round(avg(pct_within_benchmark * 10)) / 10,
       sum(patient_count)::BIGINT, count(DISTINCT hospital_id)
FROM fact_wait_times
