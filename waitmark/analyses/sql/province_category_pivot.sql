WITH records AS (
    SELECT province_code, category, pct_within_benchmark * 10 AS tenths
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
)
SELECT province_code,
       round(avg(tenths) FILTER (category = 'Orthopaedic')) / 10 AS orthopaedic_benchmark_pct,
       round(avg(tenths) FILTER (category = 'Oncology')) / 10 AS oncology_benchmark_pct,
       round(avg(tenths) FILTER (category = 'Cardiac')) / 10 AS cardiac_benchmark_pct,
       round(avg(tenths) FILTER (category = 'Ophthalmology')) / 10 AS ophthalmology_benchmark_pct,
       round(avg(tenths) FILTER (category = 'Diagnostic')) / 10 AS diagnostic_benchmark_pct,
       round(avg(tenths)) / 10 AS overall_benchmark_pct
FROM records
GROUP BY ALL
