WITH records AS (
    SELECT *, unnest(['none', 'year', 'category', 'both']) AS sliced_by
    FROM fact_wait_times
    JOIN dim_hospitals USING (hospital_id)
    JOIN dim_procedures USING (procedure_id)
    JOIN dim_periods USING (period_id)
)
SELECT province_code, sliced_by,
       if(sliced_by IN ('year', 'both'), fiscal_year::VARCHAR, 'All') AS year_choice,
       if(sliced_by IN ('category', 'both'), category, 'All') AS category_choice,
       round(avg(p90_wait_days * 10)) / 10 AS avg_p90, round(avg(pct_within_benchmark * 10)) / 10 AS benchmark_pct,
       sum(patient_count)::BIGINT AS total_vol
FROM records
GROUP BY ALL
