WITH latest AS (
    SELECT *
    FROM wait_submissions
    JOIN dim_hospitals USING (hospital_id)
    JOIN dim_procedures USING (procedure_id)
    JOIN dim_periods USING (period_id)
    WHERE record_id IS NOT NULL AND patient_count >= 0 AND coalesce(pct_within_benchmark, 0) BETWEEN 0 AND 100
      AND coalesce(length(data_completeness), 0) <= 10
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY coalesce(submitted_at, received_at) DESC, submission_id DESC) = 1
)
SELECT province_code, fiscal_year, count(*) AS record_count, sum(patient_count)::BIGINT AS total_patients,
       round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_benchmark_pct
FROM latest
GROUP BY ALL
