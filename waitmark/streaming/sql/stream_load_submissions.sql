WITH judged AS (
    SELECT DISTINCT submission_id, record_id, received_at,
           coalesce(record_id IS NOT NULL AND patient_count >= 0 AND coalesce(pct_within_benchmark, 0) BETWEEN 0 AND 100
               AND coalesce(length(data_completeness), 0) <= 10
               AND hospital_id IN (SELECT hospital_id FROM dim_hospitals)
               AND procedure_id IN (SELECT procedure_id FROM dim_procedures)
               AND period_id IN (SELECT period_id FROM dim_periods), false) AS is_valid
    FROM wait_submissions
)
SELECT submission_id, record_id,
       CASE WHEN NOT is_valid THEN 'rejected'
            WHEN record_id IN (SELECT record_id FROM fact_wait_times) THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY is_valid, record_id ORDER BY received_at, submission_id) = 1
                THEN 'loaded'
            ELSE 'duplicate' END AS outcome
FROM judged
