WITH pending AS (
    SELECT wait_submissions.* EXCLUDE (submission_id, submitted_at, received_at)
    FROM wait_submissions
    SEMI JOIN dim_hospitals USING (hospital_id)
    SEMI JOIN dim_procedures USING (procedure_id)
    SEMI JOIN dim_periods USING (period_id)
    WHERE record_id IS NOT NULL AND patient_count >= 0 AND coalesce(pct_within_benchmark, 0) BETWEEN 0 AND 100
      AND coalesce(length(data_completeness), 0) <= 10
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY coalesce(submitted_at, received_at) DESC, submission_id DESC) = 1
)
SELECT *, true AS is_pending FROM pending
UNION ALL
SELECT *, false FROM fact_wait_times ANTI JOIN pending USING (record_id)
