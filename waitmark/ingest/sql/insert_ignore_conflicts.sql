SELECT *, NULL::BIGINT AS submission_id FROM fact_wait_times
UNION ALL BY NAME
SELECT wait_submissions.* EXCLUDE (submitted_at, received_at)
FROM wait_submissions
SEMI JOIN dim_hospitals USING (hospital_id)
SEMI JOIN dim_procedures USING (procedure_id)
SEMI JOIN dim_periods USING (period_id)
ANTI JOIN fact_wait_times USING (record_id)
WHERE record_id IS NOT NULL AND patient_count >= 0 AND coalesce(pct_within_benchmark, 0) BETWEEN 0 AND 100
  AND coalesce(length(data_completeness), 0) <= 10
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at, submission_id) = 1
