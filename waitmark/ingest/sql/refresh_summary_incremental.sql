WITH added AS (
    SELECT *
    FROM wait_submissions
    SEMI JOIN dim_hospitals USING (hospital_id)
    SEMI JOIN dim_procedures USING (procedure_id)
    SEMI JOIN dim_periods USING (period_id)
    ANTI JOIN fact_wait_times USING (record_id)
    WHERE record_id IS NOT NULL AND patient_count >= 0 AND coalesce(pct_within_benchmark, 0) BETWEEN 0 AND 100
      AND coalesce(length(data_completeness), 0) <= 10
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at, submission_id) = 1
)
SELECT province_code, fiscal_year, count(*) AS record_count, count(DISTINCT hospital_id) AS reporting_hospitals,
       sum(patient_count)::BIGINT AS total_patients, round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait_days,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_benchmark_pct
FROM (SELECT * FROM fact_wait_times UNION ALL BY NAME SELECT * FROM added)
JOIN dim_hospitals USING (hospital_id)
JOIN dim_periods USING (period_id)
GROUP BY ALL
