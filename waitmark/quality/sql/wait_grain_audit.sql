SELECT hospital_id, procedure_id, period_id, count(*) AS record_count,
       count(DISTINCT (patient_count, p50_wait_days, p90_wait_days, pct_within_benchmark, data_completeness))
           AS distinct_versions,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       (sum(patient_count) - arg_max(patient_count, record_id))::BIGINT AS surplus_patients
FROM fact_wait_times
GROUP BY ALL
HAVING count(*) > 1
