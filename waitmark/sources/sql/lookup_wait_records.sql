WITH records AS (
    SELECT fact_wait_times.*, hospital_name, province_code
    FROM fact_wait_times LEFT JOIN dim_hospitals USING (hospital_id)
), latest AS (
    SELECT record_id FROM wait_submissions QUALIFY received_at::DATE = max(received_at::DATE) OVER ()
)
SELECT 'record' AS lookup, * FROM records SEMI JOIN latest USING (record_id)
UNION ALL
SELECT 'hospital', * FROM records WHERE hospital_id = (SELECT max(hospital_id) FROM records)
UNION ALL
SELECT 'province', * FROM records WHERE province_code = 'ON'
