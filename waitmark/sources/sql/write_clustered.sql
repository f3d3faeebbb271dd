WITH divided AS (
    SELECT 'fact_wait_times' AS table_name, period_id::VARCHAR AS division, hospital_id FROM fact_wait_times
    UNION ALL SELECT 'fact_financials', period_id::VARCHAR, hospital_id FROM fact_financials
    UNION ALL SELECT 'dim_hospitals', province_code, hospital_id FROM dim_hospitals
)
SELECT table_name, division, count(*) AS row_count, count(DISTINCT hospital_id) AS hospital_count,
       min(hospital_id) AS min_hospital_id, max(hospital_id) AS max_hospital_id
FROM divided
GROUP BY ALL
