SELECT DISTINCT hospital_id, hospital_name
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
WHERE p90_wait_days > 300
