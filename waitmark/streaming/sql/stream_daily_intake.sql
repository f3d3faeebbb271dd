SELECT coalesce(submitted_at, received_at)::DATE AS submitted_day, coalesce(province_code, 'unknown') AS province_code,
       count(*) AS submissions, sum(if(patient_count > 0, patient_count, 0))::BIGINT AS patients,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS late_submissions
FROM (SELECT DISTINCT * FROM wait_submissions) LEFT JOIN dim_hospitals USING (hospital_id)
GROUP BY ALL
