SELECT hospital_id, hospital_type, province_code, urban_rural, bed_count,
       sum(patient_count)::BIGINT AS total_patients, avg(pct_within_benchmark) AS avg_benchmark
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
GROUP BY ALL
