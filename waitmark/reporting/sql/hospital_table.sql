SELECT hospital_name, province_name AS province, urban_rural, bed_count,
       round(avg(p90_wait_days * 10)) / 10 AS avg_wait_days,
       round(avg(pct_within_benchmark * 10)) / 10 AS benchmark_compliance_pct,
       sum(patient_count)::BIGINT AS total_patients
FROM dim_hospitals LEFT JOIN fact_wait_times USING (hospital_id)
GROUP BY ALL
