SELECT hospital_id, hospital_name, province_code, hospital_type, urban_rural, bed_count,
       sum(patient_count)::BIGINT AS total_patients_all_years,
       count(DISTINCT procedure_id) AS procedures_offered, count(DISTINCT period_id) AS years_reporting,
       round(avg(p90_wait_days * 10)) / 10 AS overall_avg_p90,
       round(avg(tenths)) / 10 AS overall_benchmark_pct,
       count(*) FILTER (tenths >= 900) AS records_met_benchmark,
       count(*) FILTER (tenths BETWEEN 700 AND 899) AS records_near_miss,
       count(*) FILTER (tenths < 700) AS records_missed_benchmark,
       CASE WHEN avg(tenths) >= 900 THEN 'A' WHEN avg(tenths) >= 800 THEN 'B'
            WHEN avg(tenths) >= 700 THEN 'C' WHEN avg(tenths) >= 600 THEN 'D' ELSE 'F' END AS performance_grade
FROM (SELECT *, pct_within_benchmark * 10 AS tenths FROM fact_wait_times) JOIN dim_hospitals USING (hospital_id)
GROUP BY ALL
