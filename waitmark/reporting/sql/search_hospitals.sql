WITH found AS (
    SELECT hospital_id, hospital_name, province_code, bed_count, sum(patient_count)::BIGINT AS total_patients_10yr,
           round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait_days, avg(pct_within_benchmark * 10) AS pct
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
    WHERE contains(lower(hospital_name), 'hôpital')
    GROUP BY ALL
)
SELECT * EXCLUDE (pct), round(pct) / 10 AS avg_benchmark_pct,
       CASE WHEN pct >= 900 THEN 'A — Excellent' WHEN pct >= 800 THEN 'B — Good' WHEN pct >= 700 THEN 'C — Average'
            WHEN pct >= 600 THEN 'D — Below Average' ELSE 'F — Critical' END AS performance_grade
FROM found
