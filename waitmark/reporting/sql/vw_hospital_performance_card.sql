WITH totals AS (
    SELECT hospital_id, count(DISTINCT procedure_id) AS procedures, sum(patient_count)::BIGINT AS patients,
           avg(pct_within_benchmark * 10) AS pct,
           count(tenths) AS n, sum(tenths) AS total, sum(tenths * tenths) AS squares
    FROM (SELECT *, (p90_wait_days * 10)::BIGINT AS tenths FROM fact_wait_times)
    GROUP BY ALL
)
SELECT dim_hospitals.* EXCLUDE (established_year), procedures AS procedures_offered, patients AS total_patients_10yr,
       round(total / n) / 10 AS avg_p90_wait_days, round(pct) / 10 AS avg_benchmark_pct,
       if(n > 1, round(sqrt((n * squares - total * total) / (n * (n - 1)))) / 10, NULL) AS wait_time_variability,
       CASE WHEN pct >= 900 THEN 'A — Excellent' WHEN pct >= 800 THEN 'B — Good' WHEN pct >= 700 THEN 'C — Average'
            WHEN pct >= 600 THEN 'D — Below Average' ELSE 'F — Critical' END AS performance_grade
FROM dim_hospitals JOIN totals USING (hospital_id)
