WITH figures AS (
    SELECT hospital_id, hospital_name, province_code, hospital_type, sum(patient_count)::BIGINT AS total_patients,
           round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait,
           round(avg(pct_within_benchmark * 10)) / 10 AS avg_benchmark_pct
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
    GROUP BY ALL
    HAVING count(*) >= 20
), tiled AS (
    SELECT *, (ntile(4) OVER (ORDER BY total_patients, hospital_id))::INT AS volume_quartile,
           (ntile(4) OVER (ORDER BY avg_p90_wait NULLS LAST, hospital_id))::INT AS wait_quartile,
           (ntile(4) OVER (ORDER BY avg_benchmark_pct DESC NULLS FIRST, hospital_id))::INT AS performance_quartile
    FROM figures
)
SELECT *, CASE [volume_quartile, performance_quartile]
              WHEN [4, 1] THEN 'High Priority — High Volume, Low Performance'
              WHEN [4, 4] THEN 'Model Hospital — High Volume, High Performance'
              ELSE 'Standard' END AS strategic_classification
FROM tiled
