SELECT province_code, round(avg(p90_wait_days * 10)) / 10 AS avg_p90
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
WHERE province_code = 'ON'
GROUP BY ALL
