SELECT urban_rural, name AS procedure_name, round(avg(p90_wait_days * 10)) / 10 AS avg_p90
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
GROUP BY ALL
