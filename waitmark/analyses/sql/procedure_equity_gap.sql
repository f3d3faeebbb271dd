SELECT name AS procedure_name,
       avg(p90_wait_days) FILTER (urban_rural = 'Urban') AS urban_avg_p90,
       avg(p90_wait_days) FILTER (urban_rural = 'Rural') AS rural_avg_p90,
       rural_avg_p90 - urban_avg_p90 AS gap_days
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
GROUP BY name
HAVING count(DISTINCT urban_rural) = 2
