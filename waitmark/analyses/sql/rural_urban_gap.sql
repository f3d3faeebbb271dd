WITH pairs AS (
    SELECT province_code, name AS procedure_name,
           round(avg(p90_wait_days * 10) FILTER (urban_rural = 'Urban')) AS urban,
           round(avg(p90_wait_days * 10) FILTER (urban_rural = 'Rural')) AS rural
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
    GROUP BY ALL
)
SELECT province_code, procedure_name, urban / 10 AS urban_avg_p90, rural / 10 AS rural_avg_p90,
       (rural - urban) / 10 AS rural_urban_gap_days
FROM pairs
WHERE rural > urban
ORDER BY rural - urban DESC, province_code, procedure_name
LIMIT 25
