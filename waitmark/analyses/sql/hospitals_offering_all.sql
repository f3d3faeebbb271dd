SELECT hospital_id, hospital_name, province_code, hospital_type, bed_count
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
WHERE code IN ('HIP_REP', 'KNEE_REP')
GROUP BY ALL
HAVING count(DISTINCT code) = 2
