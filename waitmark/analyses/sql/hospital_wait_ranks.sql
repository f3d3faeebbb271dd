WITH waits AS (
    SELECT hospital_id, hospital_name, province_code, round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
    WHERE code = 'HIP_REP'
    GROUP BY ALL
)
SELECT *, rank() OVER province AS rank_in_province, dense_rank() OVER province AS dense_rank_in_province,
       row_number() OVER (PARTITION BY province_code ORDER BY avg_p90_wait DESC NULLS FIRST, hospital_id)
           AS row_num_in_province,
       rank() OVER (ORDER BY avg_p90_wait DESC NULLS FIRST) AS national_rank
FROM waits
WINDOW province AS (PARTITION BY province_code ORDER BY avg_p90_wait DESC NULLS FIRST)
