WITH RECURSIVE passes AS (
    SELECT 0 AS done, hospital_id, procedure_id, period_id, ln(p90_wait_days) AS y, 0::DOUBLE AS hospital_effect
    FROM fact_wait_times
    WHERE p90_wait_days > 0
    UNION ALL
    SELECT done + 1, hospital_id, procedure_id, period_id, y, avg(y - cell_effect) OVER (PARTITION BY hospital_id)
    FROM (SELECT *, avg(y - hospital_effect) OVER (PARTITION BY procedure_id, period_id) AS cell_effect FROM passes)
    WHERE done < 10
)
SELECT hospital_id, count(*) AS record_count, exp(avg(y)) AS geometric_mean_p90, exp(max(hospital_effect)) AS wait_index
FROM passes
WHERE done = 10
GROUP BY ALL
