WITH waits AS (
    SELECT *, (p90_wait_days * 10)::DOUBLE AS tenths FROM fact_wait_times JOIN dim_procedures USING (procedure_id)
), boxes AS (
    SELECT name, quantile_cont(tenths, 0.25) AS q1, quantile_cont(tenths, 0.75) AS q3 FROM waits GROUP BY name
)
SELECT record_id, hospital_id, period_id, name AS procedure_name, p90_wait_days, if(tenths < q1, 'low', 'high') AS side
FROM waits JOIN boxes USING (name)
WHERE tenths < q1 - 1.5 * (q3 - q1) OR tenths > q3 + 1.5 * (q3 - q1)
