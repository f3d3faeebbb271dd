WITH waits AS (
    SELECT name, (p90_wait_days * 10)::DOUBLE AS tenths
    FROM fact_wait_times JOIN dim_procedures USING (procedure_id)
    WHERE p90_wait_days IS NOT NULL
), boxes AS (
    SELECT name, quantile_cont(tenths, 0.25) AS q1, median(tenths) AS q2, quantile_cont(tenths, 0.75) AS q3,
           1.5 * (q3 - q1) AS reach
    FROM waits
    GROUP BY name
), targets AS (
    SELECT name, arg_max(benchmark_90_days, procedure_id) AS target_days FROM dim_procedures GROUP BY name
)
SELECT name AS procedure_name, count(*) AS observations, q1 / 10 AS q1_p90, q2 / 10 AS median_p90, q3 / 10 AS q3_p90,
       least(q1, min(tenths) FILTER (tenths >= q1 - reach)) / 10 AS whisker_low,
       greatest(q3, max(tenths) FILTER (tenths <= q3 + reach)) / 10 AS whisker_high,
       count(*) FILTER (tenths < q1 - reach OR tenths > q3 + reach) AS outlier_count, target_days
FROM waits JOIN boxes USING (name) JOIN targets USING (name)
GROUP BY name, q1, q2, q3, target_days
