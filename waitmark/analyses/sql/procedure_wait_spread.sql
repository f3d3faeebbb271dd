WITH spreads AS (
    SELECT procedure_id, count(*) AS observations, avg(p90_wait_days * 10) AS mean_tenths,
           quantile_cont((p90_wait_days * 10)::DOUBLE, [0, 0.25, 0.5, 0.75, 0.9, 1])::DECIMAL(18, 2)[] AS tenths
    FROM fact_wait_times
    GROUP BY ALL
)
SELECT procedure_id, name AS procedure_name, category, benchmark_90_days,
       tenths[1] / 10 AS min_p90, round(tenths[2]) / 10 AS q1_p90, round(tenths[3]) / 10 AS median_p90,
       round(mean_tenths) / 10 AS mean_p90, round(tenths[4]) / 10 AS q3_p90, round(tenths[5]) / 10 AS p90_of_p90,
       tenths[6] / 10 AS max_p90, round(tenths[4] - tenths[2]) / 10 AS iqr_days, observations
FROM spreads JOIN dim_procedures USING (procedure_id)
