WITH numbers AS (
    FROM (SELECT COLUMNS(* EXCLUDE data_completeness)::DOUBLE FROM fact_wait_times)
    UNPIVOT (number FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(number) AS value_count, avg(number) AS mean_value, stddev_samp(number) AS std_value,
       min(number) AS min_value, quantile_cont(number, 0.25) AS q1_value, median(number) AS median_value,
       quantile_cont(number, 0.75) AS q3_value, max(number) AS max_value
FROM duckdb_columns() LEFT JOIN numbers USING (column_name)
WHERE table_name = 'fact_wait_times' AND data_type != 'VARCHAR'
GROUP BY ALL
