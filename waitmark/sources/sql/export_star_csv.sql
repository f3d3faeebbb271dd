WITH cells AS (
    SELECT 'dim_periods' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_periods) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_procedures', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_procedures) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_hospitals', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_hospitals) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_wait_times', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_wait_times) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_financials', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_financials) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), per_column AS (
    SELECT table_name, column_name, column_index, count(cells.column_name) AS size,
           count(cells.column_name) FILTER (coalesce(cell, '') = '') AS empty,
           sum(length(cell)) FILTER (data_type = 'VARCHAR') AS text_length
    FROM duckdb_columns() LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('dim_periods', 'dim_procedures', 'dim_hospitals', 'fact_wait_times', 'fact_financials')
    GROUP BY ALL
)
SELECT table_name, string_agg(column_name, ',' ORDER BY column_index) AS header, max(size) AS row_count,
       sum(empty)::BIGINT AS empty_cells, coalesce(sum(text_length), 0)::BIGINT AS text_length, 0::BIGINT AS rows_lost
FROM per_column
GROUP BY table_name
