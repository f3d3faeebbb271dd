SELECT 1 AS position, 'All' AS choice
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY category))::INT, category
FROM (SELECT DISTINCT category FROM fact_wait_times JOIN dim_procedures USING (procedure_id))
