WITH cells AS (
    SELECT 'raw_wait_times' AS table_name, line_no, name, value
    FROM (UNPIVOT raw_wait_times ON hospital_id, procedure_id, period_id)
    UNION ALL SELECT 'raw_financials', line_no, name, value FROM (UNPIVOT raw_financials ON hospital_id, period_id)
    UNION ALL SELECT 'dimension', line_no, 'hospital_id', hospital_id FROM raw_hospitals
    UNION ALL SELECT 'dimension', line_no, 'procedure_id', procedure_id FROM raw_procedures
    UNION ALL SELECT 'dimension', line_no, 'period_id', period_id FROM raw_periods
), ids AS (
    SELECT table_name, line_no, name AS column_name,
           try_cast(try_cast(trim(value) AS DECIMAL(38, 0)) AS BIGINT) AS unknown_id
    FROM cells
    WHERE regexp_full_match(value, ' *[+-]?[0-9]+(\.[0-9]+)? *')
)
SELECT *
FROM (FROM ids WHERE table_name != 'dimension' AND unknown_id IS NOT NULL)
ANTI JOIN (FROM ids WHERE table_name = 'dimension') USING (column_name, unknown_id)
