WITH cells AS (
    SELECT 'raw_periods' AS table_name, 'period_id' AS key_name, [period_id] AS parts, line_no FROM raw_periods
    UNION ALL SELECT 'raw_periods', 'fiscal_year', [fiscal_year], line_no FROM raw_periods
    UNION ALL SELECT 'raw_procedures', 'procedure_id', [procedure_id], line_no FROM raw_procedures
    UNION ALL SELECT 'raw_hospitals', 'hospital_id', [hospital_id], line_no FROM raw_hospitals
    UNION ALL SELECT 'raw_wait_times', 'record_id', [record_id], line_no FROM raw_wait_times
    UNION ALL SELECT 'raw_financials', 'hospital_id,period_id', [hospital_id, period_id], line_no FROM raw_financials
), numbers AS (
    SELECT *, [try_cast(try_cast(regexp_extract(part, '-?[0-9]+(\.[0-9])?') AS DECIMAL(38, 0)) AS BIGINT)
               FOR part IN parts IF regexp_full_match(part, ' *[+-]?[0-9]+(\.[0-9]+)? *')] AS ids
    FROM cells
), keys AS (
    SELECT table_name, key_name, array_to_string(ids, ',') AS key_value, line_no
    FROM numbers
    WHERE list_count(ids) = len(parts) AND (key_name != 'fiscal_year' OR ids[1] BETWEEN -32768 AND 32767)
    UNION ALL
    SELECT 'raw_procedures', 'code', code, line_no
    FROM raw_procedures
    WHERE code NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') AND length(code) <= 20
)
SELECT table_name, key_name, key_value, count(*) AS row_count,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM keys
GROUP BY ALL
HAVING count(*) > 1
