WITH cells AS (
    SELECT line_no, name AS column_name, value AS cell
    FROM (UNPIVOT raw_hospitals ON hospital_type, urban_rural, bed_count)
    UNION ALL SELECT line_no, name, value FROM (UNPIVOT raw_wait_times ON patient_count, pct_within_benchmark)
    UNION ALL SELECT line_no, 'complexity', complexity FROM raw_procedures
), offences AS (
    SELECT *, if(regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *'),
                 regexp_extract(cell, '-?[0-9]+(\.[0-9]{1,2})?')::DOUBLE, NULL) AS number
    FROM cells
    WHERE cell NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') AND CASE column_name
        WHEN 'complexity' THEN cell NOT IN ('low', 'high', 'urgent')
        WHEN 'hospital_type' THEN cell NOT IN ('Teaching', 'Community', 'Rural', 'Specialty')
        WHEN 'urban_rural' THEN cell NOT IN ('Urban', 'Rural')
        WHEN 'bed_count' THEN number < 0.5
        WHEN 'patient_count' THEN number <= -0.5
        ELSE number <= -0.05 OR number >= 100.05 END
), checks AS (
    SELECT 'raw_procedures' AS table_name, 'complexity' AS column_name, count(*) AS rows_checked FROM raw_procedures
    UNION ALL SELECT 'raw_hospitals', unnest(['hospital_type', 'urban_rural', 'bed_count']), count(*) FROM raw_hospitals
    UNION ALL SELECT 'raw_wait_times', unnest(['patient_count', 'pct_within_benchmark']), count(*) FROM raw_wait_times
)
SELECT checks.*, count(line_no) AS violations, min(line_no) AS first_line_no
FROM checks LEFT JOIN offences USING (column_name)
GROUP BY ALL
