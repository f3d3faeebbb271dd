WITH reports AS (
    SELECT DISTINCT province_code, fiscal_year, hospital_id
    FROM fact_wait_times
    JOIN dim_hospitals USING (hospital_id)
    JOIN dim_procedures USING (procedure_id)
    JOIN dim_periods USING (period_id)
), years AS (
    SELECT now.province_code, now.fiscal_year, count(*) AS reporting_hospitals, count(earlier.hospital_id) AS continuing
    FROM reports AS now
    LEFT JOIN reports AS earlier ON earlier.hospital_id = now.hospital_id AND earlier.fiscal_year = now.fiscal_year - 1
    GROUP BY ALL
)
SELECT now.*, now.reporting_hospitals - now.continuing AS started,
       coalesce(earlier.reporting_hospitals, 0) - now.continuing AS stopped,
       round(1000 * now.continuing / earlier.reporting_hospitals) / 10 AS retention_pct
FROM years AS now
LEFT JOIN years AS earlier ON earlier.province_code = now.province_code AND earlier.fiscal_year = now.fiscal_year - 1
