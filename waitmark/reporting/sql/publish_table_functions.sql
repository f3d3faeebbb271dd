WITH records AS (
    FROM fact_wait_times
    JOIN dim_hospitals USING (hospital_id)
    JOIN dim_procedures USING (procedure_id)
    JOIN dim_periods USING (period_id)
), trials AS (
    SELECT filtered_by, sum(patient_count)::BIGINT AS total_patients,
           count(DISTINCT province_code) AS province_comparison,
           count(DISTINCT (procedure_id, urban_rural)) FILTER (procedure_id IS NOT NULL) AS procedure_comparison,
           count(DISTINCT hospital_id) AS hospital_comparison
    FROM (VALUES ('nothing'), ('year and category')) AS choices(filtered_by)
    LEFT JOIN records ON filtered_by = 'nothing' OR (fiscal_year = 2020 AND category = 'Cardiac')
    GROUP BY filtered_by
)
SELECT function_name, filtered_by, "rows", total_patients
FROM trials UNPIVOT ("rows" FOR function_name IN (province_comparison, procedure_comparison, hospital_comparison))
