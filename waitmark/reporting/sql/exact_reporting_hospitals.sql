SELECT province_code,
       ['both', 'year', 'category', 'none'][grouping(fiscal_year, category) + 1] AS sliced_by,
       CASE WHEN grouping(fiscal_year) = 0 THEN fiscal_year::VARCHAR ELSE 'All' END AS year_choice,
       CASE WHEN grouping(category) = 0 THEN category ELSE 'All' END AS category_choice,
       count(DISTINCT hospital_id) AS reporting_hospitals
FROM fact_wait_times
JOIN dim_hospitals USING (hospital_id)
JOIN dim_procedures USING (procedure_id)
JOIN dim_periods USING (period_id)
GROUP BY province_code, CUBE (fiscal_year, category)
