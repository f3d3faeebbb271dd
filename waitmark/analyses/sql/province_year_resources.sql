WITH years AS (
    SELECT province_code, dim_periods.fiscal_year, count(filed) AS hospitals_with_financials,
           sum(total_budget_cad)::BIGINT AS total_budget_cad, sum(actual_spend_cad)::BIGINT AS total_spend_cad,
           sum(nursing_fte)::BIGINT AS total_nursing_fte, sum(physician_fte)::BIGINT AS total_physician_fte,
           sum(patient_count)::BIGINT AS total_patients
    FROM (SELECT *, true AS filed FROM fact_financials UNION ALL BY NAME SELECT * FROM fact_wait_times)
    JOIN dim_hospitals USING (hospital_id)
    JOIN dim_periods USING (period_id)
    GROUP BY ALL
)
SELECT years.*,
       round(10000 * (years.total_spend_cad::HUGEINT - previous.total_spend_cad) / previous.total_spend_cad)::HUGEINT
           / 100 AS spend_growth_pct
FROM years
LEFT JOIN years AS previous
    ON previous.province_code = years.province_code AND previous.fiscal_year = years.fiscal_year - 1
    AND previous.total_spend_cad > 0
