WITH years AS (
    SELECT fiscal_year, fiscal_year_label, sum(patient_count)::BIGINT AS annual_patients
    FROM fact_wait_times JOIN dim_periods USING (period_id)
    GROUP BY ALL
)
SELECT *, (sum(annual_patients) OVER (ORDER BY fiscal_year))::BIGINT AS cumulative_patients,
       round(10000 * annual_patients / nullif(sum(annual_patients) OVER (), 0)) / 100 AS pct_of_decade_total
FROM years
