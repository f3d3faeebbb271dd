WITH cells AS (
    SELECT province_code, fiscal_year_label, avg(pct_within_benchmark) AS avg_benchmark_pct
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_periods USING (period_id)
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT province_code, unnest((SELECT list(DISTINCT fiscal_year_label) FROM cells)) AS fiscal_year_label
    FROM cells
)
SELECT * FROM grid LEFT JOIN cells USING (province_code, fiscal_year_label)
