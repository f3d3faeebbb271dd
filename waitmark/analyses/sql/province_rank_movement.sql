WITH years AS (
    SELECT province_code, fiscal_year, round(avg(pct_within_benchmark * 10)) AS tenths
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_periods USING (period_id)
    WHERE pct_within_benchmark IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY fiscal_year ORDER BY tenths DESC))::INT AS year_rank FROM years
), moved AS (
    SELECT province_code, fiscal_year, tenths / 10 AS benchmark_pct, year_rank,
           (tenths - lag(tenths) OVER own_years) / 10 AS pct_change,
           lag(year_rank) OVER own_years - year_rank AS rank_change
    FROM ranked
    WINDOW own_years AS (PARTITION BY province_code ORDER BY fiscal_year)
)
SELECT *, CASE WHEN rank_change > 0 THEN 'up' WHEN rank_change < 0 THEN 'down' WHEN rank_change = 0 THEN 'same' END
           AS direction
FROM moved
