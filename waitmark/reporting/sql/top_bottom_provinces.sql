WITH provinces AS (
    SELECT province_name AS province, round(avg(pct_within_benchmark * 10)) / 10 AS benchmark_pct
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
    WHERE pct_within_benchmark IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT 'top' AS side, (row_number() OVER (ORDER BY benchmark_pct DESC, province))::INT AS position, * FROM provinces
    UNION ALL
    SELECT 'bottom', (row_number() OVER (ORDER BY benchmark_pct, province))::INT, * FROM provinces
)
SELECT * FROM sides WHERE position <= 5
