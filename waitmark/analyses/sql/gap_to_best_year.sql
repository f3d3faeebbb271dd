WITH years AS (
    SELECT province_code, fiscal_year, fiscal_year_label, round(avg(pct_within_benchmark * 10)) AS tenths
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_periods USING (period_id)
    GROUP BY ALL
), bests AS (
    SELECT province_code, if(count(*) = count(tenths), max(tenths), NULL) AS best FROM years GROUP BY ALL
)
SELECT province_code, fiscal_year, fiscal_year_label, tenths / 10 AS avg_benchmark_pct,
       best / 10 AS province_best_ever, (tenths - best) / 10 AS gap_to_best_year
FROM years JOIN bests USING (province_code)
