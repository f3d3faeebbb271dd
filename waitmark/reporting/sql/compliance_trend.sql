SELECT fiscal_year, round(avg(pct_within_benchmark * 10)) / 10 AS benchmark_pct
FROM fact_wait_times JOIN dim_periods USING (period_id)
GROUP BY ALL
