SELECT name AS procedure_name, benchmark_90_days AS target_days, round(avg(p90_wait_days * 10)) / 10 AS actual_p90,
       round(avg(pct_within_benchmark * 10)) / 10 AS benchmark_pct
FROM fact_wait_times JOIN dim_procedures USING (procedure_id)
GROUP BY ALL
