SELECT hospital_name, avg(p90_wait_days) AS avg_p90_raw, round(avg(p90_wait_days * 10)) / 10 AS avg_p90
FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_periods USING (period_id)
WHERE fiscal_year >= 2020 AND province_code IN ('ON', 'QC', 'BC') AND p90_wait_days > 100
GROUP BY ALL
