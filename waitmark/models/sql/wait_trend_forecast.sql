WITH points AS (
    SELECT hospital_id, procedure_id, fiscal_year - 2000 AS x, avg(p90_wait_days) AS y
    FROM fact_wait_times JOIN dim_periods USING (period_id)
    WHERE p90_wait_days IS NOT NULL AND NOT is_covid_period
    GROUP BY ALL
)
SELECT hospital_id, procedure_id, count(*)::INT AS years_used, regr_slope(y, x) AS slope_days_per_year,
       max(x) + 2001 AS forecast_year,
       greatest(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1), 0) AS forecast_p90
FROM points
GROUP BY hospital_id, procedure_id
HAVING count(*) >= 3
