SELECT fact_wait_times.* FROM fact_wait_times JOIN dim_periods USING (period_id) WHERE is_covid_period
