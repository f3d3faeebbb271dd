SELECT * FROM fact_wait_times WHERE p90_wait_days >= 200.5
