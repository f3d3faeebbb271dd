SELECT *, p90_wait_days >= 200.5 AS over_when_rounded FROM fact_wait_times WHERE p90_wait_days > 200
