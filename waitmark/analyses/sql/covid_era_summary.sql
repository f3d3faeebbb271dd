SELECT is_covid_period, is_post_covid,
       if(is_covid_period, 'During COVID (2020-21)', if(is_post_covid, 'Post-COVID (2022-23)', 'Pre-COVID (2014-19)'))
           AS era,
       round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait_days,
       round(avg(pct_within_benchmark * 10)) / 10 AS avg_pct_within_benchmark,
       sum(patient_count)::BIGINT AS total_patients, count(DISTINCT hospital_id) AS hospitals_reporting
FROM fact_wait_times JOIN dim_periods USING (period_id)
GROUP BY ALL
