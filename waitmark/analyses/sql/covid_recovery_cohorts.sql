WITH hospitals AS (
    SELECT hospital_id, province_code,
           round(avg(pct_within_benchmark * 10) FILTER (fiscal_year BETWEEN 2017 AND 2019))::BIGINT AS baseline,
           round(avg(pct_within_benchmark * 10) FILTER (is_covid_period))::BIGINT AS pandemic,
           round(avg(pct_within_benchmark * 10) FILTER (is_post_covid))::BIGINT AS recovery
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_periods USING (period_id)
    GROUP BY ALL
    HAVING bool_or(fiscal_year BETWEEN 2017 AND 2019) AND bool_or(is_covid_period) AND bool_or(is_post_covid)
)
SELECT CASE WHEN recovery - baseline >= 0 THEN 'Full Recovery' WHEN recovery - baseline >= -50 THEN 'Near Recovery'
            ELSE 'Still Lagging' END AS recovery_status,
       count(*) AS hospital_count,
       round(avg(baseline)) / 10 AS avg_pre_covid,
       round(avg(pandemic)) / 10 AS avg_during_covid,
       round(avg(recovery)) / 10 AS avg_post_covid,
       round(avg(pandemic - baseline))::BIGINT / 10 AS avg_covid_drop_pts,
       round(avg(recovery - baseline))::BIGINT / 10 AS avg_net_recovery_pts,
       array_to_string(list_sort(list(DISTINCT province_code)), ', ') AS provinces_in_cohort
FROM hospitals
GROUP BY ALL
