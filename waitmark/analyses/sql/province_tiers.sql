WITH provinces AS (
    SELECT province_code, province_name,
           round(avg(p90_wait_days * 10))::BIGINT AS wait_tenths,
           round(avg(pct_within_benchmark * 10))::BIGINT AS pct_tenths,
           sum(patient_count)::BIGINT AS total_patients, count(DISTINCT hospital_id) AS hospital_count
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
    GROUP BY ALL
), compared AS (
    SELECT *, avg(wait_tenths) OVER () AS national_wait, avg(pct_tenths) OVER () AS national_pct FROM provinces
)
SELECT province_code, province_name, wait_tenths / 10 AS avg_p90_wait, pct_tenths / 10 AS avg_benchmark_pct,
       total_patients, hospital_count,
       national_wait / 10 AS national_avg_p90, national_pct / 10 AS national_avg_benchmark_pct,
       round(wait_tenths - national_wait)::BIGINT / 10 AS days_vs_national_avg,
       CASE WHEN pct_tenths - national_pct >= 50 THEN 'Top Performer'
            WHEN pct_tenths - national_pct >= -20 THEN 'On Par'
            WHEN pct_tenths - national_pct >= -100 THEN 'Below Average'
            ELSE 'Needs Attention' END AS performance_tier
FROM compared
