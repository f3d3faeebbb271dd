WITH expected AS (
    SELECT hospital_id, province_code, unnest((SELECT list(period_id) FROM dim_periods)) AS period_id FROM dim_hospitals
)
SELECT province_code, fiscal_year, count(DISTINCT hospital_id) AS hospitals_listed,
       count(*) FILTER (record_id IS NULL) AS hospitals_silent,
       count(*) FILTER (data_completeness = 'Complete') AS complete_records,
       count(*) FILTER (data_completeness = 'Partial') AS partial_records,
       count(*) FILTER (data_completeness = 'Estimated') AS estimated_records,
       count(record_id) FILTER (coalesce(data_completeness, '') NOT IN ('Complete', 'Partial', 'Estimated'))
           AS other_records,
       count(record_id) FILTER (p50_wait_days + p90_wait_days + pct_within_benchmark IS NULL)
           AS records_missing_measure,
       count(*) FILTER (p50_wait_days > p90_wait_days) AS records_median_above_p90
FROM expected JOIN dim_periods USING (period_id) LEFT JOIN fact_wait_times USING (hospital_id, period_id)
GROUP BY ALL
