WITH resources AS (
    SELECT hospital_id, period_id,
           unnest(['total_budget_cad', 'actual_spend_cad', 'nursing_fte', 'physician_fte', 'admin_fte', 'or_rooms'])
               AS resource,
           unnest([total_budget_cad, actual_spend_cad, nursing_fte, physician_fte, admin_fte, or_rooms])
               / bed_count AS x
    FROM fact_financials JOIN dim_hospitals USING (hospital_id)
    WHERE bed_count > 0
), outcomes AS (
    SELECT hospital_id, period_id,
           unnest(['p90_wait_days', 'pct_within_benchmark']) AS outcome,
           unnest([sum(p90_wait_days * 10)::BIGINT / count(p90_wait_days),
                   sum(pct_within_benchmark * 10)::BIGINT / count(pct_within_benchmark)]) AS y
    FROM fact_wait_times
    GROUP BY hospital_id, period_id
), ranked AS (
    SELECT fiscal_year, resource, outcome, x, y,
           rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x) AS twice_rank_x,
           rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS twice_rank_y
    FROM resources JOIN outcomes USING (hospital_id, period_id) JOIN dim_periods USING (period_id)
    WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW pair AS (PARTITION BY fiscal_year, resource, outcome)
)
SELECT fiscal_year, resource, outcome, count(*) AS hospitals,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(twice_rank_x, twice_rank_y) END AS rank_correlation
FROM ranked
GROUP BY fiscal_year, resource, outcome
