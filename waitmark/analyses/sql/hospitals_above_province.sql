WITH hospitals AS (
    SELECT hospital_id, hospital_name, province_code, hospital_type,
           sum(p90_wait_days * 10)::HUGEINT AS tenths, count(p90_wait_days) AS n
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
    GROUP BY ALL
), compared AS (
    SELECT *, sum(tenths) OVER province AS all_tenths, sum(n) OVER province AS all_n
    FROM hospitals
    WINDOW province AS (PARTITION BY province_code)
)
SELECT hospital_id, hospital_name, province_code, hospital_type,
       round(tenths / n) / 10 AS hospital_avg_p90, round(all_tenths / all_n) / 10 AS provincial_avg_p90,
       round((tenths * all_n - all_tenths * n) / (n * all_n)) / 10 AS days_vs_province_avg
FROM compared
WHERE tenths * all_n > all_tenths * n
ORDER BY days_vs_province_avg DESC, hospital_id
LIMIT 30
