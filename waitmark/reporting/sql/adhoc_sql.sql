WITH cards AS (
    SELECT hospital_id, avg(pct_within_benchmark * 10) AS pct
    FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
    GROUP BY ALL
), urgent AS (
    SELECT hospital_id, period_id, sum(patient_count) AS patients
    FROM fact_wait_times JOIN dim_procedures USING (procedure_id)
    WHERE complexity = 'urgent'
    GROUP BY ALL
)
SELECT dim_periods.fiscal_year,
       CASE WHEN pct >= 900 THEN 'A — Excellent' WHEN pct >= 800 THEN 'B — Good' WHEN pct >= 700 THEN 'C — Average'
            WHEN pct >= 600 THEN 'D — Below Average' ELSE 'F — Critical' END AS performance_grade,
       count(*) AS hospitals, sum(patients)::BIGINT AS urgent_patients, sum(or_rooms)::BIGINT AS operating_rooms
FROM urgent
JOIN cards USING (hospital_id)
JOIN dim_periods USING (period_id)
LEFT JOIN fact_financials USING (hospital_id, period_id)
GROUP BY ALL
