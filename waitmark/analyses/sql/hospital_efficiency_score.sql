WITH costs AS (
    SELECT hospital_id, period_id, hospital_type, sum(patient_count)::BIGINT AS patients_treated,
           max(actual_spend_cad) / sum(patient_count) AS spend_per_patient
    FROM fact_financials JOIN dim_hospitals USING (hospital_id) JOIN fact_wait_times USING (hospital_id, period_id)
    WHERE actual_spend_cad > 0
    GROUP BY ALL
    HAVING sum(patient_count) > 0
)
SELECT *, median(spend_per_patient) OVER (PARTITION BY hospital_type, period_id) AS peer_median,
       100 * peer_median / spend_per_patient AS efficiency_score
FROM costs
