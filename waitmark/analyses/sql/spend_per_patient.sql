WITH lines AS (
    SELECT hospital_name, province_code, hospital_type, fiscal_year_label, total_budget_cad, actual_spend_cad,
           sum(patient_count)::BIGINT AS patients_treated
    FROM fact_financials
    JOIN dim_hospitals USING (hospital_id)
    JOIN dim_periods USING (period_id)
    LEFT JOIN fact_wait_times USING (hospital_id, period_id)
    GROUP BY ALL
)
SELECT *, round(actual_spend_cad / nullif(patients_treated, 0))::BIGINT AS spend_per_patient_cad,
       round(10000 * (actual_spend_cad::HUGEINT - total_budget_cad) / nullif(total_budget_cad, 0))::HUGEINT / 100
           AS budget_variance_pct,
       if(actual_spend_cad > total_budget_cad, 'Over Budget', 'Within Budget') AS budget_status
FROM lines
ORDER BY spend_per_patient_cad DESC, hospital_name, province_code, hospital_type, fiscal_year_label,
         total_budget_cad, actual_spend_cad
LIMIT 50
