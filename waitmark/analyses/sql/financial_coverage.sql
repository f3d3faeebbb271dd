SELECT hospital_id, hospital_name, province_code, hospital_type, count(period_id) AS financial_records,
       coalesce(round(sum(total_budget_cad) / (count(total_budget_cad) * 10000)) / 100, 0) AS avg_budget_millions,
       CASE WHEN count(period_id) >= 5 THEN 'Complete' WHEN count(period_id) >= 1 THEN 'Partial data'
            ELSE 'No financial data' END AS data_status
FROM dim_hospitals LEFT JOIN fact_financials USING (hospital_id)
GROUP BY ALL
