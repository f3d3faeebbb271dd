WITH years AS (
    SELECT unnest(generate_series(2014, greatest(max(fiscal_year), 2023))) AS starts FROM fact_financials
)
SELECT starts - 2013 AS period_id, starts::INT AS fiscal_year,
       starts || '-' || right((starts + 1)::VARCHAR, 2) AS fiscal_year_label,
       starts IN (2020, 2021) AS is_covid_period, starts IN (2022, 2023) AS is_post_covid
FROM years
