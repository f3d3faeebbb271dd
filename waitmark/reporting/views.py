"""The four reporting views.

They are written in SQL because a catalog stores a view as text and expands it on every read, which keeps it
up to date with its source tables. The functions here run the same SQL, so they get the same plan as BI clients.
Means are computed and rounded in integer tenths, as in `functions.measures`.

The yearly and per-hospital views pre-aggregate the records before joining the hospital table. The views by procedure
and year would not benefit, since a hospital has about one record per group. They join first, which needs no shuffle
while the hospital table can be broadcast. Beyond that size, adaptive query execution handles skewed hospitals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitmark.functions.measures import TOTAL_COLUMNS
from waitmark.schema import FINANCIALS, HOSPITALS, PERIODS, PROCEDURES, WAITS
from waitmark.sources.storage import read_table


def _rounded_division_sql(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    return f"(({dividend}) div ({divisor}) + ({dividend}) % ({divisor}) * 2 div ({divisor}))"


WAIT_TOTALS = """count(*) AS records, sum(patient_count) AS patients,
    CAST(sum(p90_wait_days) * 10 AS BIGINT) AS p90_tenths, count(p90_wait_days) AS p90_count,
    CAST(sum(pct_within_benchmark) * 10 AS BIGINT) AS pct_tenths, count(pct_within_benchmark) AS pct_count"""
MERGED_TOTALS = ", ".join(f"sum({total}) AS {total}" for total in TOTAL_COLUMNS)
MEANS = f"""{_rounded_division_sql("p90_tenths", "p90_count")} / 10 AS avg_p90_wait_days,
    {_rounded_division_sql("pct_tenths", "pct_count")} / 10 AS avg_benchmark_pct"""


def build_province_year_summary_sql(
    *, finances_once: bool = False, in_shares: bool = False
) -> str:
    """Build the view's SQL. With `in_shares`, both fact tables must have a `share` column, as in `plans.bucketed`."""
    join_key = (
        "hospital_id, period_id, share" if in_shares else "hospital_id, period_id"
    )
    count_once = "max(int(share = 0))" if in_shares else "max(1)"
    return f"""
    WITH reported AS (
        SELECT {join_key}, {WAIT_TOTALS}, {count_once} AS hospitals, {count_once if finances_once else "count(*)"} AS weight
        FROM {{fact_wait_times}}
        GROUP BY ALL
    ), provinces AS (
        SELECT province_code, province_name, period_id, {MERGED_TOTALS},
               sum(hospitals) AS reporting_hospitals,
               sum(CAST(total_budget_cad AS DECIMAL(19,0)) * weight) AS budget,
               sum(weight) FILTER (WHERE total_budget_cad IS NOT NULL) AS budgets,
               sum(nursing_fte * weight) AS total_nursing_fte,
               sum(physician_fte * weight) AS total_physician_fte
        FROM reported
        LEFT JOIN {{fact_financials}} USING ({join_key})
        JOIN {{dim_hospitals}} USING (hospital_id)
        GROUP BY ALL
    )
    SELECT province_code, province_name, fiscal_year, fiscal_year_label, is_covid_period, is_post_covid,
           reporting_hospitals, patients AS total_patients, {MEANS},
           {_rounded_division_sql("budget", "budgets * 10000")} / 100 AS avg_budget_millions,
           total_nursing_fte, total_physician_fte
    FROM provinces
    JOIN {{dim_periods}} USING (period_id)
"""


# In the view definitions, names in braces are warehouse table placeholders. Only the two lookup tables get
# broadcast hints, because their size is fixed regardless of the size of the fact tables.
PROVINCE_YEAR_SUMMARY = build_province_year_summary_sql()

# The inner round() removes floating-point error so that a standard deviation exactly on a tie rounds correctly.
HOSPITAL_PERFORMANCE_CARD = f"""
    WITH reported AS (
        SELECT hospital_id, {WAIT_TOTALS},
               count(DISTINCT procedure_id) AS procedures_offered,
               stddev_samp(p90_wait_days) AS deviation
        FROM {{fact_wait_times}}
        GROUP BY hospital_id
    )
    SELECT hospital_id, hospital_name, province_code, province_name, health_region, city,
           hospital_type, urban_rural, bed_count, procedures_offered, patients AS total_patients_10yr, {MEANS},
           round(round(deviation, 9), 1) AS wait_time_variability,
           CASE WHEN pct_tenths >= 900 * pct_count THEN 'A — Excellent'
                WHEN pct_tenths >= 800 * pct_count THEN 'B — Good'
                WHEN pct_tenths >= 700 * pct_count THEN 'C — Average'
                WHEN pct_tenths >= 600 * pct_count THEN 'D — Below Average'
                ELSE 'F — Critical' END AS performance_grade
    FROM reported
    JOIN {{dim_hospitals}} USING (hospital_id)
"""

PROCEDURE_YEAR_DETAIL = f"""
    WITH reported AS (
        SELECT province_code, procedure_id, period_id, {WAIT_TOTALS}
        FROM {{fact_wait_times}}
        JOIN {{dim_hospitals}} USING (hospital_id)
        GROUP BY ALL
    ), provinces AS (
        SELECT /*+ BROADCAST(periods) */
               province_code, procedure_id, fiscal_year_label, is_covid_period, {MERGED_TOTALS}
        FROM reported
        JOIN {{dim_periods}} AS periods USING (period_id)
        GROUP BY ALL
    )
    SELECT procedure_id, name AS procedure_name, category AS procedure_category, benchmark_90_days,
           province_code, fiscal_year_label, is_covid_period, patients AS total_patients, {MEANS},
           {_rounded_division_sql("p90_tenths * 100", "p90_count * nullif(benchmark_90_days, 0)")} / 10 AS pct_of_benchmark_target
    FROM provinces
    JOIN {{dim_procedures}} USING (procedure_id)
"""

# Count distinct hospitals with bitmaps. Procedures are dense-ranked by name and category, and periods by label. Each
# pair of ranks encodes a `cell`, and an 8x8 tile of cells fills a 64-bit word. Each hospital gets a bitmap of the cells
# it reports in, which tasks merge word by word. A cell's hospital count is the number of bitmaps with its bit set.
# This is exact for any ids and needs only a few words per hospital.
URBAN_RURAL_EQUITY = f"""
    WITH procedures AS (
        SELECT procedure_id, name, category, shiftleft(number div 8, 32) + number % 8 * 8 AS procedure_bits
        FROM (SELECT *, dense_rank() OVER (ORDER BY name, category) - 1 AS number FROM {{dim_procedures}})
    ), periods AS (
        SELECT period_id, fiscal_year_label, shiftleft(number div 8, 6) + number % 8 AS period_bits
        FROM (SELECT *, dense_rank() OVER (ORDER BY fiscal_year_label) - 1 AS number FROM {{dim_periods}})
    ), placed AS (
        SELECT /*+ BROADCAST(procedures, periods) */ waits.*, procedure_bits + period_bits AS cell
        FROM {{fact_wait_times}} AS waits
        JOIN procedures ON procedures.procedure_id = waits.procedure_id
        JOIN periods ON periods.period_id = waits.period_id
    ), bitmaps AS (
        SELECT hospital_id, cell & -64 AS word, bit_or(shiftleft(1L, int(cell & 63))) AS bits FROM placed GROUP BY ALL
    ), counted AS (
        SELECT province_code, urban_rural, word + position AS cell, count(*) AS hospital_count
        FROM bitmaps
        JOIN {{dim_hospitals}} USING (hospital_id)
        LATERAL VIEW explode(sequence(0, 63)) AS position
        WHERE getbit(bits, position) = 1
        GROUP BY ALL
    ), totalled AS (
        SELECT province_code, urban_rural, cell, {WAIT_TOTALS}
        FROM placed
        JOIN {{dim_hospitals}} USING (hospital_id)
        GROUP BY ALL
    )
    SELECT /*+ BROADCAST(names, labels) */
           province_code, urban_rural, name AS procedure_name, category, fiscal_year_label, {MEANS},
           patients AS total_patients, hospital_count
    FROM totalled
    JOIN counted USING (province_code, urban_rural, cell)
    JOIN (SELECT DISTINCT name, category, procedure_bits FROM procedures) AS names
      ON procedure_bits = cell & (shiftleft(-1L, 32) + 56)
    JOIN (SELECT DISTINCT fiscal_year_label, period_bits FROM periods) AS labels ON period_bits = cell - procedure_bits
"""

VIEWS = {
    "vw_province_year_summary": PROVINCE_YEAR_SUMMARY,
    "vw_hospital_performance_card": HOSPITAL_PERFORMANCE_CARD,
    "vw_procedure_year_detail": PROCEDURE_YEAR_DETAIL,
    "vw_urban_rural_equity": URBAN_RURAL_EQUITY,
}


def vw_province_year_summary(
    spark: SparkSession, warehouse: str, *, finances_once: bool = False
) -> DataFrame:
    """Aggregate wait times, patients, budget and staff by province and fiscal year.

    By default the view counts a hospital's financials once per wait record, a join fan-out that
    inflates the staff totals. `finances_once` counts them once per reporting hospital instead.
    """
    waits = read_table(spark, warehouse, WAITS)
    financials = read_table(spark, warehouse, FINANCIALS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    view_sql = build_province_year_summary_sql(finances_once=finances_once)
    return spark.sql(
        view_sql,
        fact_wait_times=waits,
        fact_financials=financials,
        dim_hospitals=hospitals,
        dim_periods=periods,
    )


def vw_hospital_performance_card(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return a scorecard per reporting hospital, with its wait times' sample standard deviation and a grade."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    return spark.sql(
        HOSPITAL_PERFORMANCE_CARD, fact_wait_times=waits, dim_hospitals=hospitals
    )


def vw_procedure_year_detail(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate patients and wait times by procedure, province and year, with the wait as a percentage of target."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    periods = read_table(spark, warehouse, PERIODS)
    dimensions = {
        "dim_hospitals": hospitals,
        "dim_procedures": procedures,
        "dim_periods": periods,
    }
    return spark.sql(PROCEDURE_YEAR_DETAIL, fact_wait_times=waits, **dimensions)


def vw_urban_rural_equity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate wait times, compliance, patients and hospitals by province, setting, procedure name and year."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    periods = read_table(spark, warehouse, PERIODS)
    dimensions = {
        "dim_hospitals": hospitals,
        "dim_procedures": procedures,
        "dim_periods": periods,
    }
    return spark.sql(URBAN_RURAL_EQUITY, fact_wait_times=waits, **dimensions)
