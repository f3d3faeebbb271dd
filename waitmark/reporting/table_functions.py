"""SQL table functions that expose the dashboard's year, category and province filters as named arguments.

    SELECT * FROM province_comparison(fiscal_year => 2020, category => 'Cardiac')

A view cannot do this: its means and distinct counts are already aggregated, so a client can filter its output but
not the underlying records. An omitted or null argument applies no filter. The others are pushed down to the
dimension scans, and the two fixed-size lookup tables then filter the fact table scan.
"""

from __future__ import annotations

from typing import NamedTuple

from waitmark.reporting.views import MEANS, MERGED_TOTALS, WAIT_TOTALS

PARAMETERS = {
    "fiscal_year": "INT DEFAULT NULL COMMENT 'Year in which the fiscal year starts'",
    "category": "STRING DEFAULT NULL COMMENT 'Clinical category of the procedures'",
    "province_code": "STRING DEFAULT NULL COMMENT 'Province abbreviation'",
}


class TableFunction(NamedTuple):
    """A query over two CTEs: `reported` (the filtered records aggregated by hospital) and `hospitals`."""

    comment: str
    also_by: str
    query: str


FUNCTIONS = {
    "province_comparison": TableFunction(
        "Hospitals, patients, wait and compliance by province",
        "",
        f""", provinces AS (
            SELECT hospitals.province_code, count(*) AS reporting_hospitals, {MERGED_TOTALS}
            FROM reported JOIN hospitals USING (hospital_id)
            GROUP BY ALL
        )
        SELECT provinces.province_code, reporting_hospitals, patients AS total_patients, {MEANS} FROM provinces""",
    ),
    "procedure_comparison": TableFunction(
        "Hospitals, patients, wait and compliance by procedure and setting, beside the target",
        ", procedure_id",
        f""", settings AS (
            SELECT procedure_id, urban_rural, count(*) AS reporting_hospitals, {MERGED_TOTALS}
            FROM reported JOIN hospitals USING (hospital_id)
            GROUP BY ALL
        )
        SELECT procedure_id, name AS procedure_name, benchmark_90_days, urban_rural, reporting_hospitals,
               patients AS total_patients, {MEANS}
        FROM settings JOIN {{dim_procedures}} USING (procedure_id)""",
    ),
    "hospital_comparison": TableFunction(
        "Patients, wait and compliance by hospital",
        "",
        f"""
        SELECT hospital_id, hospital_name, hospitals.province_code, urban_rural, patients AS total_patients, {MEANS}
        FROM reported JOIN hospitals USING (hospital_id)""",
    ),
}


def build_function_definition(name: str) -> str:
    """Build the SQL that follows the name in `CREATE FUNCTION`. Names in braces are warehouse table placeholders."""
    function = FUNCTIONS[name]

    def build_filter_subquery(table: str, column: str) -> str:
        argument = f"{name}.{column}"
        return f"(SELECT * FROM {{{table}}} AS listed WHERE {argument} IS NULL OR listed.{column} = {argument})"

    return f"""({", ".join(map(" ".join, PARAMETERS.items()))}) RETURNS TABLE COMMENT '{function.comment}' RETURN
        WITH hospitals AS {build_filter_subquery("dim_hospitals", "province_code")}, reported AS (
            SELECT /*+ BROADCAST(periods, procedures) */ hospital_id{function.also_by}, {WAIT_TOTALS}
            FROM {{fact_wait_times}}
            JOIN {build_filter_subquery("dim_periods", "fiscal_year")} AS periods USING (period_id)
            JOIN {build_filter_subquery("dim_procedures", "category")} AS procedures USING (procedure_id)
            GROUP BY ALL
        ){function.query}
    """
