"""Builders for test warehouses small enough to compute expected results by hand."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from tests.awkward import SCHEMAS, write_tables


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    )


def hospital(number, province="ON", setting="Urban", **overrides):
    return {
        "hospital_id": number,
        "hospital_name": f"Hospital {number}",
        "province_code": province,
        "province_name": f"Province {province}",
        "health_region": "Region",
        "city": "City",
        "hospital_type": "Community",
        "urban_rural": setting,
        "bed_count": 100,
    } | overrides


def wait(
    hospital_id=1,
    year=2019,
    p90=None,
    pct=None,
    patients=1,
    procedure_id=1,
    **overrides,
):
    """Build a wait-time record, using the year as its period id."""
    return {
        "hospital_id": hospital_id,
        "procedure_id": procedure_id,
        "period_id": year,
        "patient_count": patients,
        "p90_wait_days": None if p90 is None else Decimal(str(p90)),
        "pct_within_benchmark": None if pct is None else Decimal(str(pct)),
    } | overrides


def make_financial_record(hospital_id=1, year=2019, **overrides):
    return {
        "hospital_id": hospital_id,
        "period_id": year,
        "fiscal_year": year,
    } | overrides


def make_submission(submission_id, record_id, day=0, **record_fields):
    """Build a wait-time submission received `day` days after 2025-01-01."""
    received_at = datetime(2025, 1, 1) + timedelta(days=day)
    return {"submission_id": submission_id, "received_at": received_at} | wait(
        record_id=record_id, **record_fields
    )


def write_warehouse(folder, waits, hospitals=None, financials=(), **other_tables):
    """Write a warehouse with ten fiscal years and three procedures.

    If `hospitals` is omitted, a row is generated for each hospital id in `waits` and `financials`.
    """
    periods = [
        {
            "period_id": year,
            "fiscal_year": year,
            "fiscal_year_label": f"{year}-{year - 1999}",
            "is_covid_period": year in (2020, 2021),
            "is_post_covid": year in (2022, 2023),
        }
        for year in range(2014, 2024)
    ]
    procedure_specs = [
        ("HIP_REP", "Hip", "Orthopaedic", 100),
        ("KNEE_REP", "Knee", "Orthopaedic", 80),
        ("SCAN", "Scan", "Diagnostic", 0),
    ]
    procedures = [
        {
            "procedure_id": procedure_id,
            "code": code,
            "name": name,
            "category": category,
            "benchmark_90_days": target,
        }
        for procedure_id, (code, name, category, target) in enumerate(
            procedure_specs, 1
        )
    ]
    hospital_ids = sorted({row["hospital_id"] for row in (*waits, *financials)})
    tables = {
        "dim_periods": periods,
        "dim_procedures": procedures,
        "dim_hospitals": hospitals
        or [hospital(hospital_id) for hospital_id in hospital_ids],
        "fact_wait_times": [
            {"record_id": record_id} | row for record_id, row in enumerate(waits, 1)
        ],
        "fact_financials": list(financials),
    }
    return write_tables(folder, **tables | other_tables)
