"""Small edge-case tables with ties, nulls, orphaned foreign keys, duplicate names, extreme values and malformed cells.

All names and values, including the deliberately corrupted ones, are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from waitmark.schema import (
    FINANCIALS,
    HOSPITALS,
    PERIODS,
    PROCEDURES,
    TABLES,
    WAITS,
    DecimalKind,
    BooleanKind,
    StringKind,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}

HOSPITAL_NAMES = [
    "Hôpital Nord",
    "HÔPITAL NORD",
    "Hopital Nord",
    "Elm ",
    "Elm",
    'The "Old", Mill',
    "a\\b\\",
    "Two\nLines",
]
HOSPITAL_NAMES += ["CR\r\nLF", "NA", "", " padded ", "100%_sure", "𝒲ide 🏥", "#1"]
PROVINCES = [
    ("ON", "Orrow"),
    ("ON", "Orrow"),
    ("QC", "Québ"),
    ("QC", "Queb"),
    ("BC", "Brindle"),
    ("on", "orrow"),
]
PROVINCES += [
    ("01", "Numeric"),
    ("", "Blank"),
    ("a/", "Slash"),
    ("NA", "NULL"),
    ("Î ", "Île"),
]
WAIT_DAYS = [
    "0.0",
    "0.1",
    "0.2",
    "0.3",
    "99.9",
    "100.0",
    "100.1",
    "200.0",
    "200.4",
    "200.5",
    "300.0",
    "300.1",
    "-4.5",
]
PERCENTAGES = [
    "0.0",
    "59.9",
    "60.0",
    "69.9",
    "70.0",
    "79.9",
    "80.0",
    "84.9",
    "85.0",
    "89.9",
    "90.0",
    "100.0",
]
AMOUNTS = [
    None,
    0,
    -5,
    1,
    5_000,
    15_000,
    1_000_000,
    2_005_000,
    7_000_000_001,
    9_000_000_000_000,
]

MISSING_CELLS = [None, "", "NA", "N/A", "NaN", "NULL"]
EDGE_CASE_NUMBERS = [
    "<5",
    "1,204",
    "87.5%",
    "1e3",
    ".5",
    "5.",
    "\t7",
    "7\n",
    " ",
    "٣",
    "na",
    " NA",
    "--1",
    "Infinity",
    "0x1F",
]
EDGE_CASE_NUMBERS += [
    "-0.4",
    "-0.5",
    "0.49",
    "-0.04",
    "-0.05",
    "100.04",
    "100.05",
    "32767.4",
    "32767.5",
    "-32768.5",
]
EDGE_CASE_NUMBERS += [
    "999999.94",
    "999999.95",
    "2147483647.5",
    "9223372036854775807",
    "9223372036854775808",
]
EDGE_CASE_NUMBERS += ["9" * 45, "-" + "9" * 45, "0" * 45 + "3", "2.4" + "9" * 45]
EDGE_CASE_BOOLEANS = ["TRUE", "fAlSe", "yes", "1", "t", " true", "True\n"]
EDGE_CASE_TEXTS = [
    "urban",
    "Urban ",
    "High",
    "x" * 130,
    "🏥" * 10,
    "🏥" * 11,
    'say "hi"',
    "a,b",
    "a\nb",
    "null",
    "\\",
]


def _arrow_type(kind):
    return (
        pa.decimal128(kind.precision, kind.scale)
        if isinstance(kind, DecimalKind)
        else ARROW_TYPES[kind.stored_type]
    )


def _typed(table):
    return [(field.name, _arrow_type(field.kind)) for field in table.fields]


SCHEMAS = {
    **{table.name: _typed(table) for table in TABLES},
    **{
        table.landing_name: [
            ("line_no", pa.int64()),
            *((column, pa.string()) for column in table.columns),
        ]
        for table in TABLES
    },
    "wait_submissions": [
        ("submission_id", pa.int64()),
        ("submitted_at", pa.timestamp("us")),
        ("received_at", pa.timestamp("us")),
        *_typed(WAITS),
    ],
    "wait_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("content", pa.string()),
    ],
}


def write_rows(path, table_name, rows):
    """Write a list of dicts to a single Parquet file using the given table's schema."""
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_tables(folder, **rows_by_table):
    """Write every table to `folder`. Tables that are not passed in are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def _make_row(table, *values):
    return dict(zip(table.columns, values, strict=True))


def _make_periods():
    years = [2019, 2023, 2014, 2020, 2017, 2022, 2021, 2018, 2016, 2025]
    labels = {year: f"{year}-{year % 100 + 1}" for year in years} | {
        2018: "2017-18",
        2016: "f.y.`16",
    }
    return [
        _make_row(
            PERIODS,
            period_id,
            year,
            labels[year],
            year in (2020, 2021),
            year in (2021, 2022, 2023),
        )
        for period_id, year in enumerate(years, 1)
    ]


def _make_procedures():
    specs = [
        ("HIP_REP", "Hip", "Orthopaedic", 182),
        ("KNEE_REP", "Knee", "Orthopaedic", 160),
        ("SCOPE", "Scope", "Diagnostic", 30),
        ("SCOPE_2", "Scope", "Diagnostic", 40),
        ("SCOPE_3", "Scope", "Oncology", 30),
        ("NOW", 'Stent, "now"', "Cardiac", 0),
        ("hip_rep", "Décompression", "All", -8),
        ("UNUSED", "Scope", "Unused", 77),
    ]
    complexities = ["low", "high", "urgent"]
    return [
        _make_row(
            PROCEDURES,
            proc_id,
            code,
            name,
            category,
            target // 2,
            target,
            complexities[proc_id % 3],
            proc_id % 2 == 0,
        )
        for proc_id, (code, name, category, target) in enumerate(specs, 1)
    ]


def _random_hospital(rng, hospital_id):
    return _make_row(
        HOSPITALS,
        hospital_id,
        rng.choice(HOSPITAL_NAMES),
        *rng.choice(PROVINCES),
        rng.choice(HOSPITAL_NAMES),
        rng.choice(HOSPITAL_NAMES),
        rng.choice(["Teaching", "Community", "Rural", "Specialty"]),
        rng.choice(["Urban", "Rural"]),
        rng.choice([1, 2, 50, 50, 32767]),
        rng.choice([None, 1900]),
    )


def _random_wait_record(rng, record_id):
    """Generate a wait record, skewed so that hospital 1 gets a third of them.

    Hospital ids above 60, procedure 9 and period 11 have no matching dimension row.
    """
    hospital_id = 1 if rng.random() < 1 / 3 else rng.randint(5, 62)
    period_id = rng.choice([*range(1, 10), 11])
    is_unreported = hospital_id % 11 == 0 or (period_id == 9 and hospital_id % 3 > 0)

    def random_metric(boundary_values, max_value):
        if is_unreported or rng.random() < 0.15:
            return None
        return (
            Decimal(rng.choice(boundary_values))
            if rng.random() < 0.6
            else Decimal(rng.randint(0, max_value * 10)) / 10
        )

    return _make_row(
        WAITS,
        record_id,
        hospital_id,
        rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 9]),
        period_id,
        rng.choices([0, 1, 2, 40, 2_147_483_647], [20, 20, 20, 39, 1])[0],
        random_metric(WAIT_DAYS, 150),
        (
            rng.choice([Decimal("9999.9"), Decimal("-999.0")])
            if rng.random() < 0.01
            else random_metric(WAIT_DAYS, 320)
        ),
        random_metric(PERCENTAGES, 100),
        rng.choice(
            [
                "Complete",
                "Complete",
                "Partial",
                "Estimated",
                "complete",
                "",
                "NA",
                "🏥" * 10,
                None,
            ]
        ),
    )


def _random_financials(rng):
    return [
        _make_row(
            FINANCIALS,
            hospital_id,
            period_id,
            rng.choice([1999, 2019, 2100]),
            *rng.choices(AMOUNTS, k=2),
            *rng.choices([None, -1, 0, 3, 40, 700, 32767], [1, 1, 4, 4, 4, 4, 2], k=4),
        )
        for hospital_id in range(3, 63)
        for period_id in range(1, 12)
        if rng.random() < hospital_id % 5 / 4
    ]


def _cell(rng, field, value, corruption_rate):
    if rng.random() < corruption_rate:
        edge_cases = (
            EDGE_CASE_TEXTS
            if isinstance(field.kind, StringKind)
            else (
                EDGE_CASE_BOOLEANS
                if isinstance(field.kind, BooleanKind)
                else EDGE_CASE_NUMBERS
            )
        )
        return rng.choice(rng.choice([MISSING_CELLS, edge_cases, edge_cases]))
    if type(value) is int and value >= 0:
        return rng.choice(["{}", "{}", "{}.0", "00{}", " +{} ", "{}.49"]).format(value)
    return None if value is None else str(value)


def _random_cells(rng, table, row, corruption_rate):
    return {
        field.name: _cell(rng, field, row[field.name], corruption_rate)
        for field in table.fields
    }


def _random_landing_rows(rng, table, rows, corruption_rate):
    """Generate shuffled landing lines for `rows`, plus extra lines that reuse key values from other rows."""
    rekeyed_rows = [
        row | {key[0]: rng.choice(rows)[key[0]] for key in table.keys}
        for row in rng.choices(rows, k=40)
    ]
    lines = [
        _random_cells(rng, table, row, corruption_rate) for row in rows + rekeyed_rows
    ]
    numbered_lines = [
        {"line_no": 2 * i, **line} for i, line in enumerate(lines + lines[:3], 1)
    ]
    return rng.sample(numbered_lines, len(numbered_lines))


def _random_submissions(rng, existing_records):
    violations = [
        {"record_id": None},
        {"hospital_id": None},
        {"period_id": None},
        {"patient_count": None},
    ]
    violations += [
        {"patient_count": -1},
        {"pct_within_benchmark": Decimal("100.1")},
        {"data_completeness": "x" * 11},
    ]
    delays = [
        None,
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=-2),
    ]
    submissions = []
    for submission_id in range(1, 501):
        record = (
            rng.choice(existing_records[:40])
            if rng.random() < 0.1
            else _random_wait_record(rng, rng.randint(-150, 40))
        )
        received_at = datetime(
            2025, rng.choice([2, 3, 5]), rng.choice([1, 9, 28]), rng.choice([0, 23])
        )
        delay = rng.choice(delays)
        envelope = {
            "submission_id": submission_id,
            "submitted_at": None if delay is None else received_at - delay,
            "received_at": received_at,
        }
        submissions.append(
            envelope | record | (rng.choice(violations) if rng.random() < 0.15 else {})
        )
    submissions += rng.choices(submissions, k=80)
    return rng.sample(submissions, len(submissions))


def _random_upload(rng):
    header = rng.sample(WAITS.columns, rng.choice([9, 9, 9, 8, 7])) + rng.choice(
        [[], [], [], ["notes"], ["Record_ID"]]
    )
    corruption_rate = rng.choice([0, 0, 0.05])
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", "\ufeff"]) + rng.choice(["", "", line_ending]))
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 3, 8])):
        cells = _random_cells(
            rng, WAITS, _random_wait_record(rng, rng.randint(1, 50)), corruption_rate
        )
        line = [cells.get(column, 'a "note",\r\non two lines') for column in header] + [
            "",
            "surplus",
        ]
        writer.writerow(
            line[: len(header) + rng.choices([0, -1, 1, 2], [30, 2, 1, 1])[0]]
        )
        buffer.write(rng.choice(["", "", "", line_ending]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    warehouse = {
        PERIODS: _make_periods(),
        PROCEDURES: _make_procedures(),
        HOSPITALS: [_random_hospital(rng, hospital_id) for hospital_id in range(1, 61)],
        WAITS: [_random_wait_record(rng, record_id) for record_id in range(1, 2001)],
        FINANCIALS: _random_financials(rng),
    }
    contents = [
        None,
        "",
        "\n\r\n",
        "\ufeff",
        *(_random_upload(rng) for _ in range(120)),
    ]
    return write_tables(
        folder,
        **{table.name: rows for table, rows in warehouse.items()},
        **{
            table.landing_name: _random_landing_rows(rng, table, rows, 0.04)
            for table, rows in warehouse.items()
        },
        wait_submissions=_random_submissions(rng, warehouse[WAITS]),
        wait_files=[
            {
                "file_id": file_id,
                "file_name": f"waits-{file_id % 50}.csv",
                "content": content,
            }
            for file_id, content in enumerate(contents + contents[-2:])
        ],
    )
