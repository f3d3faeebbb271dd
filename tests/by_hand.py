"""Row-by-row Python reference implementations of the load rules, written for clarity rather than speed."""

import csv
import io
import math
import re
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq

from waitmark.schema import TABLES, WAITS, BooleanKind, StringKind, IntegerKind

MISSING_VALUES = (None, "", "NA", "N/A", "NaN", "NULL")
CHECKS = {
    "complexity": lambda value: value in ("low", "high", "urgent"),
    "hospital_type": lambda value: value
    in ("Teaching", "Community", "Rural", "Specialty"),
    "urban_rural": lambda value: value in ("Urban", "Rural"),
    "bed_count": lambda value: value > 0,
    "patient_count": lambda value: value >= 0,
    "pct_within_benchmark": lambda value: 0 <= value <= 100,
}


def read(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_landing_lines(folder, table):
    return sorted(read(folder, table.landing_name), key=lambda line: line["line_no"])


def write_landing_csv(folder, output_dir, tables=TABLES):
    """Export the landing tables as CSV files ordered by `line_no`, omitting that column."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in tables:
        with open(
            output_dir / f"{table.name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(
                file, table.columns, extrasaction="ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(read_landing_lines(folder, table))
    return str(output_dir)


def is_number(cell):
    return (
        cell is not None
        and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", cell) is not None
    )


def round_half_away(number, places=0):
    scaled = Fraction(number) * 10**places
    rounded = math.floor(abs(scaled) + Fraction(1, 2)) * (-1 if scaled < 0 else 1)
    return Decimal(rounded).scaleb(-places) if places else rounded


def convert_cell(field, cell):
    """Return the parsed value, even if out of range, and the type rule it violates, if any."""
    kind = field.kind
    if cell in MISSING_VALUES:
        return None, "missing_required" if field.required else None
    if isinstance(kind, StringKind):
        return cell, "too_long" if len(cell) > kind.length else None
    if isinstance(kind, BooleanKind):
        return (
            (cell.lower() == "true", None)
            if cell.lower() in ("true", "false")
            else (None, "not_convertible")
        )
    if not is_number(cell):
        return None, "not_convertible"
    if isinstance(kind, IntegerKind):
        value = round_half_away(cell.strip())
        in_range = -(2 ** (kind.bits - 1)) <= value < 2 ** (kind.bits - 1)
    else:
        value = round_half_away(cell.strip(), kind.scale)
        in_range = abs(value) < 10 ** (kind.precision - kind.scale)
    return value, None if in_range else "out_of_range"


def convert_or_none(field, cell):
    value, violation = convert_cell(field, cell)
    return None if violation else value


def fails_check(field, cell):
    value, _ = convert_cell(field, cell)
    return value is not None and field.name in CHECKS and not CHECKS[field.name](value)


def is_valid_line(table, line):
    return not any(
        convert_cell(field, line[field.name])[1] or fails_check(field, line[field.name])
        for field in table.fields
    )


def load(folder):
    """Insert the landing lines one at a time. Return the loaded rows, rejected lines and skipped duplicates."""
    loaded, rejected, skipped = ({table: [] for table in TABLES} for _ in range(3))
    for table in TABLES:
        parent_ids = {
            parent.id: {row[parent.id] for row in loaded[parent]}
            for parent in table.parents
        }
        seen_keys = set()
        for line in read_landing_lines(folder, table):
            row = {
                field.name: convert_or_none(field, line[field.name])
                for field in table.fields
            }
            keys = {(key, tuple(row[column] for column in key)) for key in table.keys}
            if not is_valid_line(table, line) or any(
                row[column] not in ids for column, ids in parent_ids.items()
            ):
                rejected[table].append(line)
            elif keys & seen_keys:
                skipped[table].append(line)
            else:
                seen_keys |= keys
                loaded[table].append(row)
    return loaded, rejected, skipped


def expected_load_report(folder):
    loaded, rejected, skipped = load(folder)
    counts = {
        table: (len(rejected[table]), len(skipped[table]), len(loaded[table]))
        for table in TABLES
    }
    return [(table.name, sum(counts[table]), *counts[table]) for table in TABLES]


def read_landing_columns(folder):
    """Yield (table, field, cells) for every landing column."""
    for table in TABLES:
        lines = read_landing_lines(folder, table)
        for field in table.fields:
            yield table, field, [line[field.name] for line in lines]


def expected_inferred_types(folder):
    def infer_type(cells):
        if not cells:
            return "empty"
        if all(cell.lower() in ("true", "false") for cell in cells):
            return "boolean"
        if not all(map(is_number, cells)):
            return "string"
        return (
            "bigint"
            if all("." not in cell and -(2**63) <= int(cell) < 2**63 for cell in cells)
            else "double"
        )

    report = []
    for table, field, cells in read_landing_columns(folder):
        non_missing = [cell for cell in cells if cell not in MISSING_VALUES]
        report.append(
            (
                table.landing_name,
                field.name,
                infer_type(non_missing),
                len(non_missing),
                sum(map(is_number, non_missing)),
            )
        )
    return report


def expected_landing_profile(folder):
    report = []
    for table, field, cells in read_landing_columns(folder):
        values = [None if cell in MISSING_VALUES else cell for cell in cells]
        is_id = (table.landing_name, field.name) in (
            ("raw_wait_times", "record_id"),
            ("raw_hospitals", "hospital_id"),
        )
        shape = (table.columns.index(field.name) + 1, len(cells), len(table.columns))
        counts = (
            values.count(None),
            len(values) - values.count(None),
            len(values) - len(set(values)) if is_id else None,
        )
        report.append((table.landing_name, field.name, *shape, *counts))
    return report


def expected_landing_shape(folder, table):
    """Return the row, column and missing-cell counts of a landing table."""
    lines = read_landing_lines(folder, table)
    return (
        len(lines),
        len(table.columns),
        sum(
            line[column] in MISSING_VALUES for line in lines for column in table.columns
        ),
    )


def parse_upload(content):
    """Parse CSV content into its header and a (cells by column, has extra cells) pair for each data row."""
    text = (content or "").removeprefix("\ufeff")
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    defaults = dict.fromkeys(WAITS.columns) | (
        {} if "data_completeness" in header else {"data_completeness": "Complete"}
    )
    return header, [
        (defaults | dict(zip(header, row)), len(row) > len(header)) for row in rows
    ]
