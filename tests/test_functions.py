"""Tests for column expression builders, using Python's exact arithmetic and csv module as references."""

import csv
import io
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_remove, col, lit, regexp_extract_all, transform

from tests import by_hand
from tests.awkward import (
    MISSING_CELLS,
    EDGE_CASE_BOOLEANS,
    EDGE_CASE_NUMBERS,
    EDGE_CASE_TEXTS,
)
from tests.compare import collect_rows
from waitmark.functions import cells, measures
from waitmark.ingest.uploads import LINE_PATTERN
from waitmark.quality.profiling import size_label
from waitmark.schema import HOSPITALS, PERIODS, WAITS


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in collect_rows(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


def test_quotients_and_percentages_are_exact_for_64_bit_integers(spark):
    rng = random.Random(1)
    magnitudes = [1, 2, 3, 8, 200, 40_000, 2**31, 2**53 + 1, 2**61]
    pairs = [
        (numerator, denominator)
        for numerator in range(-9, 10)
        for denominator in (-8, -2, 2, 3, 800)
    ]
    pairs += [
        (rng.randint(-bound, bound) * 3, rng.choice(magnitudes))
        for bound in magnitudes
        for _ in range(30)
    ]
    schema = "part bigint, whole bigint"
    assert evaluate(
        spark, measures.rounded_quotient(col("part"), col("whole")), schema, pairs
    ) == [by_hand.round_half_away(Fraction(*pair)) for pair in pairs]
    assert evaluate(
        spark,
        measures.percentage(col("part"), col("whole"), 2),
        schema,
        [*pairs, (1, 0)],
    ) == [
        *(float(by_hand.round_half_away(100 * Fraction(*pair), 2)) for pair in pairs),
        None,
    ]


def test_size_labels_switch_unit_at_10240(spark):
    expected = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        10_752: "11 kB",
        10_485_247: "10239 kB",
        10_485_248: "10 MB",
        2**60: "1048576 TB",
    }
    sizes = [(size,) for size in expected]
    assert evaluate(spark, size_label(col("size")), "size bigint", sizes) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "field",
    [*WAITS.fields[3:], *HOSPITALS.fields[6:], PERIODS.fields[3]],
    ids=lambda field: field.name,
)
def test_cell_conversion_and_validation_match_reference(spark, field):
    texts = [
        *MISSING_CELLS,
        *EDGE_CASE_NUMBERS,
        *EDGE_CASE_BOOLEANS,
        *EDGE_CASE_TEXTS,
        " +0017.50 ",
        "Rural",
        "False",
    ]
    typed_df = spark.createDataFrame(zip(texts), "cell string").withColumn(
        "value", cells.convert(col("cell"), field.kind)
    )
    for text, value, rule in typed_df.select(
        "*", cells.first_failed_rule(field, col("value"), col("cell"))
    ).collect():
        expected_value, expected_rule = by_hand.convert_cell(field, text)
        assert value == (
            None if expected_rule == "out_of_range" else expected_value
        ), text
        assert rule == (
            expected_rule
            or ("check_failed" if by_hand.fails_check(field, text) else None)
        ), text


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    tokens = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\\", "🏥"]
    tables = [
        [
            [
                "".join(rng.choices(tokens, k=rng.randint(0, 4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    tables.append([['say "', "x" * 200_000, '"' * 50_000], [""] * 5_000])
    csv_texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(table)
        csv_texts.append((buffer.getvalue(),))
    parse_expr = transform(
        array_remove(regexp_extract_all("text", lit(LINE_PATTERN)), ""),
        cells.split_cells,
    )
    assert evaluate(spark, parse_expr, "text string", csv_texts) == tables
