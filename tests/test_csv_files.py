"""Check CSV reading and writing against Python's csv module. The malformed files here are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import by_hand
from tests.builders import make_df, hospital, wait
from tests.compare import assert_same_rows, collect_rows
from waitmark.ingest.loading import load_hospitals
from waitmark.schema import HOSPITALS, PERIODS, TABLES, WAITS
from waitmark.sources import csv_records
from waitmark.sources.csv_files import (
    CSV_OPTIONS,
    export_star_csv,
    read_csv_table,
    round_trip_report,
)
from waitmark.sources.csv_records import csv_cells, read_csv_records


@pytest.fixture
def records_of(spark, tmp_path, settings):
    """Return a function that writes text to a CSV file and reads its records in 500-byte splits."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    def read_records(text, **options):
        (tmp_path / "table.csv").write_text(text, encoding="utf-8", newline="")
        return read_csv_records(spark, f"{tmp_path}/table.csv", **options)[1]

    return read_records


def test_reads_multiline_fields_and_mixed_line_endings_across_partitions(records_of):
    rng = random.Random(0)
    buffer = io.StringIO()
    expected = []
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\n\n", "\\", '","']
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(300)
    ]
    buffer.write("\ufeff\na,b,c\n")
    for row in [
        *rows[:150],
        ["longer than a split", 'one "line"\n' * 150, ""],
        *rows[150:],
    ]:
        expected.append((buffer.getvalue().count("\n") + 1, row))
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"])
        ).writerow(row)
    actual = collect_rows(
        records_of(buffer.getvalue()), "line_no", "cells", spark_partition_id()
    )
    assert sorted(row[:2] for row in actual) == expected
    assert len({partition_id for _, _, partition_id in actual}) > 8


def test_quote_inside_unquoted_field_is_literal(records_of):
    assert sorted(
        collect_rows(records_of('a,b\n1,5" pipe\n"x,y",2" nail\n3,"A\r\nB"\r\n'))
    ) == [(2, ["1", '5" pipe']), (3, ["x,y", '2" nail']), (4, ["3", "A\r\nB"])]


@pytest.mark.parametrize("later", ["", '7,"closed"\n', '7,"two\nlines"\n'])
def test_unclosed_quote_raises_with_line_number(records_of, later):
    with pytest.raises(ValueError, match="line 3$"):
        records_of('a,b\n1,x\n2,"open\n' + "3,y\n" * 200 + later + "4,z\n", strict=True)


def test_unclosed_quote_at_end_of_part_file_raises_with_file_name(spark, tmp_path):
    for name, text in {"a": 'x\n"1\n"\n', "b": 'x\n2\n"3\n4\n', "c": 'x\n5"\n'}.items():
        (tmp_path / f"part {name}.csv").write_text(text)
    with pytest.raises(ValueError, match="part b.csv has an unclosed quote .* line 3$"):
        read_csv_records(spark, str(tmp_path))


def reference_csv_records(text, line_offset=0):
    """Return (start line, fields) for each non-empty record, or None if the text ends inside a quoted field."""
    csv.field_size_limit(10**9)
    reader = csv.reader(io.StringIO(f"{text}\nend", newline=""))
    records = []
    line_no = 1
    for fields in reader:
        records += [(line_offset + line_no, fields)] if fields else []
        line_no = reader.line_num + 1
    return records[:-1] if records[-1][1] == ["end"] else None


@pytest.mark.parametrize(
    "text",
    [
        'id,name\n1,Ward 5"\n2,Plain\n3,Wing 7"\n4,"two\nlines"\n5,5" x,"a\nb"\n6,"a"b"c,"d\n"e\n',
        'id,"na\nme","""x"""\r\n1,"\n",""\r\n',
        '"only\n\na header"',
    ],
)
def test_parses_literal_quotes_mixed_with_quoted_fields_and_multiline_headers(
    spark, tmp_path, text
):
    (tmp_path / "table.csv").write_bytes(text.encode())
    (_, header), *records = reference_csv_records(text)
    expected = [
        (None, True, header),
        *((line_no, False, fields) for line_no, fields in records),
    ]
    assert_same_rows(csv_cells(spark, f"{tmp_path}/table.csv").collect(), expected)


def test_field_can_span_any_number_of_lines(
    spark, tmp_path, settings, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(csv_records, "BROADCAST_LINES", 1_000)
    settings({"spark.sql.files.maxPartitionBytes": "100000"})
    text = 'id,note\n1,"' + 'a ""line"",\n' * 150_000 + '"\n2,short\n'
    (tmp_path / "table.csv").write_text(text)
    assert (
        sorted(collect_rows(read_csv_records(spark, f"{tmp_path}/table.csv")[1]))
        == reference_csv_records(text)[1:]
    )


@pytest.mark.parametrize(
    ("split_bytes", "files"), [(1, 1), (7, 6), (64, 40), (10**6, 60)]
)
def test_random_input_matches_python_csv_reader_at_any_split_size(
    spark, tmp_path, settings, split_bytes, files
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": "16",
        }
    )
    tokens = [
        "a",
        "é",
        " ",
        ",",
        ",",
        '"',
        '"',
        '""',
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "\\",
        "\ufeff",
        "\u2028",
    ]
    rng = random.Random(split_bytes)
    expected = []
    line_offset = 0
    for i in range(files):
        while not (
            records := reference_csv_records(
                text := '"i\nd",x\n' + "".join(rng.choices(tokens, k=150)), line_offset
            )
        ):
            continue
        (tmp_path / f"{i:03}.csv").write_bytes(text.encode())
        expected = expected + records[1:]
        line_offset = line_offset + len(text.removesuffix("\n").split("\n"))
    header, records_df = read_csv_records(spark, str(tmp_path))
    assert header == ["i\nd", "x"] and sorted(collect_rows(records_df)) == expected


def test_line_numbers_are_stable_when_split_size_changes(records_of, settings):
    text = "a,b\n" + "".join(f'{i},"x\ny"\n{i},z\n' for i in range(200))
    records_df = records_of(text)
    settings({"spark.sql.files.maxPartitionBytes": "333"})
    assert sorted(collect_rows(records_df)) == reference_csv_records(text)[1:]


def test_empty_or_blank_file_has_no_header_or_records(spark, tmp_path):
    for i, text in enumerate(["", "\n\r\n"]):
        (tmp_path / f"{i}.csv").write_text(text)
        assert csv_cells(spark, str(tmp_path)).collect() == []


def test_load_hospitals_accepts_literal_quotes_and_multiline_fields(spark, tmp_path):
    names = ['Ward 5"', '"North\nWing"', 'Wing 7"']
    lines = [
        f"{i},{name},ON,Ontario,Region,City,Rural,Rural,10,"
        for i, name in enumerate(names)
    ]
    (tmp_path / "dim_hospitals.csv").write_text(
        "\n".join([",".join(HOSPITALS.columns), *lines])
    )
    loaded_df = load_hospitals(spark, str(tmp_path))
    assert [row.hospital_name for row in sorted(loaded_df.collect())] == [
        'Ward 5"',
        "North\nWing",
        'Wing 7"',
    ]


def test_line_numbers_continue_across_part_files_and_headers_must_match(
    spark, tmp_path
):
    for name, numbers in {
        "b": range(13, 1_500),
        "a": range(2, 12),
        "c": range(1_501, 1_900),
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "number\n" + "".join(f"{number}\n" for number in numbers)
        )
    header, records_df = read_csv_records(spark, str(tmp_path))
    assert header == ["number"]
    assert sorted(collect_rows(records_df)) == [
        (number, [str(number)])
        for number in range(2, 1_900)
        if number not in (12, 1_500)
    ]

    (tmp_path / "d.csv").write_text("other\n1\n")
    with pytest.raises(Exception, match="d.csv does not start with the header"):
        read_csv_records(spark, str(tmp_path))[1].collect()


def test_export_overwrites_previous_export_and_round_trips(
    spark, small_data, awkward_data, tmp_path
):
    export_star_csv(spark, small_data, target=str(tmp_path))
    export_star_csv(spark, awkward_data, target=str(tmp_path))
    for table in TABLES:
        rows = by_hand.read(awkward_data, table.name)
        rows = [
            (
                row | {"data_completeness": None}
                if row.get("data_completeness") == ""
                else row
            )
            for row in rows
        ]
        assert_same_rows(
            read_csv_table(spark, str(tmp_path), table).collect(),
            [row.values() for row in rows],
        )
    (periods_file,) = (tmp_path / "dim_periods.csv").glob("*.csv")
    assert periods_file.read_text().splitlines()[:3] == [
        ",".join(PERIODS.columns),
        "1,2019,2019-20,False,False",
        "2,2023,2023-24,False,True",
    ]


def test_read_csv_table_raises_with_line_number_on_invalid_value(spark, tmp_path):
    (tmp_path / "dim_periods.csv").write_text(
        ",".join(PERIODS.columns) + "\n1.0,2014,a,True,False\n2,x,b,True,False\n"
    )
    with pytest.raises(Exception, match="Bad fiscal_year of dim_periods in line 3"):
        read_csv_table(spark, str(tmp_path), PERIODS).collect()


def test_round_trip_report_counts_changed_and_missing_rows_as_lost(spark):
    written_rows = [wait(record_id=i, p90=5) for i in range(4)]
    read_rows = [
        written_rows[0],
        written_rows[1] | {"data_completeness": ""},
        wait(record_id=2, pct=5),
    ]
    report_df = round_trip_report(
        WAITS,
        make_df(spark, WAITS.name, written_rows),
        make_df(spark, WAITS.name, read_rows),
    )
    assert collect_rows(report_df, "row_count", "rows_lost") == [(3, 2)]


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    tokens = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "\0", "\ufeff", "a"]
    names = [
        first + second + third
        for first in tokens
        for second in tokens
        for third in tokens
    ]
    hospitals_df = make_df(
        spark,
        HOSPITALS.name,
        [hospital(i, hospital_name=name) for i, name in enumerate(names)],
    )
    hospitals_df.write.options(**CSV_OPTIONS).csv(f"{tmp_path}/dim_hospitals.csv")
    assert_same_rows(
        read_csv_table(spark, str(tmp_path), HOSPITALS).collect(),
        hospitals_df.collect(),
    )
