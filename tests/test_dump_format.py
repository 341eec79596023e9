"""Tests for decoding dump files. The corrupted lines are synthetic."""

import csv
import gzip
import io
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studytrail.functions.dump_format import split_fields
from studytrail.operators.decoding import DumpColumn, validate_lines
from studytrail.plans.ingest import store_dump_lines
from studytrail.session import session_settings
from studytrail.sources.catalog import read_catalog
from studytrail.sources.dumps import scan_latest_dump, scan_tsv
from tests.comparison import assert_same_rows
from tests.landed_files import land_dump

COLUMNS = [
    DumpColumn("id", "string"),
    DumpColumn("seats", "bigint"),
    DumpColumn("public", "boolean"),
    DumpColumn("created_at", "timestamp_ntz"),
]


def load(spark, tmp_path, *lines, **options):
    path = tmp_path / "dump.tsv"
    path.write_text("\n".join(lines), encoding="utf-8")
    return scan_tsv(spark, str(path), COLUMNS, **options)


def test_casts_fields_by_position(spark, tmp_path):
    df = load(
        spark,
        tmp_path,
        "007\t030\tTrue\t2022-09-01 10:00:00.123",
        '"a ""b""\tc"\t-5\tFALSE\t2022-03-13 02:30:00',
        "",
        ' x"\\ ',
        'NA\t\\N\t""\tnull',
    )
    assert_same_rows(
        df,
        [
            ("007", 30, True, datetime(2022, 9, 1, 10, 0, 0, 123000)),
            ('a "b"\tc', -5, False, datetime(2022, 3, 13, 2, 30)),
            (' x"\\ ', None, None, None),
            (None, None, None, None),
        ],
    )


def test_reports_first_validation_failure_per_line(spark):
    expected = [
        ("T", '"open', "unknown_table", None),
        ("t", '"open\t\t\t\t\t', "broken_quoting", None),
        ("t", '"a"b', "broken_quoting", None),
        ("t", "1\tx\t\t\t", "too_many_fields", None),
        ("t", "1\t9223372036854775808\tmaybe", "bad_value", "seats"),
        ("t", "1\t 1", "bad_value", "seats"),
        ("t", "1\t1\tt", "bad_value", "public"),
        ("t", "1\t1\ttrue\t2022-02-30 00:00:00", "bad_value", "created_at"),
        ("t", "1\t1\ttrue\t2022-02-03T00:00:00", "bad_value", "created_at"),
        ("t", "1", None, None),
    ]
    lines = spark.createDataFrame(
        [row[:2] for row in expected], ["table_name", "raw_line"]
    )
    validated = validate_lines(lines, {"t": COLUMNS})
    assert_same_rows(
        validated.select(*lines.columns, "reason", "column_name"), expected
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a"\t\\N é𠃃'), min_size=1, max_size=6),
        min_size=10,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator="\n").writerows(records)
    lines = spark.createDataFrame(buffer.getvalue().splitlines(), "string")
    assert_same_rows(
        lines.select(split_fields(F.col("value"))), [(row,) for row in records]
    )


def test_split_fields_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_with_csv_reader(line):
        try:
            return next(csv.reader([line], delimiter="\t", strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a"\t', repeat=length)
    ]
    decoded = spark.createDataFrame(lines, "string").select(
        "value", split_fields(F.col("value"))
    )
    assert_same_rows(decoded, [(line, parse_with_csv_reader(line)) for line in lines])


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    df = load(spark, tmp_path, '"' + 'x""\t' * 200_000 + '"\t1')
    assert_same_rows(df, [('x"\t' * 200_000, 1, None, None)])


def test_strips_crlf_line_endings_from_last_field(spark, tmp_path):
    df = load(spark, tmp_path, "a\rb\t1\r", "\r", '"c"\r')
    assert_same_rows(df.select("id", "seats"), [("a\rb", 1), ("c", None)])


def test_multiline_mode_reads_quoted_line_breaks(spark, tmp_path):
    lines = ['"a', '""b"""\t1', "NA\t2", "c\tjunk", "d\t\t\t\tsurplus"]
    df = load(spark, tmp_path, *lines, multi_line=True)
    assert_same_rows(df.select("id", "seats"), [('a\n"b"', 1), (None, 2)])


def test_null_markers_and_types_are_configurable(spark, tmp_path):
    assert load(spark, tmp_path, "NA", extra_nulls=()).first().id == "NA"
    assert load(spark, tmp_path, "1.50", overrides={"id": "double"}).first().id == 1.5


def test_strict_mode_fails_on_invalid_line_despite_column_pruning(spark, tmp_path):
    assert load(spark, tmp_path, "1", "2\tjunk").count() == 1
    with pytest.raises(Exception, match="Bad line in dump.tsv bad_value seats"):
        load(spark, tmp_path, "1", "2\tjunk", strict=True).select("id").count()


def test_reads_only_latest_dump_even_if_empty(spark, tmp_path, catalog):
    columns = read_catalog(spark, catalog)
    land_dump(tmp_path, "role_dim", 9, [{"id": "old"}])
    land_dump(tmp_path, "role_dim", 10, [{"id": "new"}])
    assert (
        scan_latest_dump(spark, str(tmp_path), columns, "role_dim").first().id == "new"
    )
    land_dump(tmp_path, "role_dim", 11, [])
    assert scan_latest_dump(spark, str(tmp_path), columns, "role_dim").isEmpty()


def test_logs_unknown_declared_types(spark, catalog, caplog):
    assert (
        DumpColumn("type", "string") in read_catalog(spark, catalog)["enrollment_dim"]
    )
    assert "enrollment_dim.type (enum)" in caplog.text


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 600)]
    land_dump(landing_dir, "role_dim", 1, lines)
    gzip_path = landing_dir / "table_name=role_dim" / "dump_seq=1" / "packed.tsv.gz"
    gzip_path.write_bytes(gzip.compress(b"first\nsecond\n"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        stored_lines = store_dump_lines(spark, str(landing_dir), str(tmp_path))
    expected = [
        ("part-000.tsv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    expected += [("packed.tsv.gz", 1, "first"), ("packed.tsv.gz", 2, "second")]
    assert_same_rows(stored_lines.select("file_name", "line_no", "raw_line"), expected)
