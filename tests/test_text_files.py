"""Test reading records and lines from files with many input splits. All test data is synthetic."""

import csv
import random

import pytest

from studytrail.plans.ingest import store_dump_lines
from studytrail.session import session_settings
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def small_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        yield


def parse_records_reference(text):
    """Split text into records character by character, preserving newlines in quoted fields."""
    records, state = [""], "start"
    for char in text:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char == '"':
            state = "plain" if state == "plain" else "quoted"
        else:
            state = "start" if char in "\t\n" else "plain"
        if char == "\n" and state != "quoted":
            records.append("")
        else:
            records[-1] += char
    return records[:-1]


def test_ingests_mixed_line_endings_and_empty_files_idempotently(spark, tmp_path):
    dump_dir = tmp_path / "landing" / "table_name=requests" / "dump_seq=9"
    dump_dir.mkdir(parents=True)
    (dump_dir / "a b+%.tsv").write_bytes(
        '\N{BYTE ORDER MARK} "x\r\n\ry\n\nend'.encode()
    )
    (dump_dir / "empty.tsv").touch()
    (dump_dir / "_SUCCESS").touch()
    expected_lines = [
        ("a b+%.tsv", n, line) for n, line in enumerate([' "x', "", "y", "", "end"], 1)
    ]
    for _ in range(2):
        stored_df = store_dump_lines(spark, f"{tmp_path}/landing", f"{tmp_path}/tables")
        dump_df = stored_df.filter("table_name = 'requests' AND dump_seq = 9")
        assert_same_rows(
            dump_df.drop("table_name", "dump_seq"),
            [*expected_lines, ("empty.tsv", 1, None)],
        )
