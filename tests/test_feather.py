"""Tests for importing Feather files."""

from datetime import datetime

import pandas as pd
import pyarrow as pa
import pytest
from pyarrow import feather

from studytrail.plans.dimensions.legacy import (
    import_feather_archive,
    import_request_archive,
)
from studytrail.sources.feather import import_feather
from studytrail.sources.snapshots import MissingTableError, scan_snapshot
from tests.comparison import assert_same_rows
from tests.landed_files import land_dump, read_csv

SCHEMA = "id string, seen_at timestamp_ntz"
ROWS = [
    ("007", datetime(2022, 3, 13, 2, 30, 0, 123456)),
    ("", datetime(1678, 1, 1)),
    (" 𠃃\t", None),
    (None, datetime(2261, 12, 31)),
]


def to_arrow_table(rows):
    ids, timestamps = zip(*rows)
    return pa.table({"seen_at": pa.array(timestamps, pa.timestamp("ns")), "id": ids})


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "old files"
    folder.mkdir()
    return folder


def test_import_preserves_values_and_is_idempotent(spark, source, tmp_path):
    feather.write_feather(
        to_arrow_table(ROWS[:2]), source / "first 100%.ftr", version=1
    )
    to_arrow_table(ROWS[2:]).to_pandas().astype({"id": "string"}).to_feather(
        source / "second.ftr"
    )
    for _ in range(2):
        import_feather_archive(spark, str(source), SCHEMA, str(tmp_path), "sightings")
    assert_same_rows(scan_snapshot(spark, str(tmp_path), "sightings"), ROWS)


def test_large_file_is_split_across_partitions(spark, source):
    rows = [(str(i), None) for i in range(5000)]
    feather.write_feather(to_arrow_table(rows), source / "large.ftr", chunksize=100)
    imported = import_feather(spark, str(source), SCHEMA, split_bytes=2000)
    assert_same_rows(imported, rows)
    assert imported.selectExpr("spark_partition_id()").distinct().count() > 1


def test_large_v1_file_is_split_across_partitions(spark, source):
    rows = [(str(i) if i % 7 else None, ROWS[i % 4][1]) for i in range(45_000)]
    feather.write_feather(to_arrow_table(rows), source / "large.ftr", version=1)
    imported = import_feather(spark, str(source), SCHEMA, split_bytes=200_000)
    assert_same_rows(imported, rows)
    assert imported.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize(
    "misfit",
    [
        to_arrow_table(ROWS).drop_columns("seen_at"),
        to_arrow_table([(7, None)]),
        to_arrow_table(ROWS).cast(
            pa.schema({"seen_at": pa.timestamp("ns", "UTC"), "id": pa.string()})
        ),
        b"made up for the test: not Feather",
        b"",
    ],
    ids=[
        "missing column",
        "numeric id",
        "time with zone",
        "other format",
        "empty file",
    ],
)
def test_import_fails_on_schema_mismatch_or_invalid_file(
    spark, source, tmp_path, misfit
):
    feather.write_feather(to_arrow_table(ROWS), source / "good.ftr")
    if isinstance(misfit, bytes):
        (source / "misfit.ftr").write_bytes(misfit)
    else:
        feather.write_feather(misfit, source / "misfit.ftr")
    with pytest.raises(Exception, match="cannot import .*misfit.ftr"):
        import_feather_archive(spark, str(source), SCHEMA, str(tmp_path), "sightings")
    with pytest.raises(MissingTableError):
        scan_snapshot(spark, str(tmp_path), "sightings")


def test_merges_later_dumps_into_imported_archive(spark, source, tmp_path, catalog):
    key = {"user_id": "1", "course_id": "7", "timestamp_day": "2022-09-01"}
    pd.DataFrame([key | {"requests": 2}]).to_feather(source / "requests.ftr")
    for dump_seq in (4, 5):
        land_dump(
            tmp_path / "landing",
            "requests",
            dump_seq,
            [key | {"id": request_id} for request_id in "abc"],
        )
    term = spark.sql("VALUES ('SPRING', 2023) AS terms(term, year)")
    paths = (str(source), f"{tmp_path}/landing", catalog, f"{tmp_path}/archive")
    for _ in range(2):
        archive = import_request_archive(
            spark, *paths, term, str(tmp_path), archived_through=4
        )
        assert_same_rows(archive, [("1", "7", "2022-09-01", 5)])
    assert read_csv(tmp_path / "SPRING2023_requests")[1:] == [
        ["1", "7", "2022-09-01", "5"]
    ]
    with pytest.raises(ValueError, match="started from other dumps"):
        import_request_archive(spark, *paths, term, str(tmp_path))
