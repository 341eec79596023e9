"""Test versioned tables, published outputs and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from studytrail.functions.times import parse_date
from studytrail.operators.sieve import apply_bloom_filter
from studytrail.scratch import get_scratch_root
from studytrail.sources.daily import DELETED_COLUMN, KeyedTable
from studytrail.sources.ledger import Ledger
from studytrail.sources.sinks import publish_table
from studytrail.sources.snapshots import scan_snapshot, store_table, write_snapshot
from studytrail.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows

COUNTS_SCHEMA = "day string, n bigint"


def test_only_committed_writes_are_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.version() is None and table.read().isEmpty()
    table.replace(spark.range(1), 8)
    table.replace(spark.range(1, 3), 9)
    table.append(spark.range(3, 4), 10)
    table.prepare(spark.range(99), 11)
    assert table.version() == 10
    assert_same_rows(table.read(), [(1,), (2,), (3,)])
    assert_same_rows(table.read(after=9), [(3,)])
    assert {Path(path).name.split(".")[0] for path in table.unused_folders()} == {
        "v8",
        "v11",
    }


def test_rejects_writes_with_duplicate_or_stale_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1), 5)
    table.append(spark.range(1), 7)
    invalid_writes = [
        (table.append, 4),
        (table.append, 5),
        (table.replace, 6),
        (table.append, 7),
    ]
    for write, version in invalid_writes:
        with pytest.raises(ValueError, match="already has version"):
            write(spark.range(1), version)


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="not a versioned table"):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(1), 0)


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], compact_every=2
    )
    batches = [
        [("a", 1, False), ("b", 1, False)],
        [("a", None, False), ("b", 0, True)],
        [("c", 3, False)],
        [("b", 4, False), ("c", 0, True)],
        [],
    ]
    expected = {}
    for version, changes in enumerate(batches):
        changes_df = spark.createDataFrame(
            changes, f"key string, n int, {DELETED_COLUMN} boolean"
        )
        table.upsert(changes_df, version)
        for key, n, is_deleted in changes:
            expected[key] = n
            if is_deleted:
                del expected[key]
        assert_same_rows(table.read(), expected.items())
        assert len(table.log.pieces()["undated"]) <= 2


def get_scanned_partitions(df):
    return {Path(path).parent.name.partition("=")[2] for path in df.inputFiles()}


def test_update_prunes_partitions_with_many_distinct_date_strings(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["day"], parse_date(F.col("day"))
    )
    existing_rows = [
        ("0900-01-01", 1),
        ("2022-09-02", 2),
        ("2022-09-03", 3),
        ("junk 7", 4),
    ]
    table.upsert(spark.createDataFrame(existing_rows, COUNTS_SCHEMA), 0)
    increments = [
        ("0900-01-01", 5),
        ("2022-09-04", 7),
        *((f"junk {n}", 1) for n in range(1500)),
    ]
    totals_df = table.plus(spark.createDataFrame(increments, COUNTS_SCHEMA))
    assert_same_rows(
        totals_df, (dict(increments) | {"0900-01-01": 6, "junk 7": 5}).items()
    )
    assert get_scanned_partitions(totals_df) == {"0900-01-01", "undated"}


def test_ledger_compacts_per_partition_without_data_loss(spark, tmp_path):
    ledger = Ledger(
        spark, f"{tmp_path}/ledger", COUNTS_SCHEMA, ["n"], parse_date(F.col("day")), 2
    )
    target = KeyedTable(spark, f"{tmp_path}/result", COUNTS_SCHEMA, ["n"])
    ledger.record(spark.createDataFrame([("2022-09-01", 0)], COUNTS_SCHEMA))
    target.upsert(ledger.unreflected(target), 0)
    for row_count in (1, 2, 3):
        ledger.record(
            spark.createDataFrame(
                [("2022-09-02", n + 1) for n in range(row_count)], COUNTS_SCHEMA
            )
        )
    assert ledger.log.pieces() == {"2022-09-01": [0], "2022-09-02": [3]}
    assert_same_rows(ledger.unreflected(target).select("n"), [(1,), (2,), (3,)])
    assert [Path(path).name[:2] for path in ledger.log.unused_folders()] == ["v1"]


def test_boundary_dates_are_partitioned_and_read_back(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["day"], F.col("day").try_cast("date"), 1
    )
    valid_days = ["0001-01-01", "1582-10-10", "1969-12-31", "1970-01-01", "9999-12-31"]
    days = [
        *valid_days,
        "0000-12-31",
        "-0044-03-15",
        "+10000-01-01",
        "+5881580-07-11",
        "junk",
    ]
    df = spark.createDataFrame([(day, 1) for day in days], COUNTS_SCHEMA)
    for version in range(2):
        table.upsert(table.plus(df), version)
    assert (
        table.log.days_of(df) == table.log.pieces().keys() == {*valid_days, "undated"}
    )
    assert_same_rows(table.read_in_ranges(), [(day, 2) for day in days])


@pytest.mark.parametrize("as_column", [True, False])
def test_ledger_deduplicates_per_dump_and_flags_first_delivery(
    spark, tmp_path, as_column
):
    ledger = Ledger(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["n"],
        parse_date(F.col("day")),
        implied=["day"],
    )
    for dump_seq, keys in [(1, [1, 1, 2]), (None, [2, 3]), (1, [1, 3, 4]), (None, [3])]:
        df = spark.createDataFrame([("2022-09-01", n) for n in keys], COUNTS_SCHEMA)
        if as_column:
            ledger.record(df.withColumn("dump_seq", F.lit(dump_seq)))
        else:
            ledger.record(df, dump_seq)
    first_deliveries = [(1, 1, True), (2, 1, True), (3, None, True), (4, 1, True)]
    redeliveries = [(2, None, False), (3, 1, False)]
    assert_same_rows(
        ledger.log.read().select("n", "dump_seq", "is_first"),
        first_deliveries + redeliveries,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000)
    keys_df = spark.range(0, 300_000, 10)
    filtered_df = apply_bloom_filter(df, keys_df, ["id"])
    assert (
        filtered_df.filter("id % 10 = 0").count() == 30_000
        and filtered_df.count() < 30_100
    )


def test_store_table_is_atomic_and_cannot_overwrite_dump_snapshot(
    spark, tmp_path, stop_before_commit
):
    root = str(tmp_path)
    store_table(spark.range(1), root, "user_dim")
    with stop_before_commit("user_dim"):
        store_table(spark.range(2), root, "user_dim")
    assert scan_snapshot(spark, root, "user_dim").count() == 1
    write_snapshot(spark.range(3), root, "user_dim", 0)
    with pytest.raises(ValueError, match="kept up to date from dumps"):
        store_table(spark.range(4), root, "user_dim")


def test_failed_write_preserves_published_output(spark, tmp_path):
    path = f"{tmp_path}/report"
    publish_table(spark.range(2), path)
    with pytest.raises(Exception, match="made to fail"):
        publish_table(
            spark.range(1).select(F.raise_error("made to fail").cast("int")), path
        )
    assert spark.read.parquet(path).count() == 2


def test_superseded_output_is_retained(spark, tmp_path):
    publish_table(spark.range(2), f"{tmp_path}/report")
    assert publish_table(spark.range(3), f"{tmp_path}/report").count() == 3
    (superseded_dir,) = (tmp_path / "_superseded").iterdir()
    assert spark.read.parquet(str(superseded_dir)).count() == 2


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_scratch_root(make_session("yarn", "hdfs:///scratch/")) == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session("yarn", None))


def test_local_session_gets_default_checkpoint_dir():
    spark = make_session("local[2]", None)
    scratch_root = get_scratch_root(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(scratch_root)
