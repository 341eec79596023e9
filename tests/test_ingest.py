"""Tests for ingesting landed files into the tables that queries read. All input is synthetic."""

from datetime import datetime

from studytrail.operators.shapes import StageShape
from studytrail.plans.accounts.tree import account_activity_rollup
from studytrail.plans.dimensions.quality import schema_drift_check
from studytrail.plans.ingest import store_catalog, store_export, store_request_dumps
from studytrail.sources.snapshots import scan_snapshot
from tests.comparison import assert_same_rows
from tests.landed_files import land_dump, write_catalog, write_json_lines

REQUEST = {"ts": datetime(2022, 9, 1), "user_id": 1, "course_id": 2**53 + 1}


def test_ingests_each_request_dump_exactly_once(
    spark, tmp_path, catalog, stop_before_commit
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "tables")
    land_dump(landing_dir, "requests", 1, [REQUEST | {"id": "a"}, '"never closed'])
    assert store_request_dumps(spark, str(landing_dir), catalog, output_dir) == [
        StageShape("dump 1", 1, 12)
    ]
    land_dump(
        landing_dir, "requests", 2, [REQUEST | {"id": "a"}, REQUEST | {"id": "b"}]
    )
    with stop_before_commit("requests"):
        store_request_dumps(spark, str(landing_dir), catalog, output_dir)
    assert store_request_dumps(spark, str(landing_dir), catalog, output_dir) == [
        StageShape("dump 2", 2, 12)
    ]
    snapshot = scan_snapshot(spark, output_dir, "requests")
    assert_same_rows(snapshot.select("id", "dump_seq"), [("a", 1), ("a", 2), ("b", 2)])
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == 1


def test_ingests_late_arriving_dump(spark, tmp_path, catalog):
    for dump_seq in (2, 1):
        land_dump(tmp_path / "landing", "requests", dump_seq, [REQUEST])
        store_request_dumps(spark, f"{tmp_path}/landing", catalog, str(tmp_path))
    snapshot = scan_snapshot(spark, str(tmp_path), "requests")
    assert_same_rows(snapshot.select("dump_seq"), [(1,), (2,)])


def test_string_dump_ids_join_to_numeric_export_ids(spark, tmp_path, catalog):
    output_dir = str(tmp_path / "tables")
    land_dump(tmp_path / "landing", "requests", 1, [REQUEST])
    store_request_dumps(spark, f"{tmp_path}/landing", catalog, output_dir)
    exports = {
        "accounts": [{"id": 1}, {"id": 2, "parent_account_id": 1}],
        "courses": [{"id": 2**53, "account_id": 1}, {"id": 2**53 + 1, "account_id": 2}],
    }
    for table, rows in exports.items():
        store_export(
            spark,
            write_json_lines(tmp_path / f"{table}.jsonl", rows),
            table,
            output_dir,
        )
    assert_same_rows(
        account_activity_rollup(spark, output_dir), [(1, 2, 0, 1, 1), (2, 1, 1, 1, 1)]
    )


def test_catalog_versions_accumulate(spark, tmp_path):
    output_dir = str(tmp_path / "tables")
    for version, columns in [(1, "id:bigint"), (2, "id:int"), (2, "id:int")]:
        store_catalog(
            spark, write_catalog(tmp_path, {"role_dim": columns}), version, output_dir
        )
    expected = [(2, "role_dim", "id", "retyped", 1, 1, "bigint", "int")]
    assert_same_rows(schema_drift_check(spark, output_dir), expected)
