"""Tests for snapshot refresh and change tracking. The corrupted lines are synthetic."""

import pytest

from studytrail.operators.dimensions import SNAPSHOT_COLUMNS
from studytrail.operators.shapes import StageShape
from studytrail.plans.dimensions.changes import (
    enrollment_state_history,
    login_snapshot_upsert,
)
from studytrail.plans.dimensions.quality import dump_quarantine
from studytrail.plans.dimensions.refresh import describe_snapshots, refresh_dimensions
from studytrail.sources.catalog import read_catalog
from studytrail.sources.dumps import LandedDump
from studytrail.sources.snapshots import scan_snapshot, write_snapshot
from tests.awkward_tables import DUMP_COLUMNS, write_tables
from tests.comparison import assert_same_rows
from tests.landed_files import land_dump, write_catalog


@pytest.fixture
def refresh(spark, tmp_path, catalog):
    """Return a function that lands role_dim dumps, keyed by dump_seq, and refreshes snapshots."""

    def run(dumps, **options):
        landing_dir = str(tmp_path / "landing")
        for dump_seq, rows in dumps.items():
            land_dump(tmp_path / "landing", "role_dim", dump_seq, rows)
        return refresh_dimensions(
            spark, landing_dir, catalog, str(tmp_path / "out"), **options
        )

    return run


def read_role_ids(spark, tmp_path):
    return sorted(
        row.id for row in scan_snapshot(spark, f"{tmp_path}/out", "role_dim").collect()
    )


def test_stores_valid_rows_and_quarantines_invalid_lines(spark, tmp_path, refresh):
    shapes = refresh({7: ["9\t1\tTeacher", "10", "10", "", '"broken']})
    assert len(shapes) == len(SNAPSHOT_COLUMNS)
    assert {StageShape("role_dim", 3, 3), StageShape("user_dim", 0, 5)} <= set(shapes)
    assert refresh({}) == shapes
    assert_same_rows(
        describe_snapshots(spark, f"{tmp_path}/out"),
        [
            ("role_dim", "id", 7, 3, 0, "10", "9"),
            ("role_dim", "local_id", 7, 3, 2, "1", "1"),
            ("role_dim", "name", 7, 3, 2, "Teacher", "Teacher"),
        ],
    )
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(
        quarantined.select("table_name", "dump_seq", "file_name", "raw_line", "reason"),
        [("role_dim", 7, "part-000.tsv", '"broken', "broken_quoting")],
    )


def test_dump_without_valid_rows_leaves_snapshot_unchanged(spark, tmp_path, refresh):
    refresh({7: ["1"]})
    assert StageShape("role_dim", 0, 3) in refresh({8: [], 9: ['"broken']})
    refresh({})
    assert read_role_ids(spark, tmp_path) == ["1"]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_falls_back_to_unapplied_dump_when_latest_is_empty(spark, tmp_path, refresh):
    refresh({7: ["1"]})
    refresh({8: ["2"], 9: []})
    assert read_role_ids(spark, tmp_path) == ["2"]


def test_quarantines_invalid_lines_from_every_unapplied_dump(spark, tmp_path, refresh):
    refresh({7: ["1", '"seven'], 8: ["2", '"eight']})
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "dump_seq", "raw_line"
    )
    assert_same_rows(quarantined, [(7, '"seven'), (8, '"eight')])
    assert read_role_ids(spark, tmp_path) == ["2"]


def test_reads_dump_once_for_valid_and_invalid_lines(spark, tmp_path, catalog):
    land_dump(tmp_path, "role_dim", 7, ["1", '"broken'])
    dump = LandedDump(spark, str(tmp_path), read_catalog(spark, catalog), "role_dim", 7)
    with dump.decoded(["id"], f"{tmp_path}/quarantine") as (valid_df, shape):
        next(tmp_path.glob("*/dump_seq=7/*.tsv")).write_text("changed\n")
        assert_same_rows(valid_df, [("1",)])
        assert shape.n_rows == spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_multiline_records_are_stored_and_quarantined_intact(spark, tmp_path, refresh):
    lines = ['1\t-\t"', "", 'a ""b""', '"', '2\t\t"x', 'y"\tsurplus', "3\tNA"]
    assert StageShape("role_dim", 2, 3) in refresh(
        {7: lines}, multi_line=True, extra_nulls=["-"]
    )
    snapshot = scan_snapshot(spark, f"{tmp_path}/out", "role_dim")
    assert_same_rows(snapshot, [("1", None, '\n\na "b"\n'), ("3", "NA", None)])
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "raw_line", "reason"
    )
    assert_same_rows(quarantined, [('2\t\t"x\ny"\tsurplus', "too_many_fields")])


def test_interrupted_refresh_leaves_previous_snapshot_readable(
    spark, tmp_path, refresh, stop_before_commit
):
    refresh({7: ["1"]})
    with stop_before_commit("role_dim"):
        refresh({8: ["2"]})
    assert read_role_ids(spark, tmp_path) == ["1"]
    refresh({})
    assert read_role_ids(spark, tmp_path) == ["2"]


def test_catalog_missing_required_column_fails_before_any_write(tmp_path, refresh):
    write_catalog(tmp_path, DUMP_COLUMNS | {"user_dim": "id:bigint"})
    with pytest.raises(ValueError, match="user_dim.sortable_name"):
        refresh({7: ["1"]})
    assert not (tmp_path / "out").exists()


def test_missing_landing_directory_raises(refresh):
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        refresh({})


def make_numbered_lines(table, dumps):
    return [
        {
            "file_name": f"{table}-{dump_seq}.tsv",
            "line_no": line_no,
            "table_name": table,
            "dump_seq": dump_seq,
            "raw_line": line,
        }
        for dump_seq, lines in dumps.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_login_upsert_applies_each_dump_exactly_once(
    spark, tmp_path, stop_before_commit
):
    def upsert_logins(dumps):
        snapshot_rows = [{"id": 1, "user_id": 5}, {"id": 2, "user_id": 6}]
        lines = make_numbered_lines("pseudonym_dim", dumps)
        data_dir = write_tables(
            tmp_path / "data", pseudonym_dim=snapshot_rows, dump_lines=lines
        )
        logins = login_snapshot_upsert(spark, data_dir, out=str(tmp_path))
        return logins.select("id", "user_id", "last_dump_seq", "in_latest_dump")

    first = {7: ["2\t\t60", "2\t\t61", "3\t\t7", '"broken']}
    second = {8: ["3"]}
    after_first = [("1", "5", None, False), ("2", "61", 7, True), ("3", "7", 7, True)]
    after_second = [
        ("1", "5", None, False),
        ("2", "61", 7, False),
        ("3", None, 8, True),
    ]
    assert_same_rows(upsert_logins(first), after_first)
    with stop_before_commit("all_logins"):
        upsert_logins(second)
    assert_same_rows(upsert_logins({}), after_first)
    assert_same_rows(upsert_logins(second), after_second)
    assert_same_rows(upsert_logins(first), after_second)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_enrollment_history_updates_incrementally(spark, tmp_path):
    def update_history(dumps):
        snapshot_rows = [
            {"id": 1, "course_section_id": 10},
            {"id": 2, "course_section_id": 10},
        ]
        lines = make_numbered_lines("enrollment_dim", dumps)
        data_dir = write_tables(
            tmp_path / "data", enrollment_dim=snapshot_rows, dump_lines=lines
        )
        return enrollment_state_history(spark, data_dir, out=str(tmp_path)).drop(
            "workflow_state"
        )

    first = {7: ["1\t\t11"]}
    second = {8: ["1\tother\t11", "2\t\t10"]}
    update_history(first)
    expected = [
        ("1", 1, "10", None, 7),
        ("1", 2, "11", 7, None),
        ("2", 1, "10", None, 7),
        ("2", 2, "10", 8, None),
    ]
    assert_same_rows(update_history(second), expected)
    assert_same_rows(update_history(first | second), expected)


def test_history_from_refreshed_snapshot_skips_earlier_dumps(spark, tmp_path):
    lines = make_numbered_lines(
        "enrollment_dim", {7: ["1\t\t10"], 8: ["1\t\t11"], 9: ["1\t\t12"]}
    )
    snapshot_rows = [{"id": 1, "course_section_id": 11}]
    data_dir = write_tables(tmp_path, enrollment_dim=snapshot_rows, dump_lines=lines)
    write_snapshot(
        scan_snapshot(spark, data_dir, "enrollment_dim"), data_dir, "enrollment_dim", 8
    )
    history = enrollment_state_history(spark, data_dir).drop("workflow_state")
    assert_same_rows(history, [("1", 1, "11", None, 9), ("1", 2, "12", 9, None)])


def test_quarantine_is_idempotent(spark, tmp_path):
    lines = make_numbered_lines("role_dim", {7: ['"broken', '"broken', "1"]})
    data_dir = write_tables(tmp_path / "data", dump_lines=lines)
    for _ in range(2):
        assert dump_quarantine(spark, data_dir, out=str(tmp_path)).count() == 2
    assert (tmp_path / "bad_lines" / "table=role_dim" / "dump_seq=7").is_dir()
