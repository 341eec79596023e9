"""Tests for the student activity report from snapshots and raw dumps. All users are fictional."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from studytrail.plans.activity.diagnostics import activity_stage_counts
from studytrail.plans.activity.listings import (
    enrollment_detail_sorted,
    user_logins_sorted,
)
from studytrail.plans.activity.report import (
    activity_report,
    student_last_activity,
    student_last_activity_by_user,
)
from studytrail.plans.dimensions.refresh import nightly_refresh_and_report
from studytrail.plans.inputs import Dimensions, read_dimensions
from studytrail.sources.snapshots import MissingTableError
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows
from tests.landed_files import land_dump, read_csv, read_parquet

NO_ACTIVITY_TS = datetime(1970, 1, 1)


def september_timestamp(day):
    return datetime(2022, 9, day)


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


CAMPUS_TABLES = {
    "user_dim": table(
        "id sortable_name",
        (1, "Lee, Ann"),
        (2, "Roe, Sam"),
        (3, "Roe, Sam"),
        (4, "Orr, Kai"),
        (5, ' Fox, "Noa" '),
        (6, "Day, Lou"),
    ),
    "pseudonym_dim": table(
        "id user_id sis_user_id last_request_at last_login_at current_login_at",
        (
            1,
            1,
            "P001",
            september_timestamp(10),
            september_timestamp(1),
            september_timestamp(5),
        ),
        (2, 1, None, september_timestamp(12), september_timestamp(7), None),
        (3, 2, "9", september_timestamp(2), None, september_timestamp(2)),
        (4, 3, "10", september_timestamp(20), None, september_timestamp(19)),
        (5, 5, None, None, None, None),
        (
            6,
            6,
            "P006",
            september_timestamp(30),
            september_timestamp(29),
            september_timestamp(30),
        ),
    ),
    "enrollment_term_dim": table(
        "id sis_source_id", (1, "2022.Fall"), (2, "2022.Spring")
    ),
    "course_section_dim": table("id enrollment_term_id", (10, 1), (11, 1), (12, 2)),
    "enrollment_dim": table(
        "id user_id course_section_id type workflow_state last_activity_at",
        (1, 1, 10, "StudentEnrollment", "active", september_timestamp(8)),
        (2, 1, 11, "StudentEnrollment", "active", september_timestamp(11)),
        (3, 1, 12, "StudentEnrollment", "active", september_timestamp(28)),
        (4, 2, 10, "StudentEnrollment", "active", september_timestamp(3)),
        (5, 3, 10, "StudentEnrollment", "active", None),
        (6, 4, 10, "StudentEnrollment", "active", september_timestamp(4)),
        (7, 5, 10, "StudentEnrollment", "active", None),
        (8, 6, 10, "TeacherEnrollment", "active", september_timestamp(30)),
        (9, 6, 11, "StudentEnrollment", "deleted", september_timestamp(30)),
        (10, 6, 99, "StudentEnrollment", "active", september_timestamp(30)),
    ),
}
FALL_REPORT = [
    (' Fox, "Noa" ', None, NO_ACTIVITY_TS, NO_ACTIVITY_TS, NO_ACTIVITY_TS),
    (
        "Lee, Ann",
        "P001",
        september_timestamp(11),
        september_timestamp(12),
        september_timestamp(7),
    ),
    (
        "Roe, Sam",
        "9",
        september_timestamp(3),
        september_timestamp(20),
        september_timestamp(19),
    ),
]


@pytest.fixture
def campus(tmp_path):
    return write_tables(tmp_path / "campus", **CAMPUS_TABLES)


def test_export_is_sorted_by_name_and_preserves_text(spark, campus, tmp_path):
    report_df = student_last_activity(
        spark, campus, run_date=date(2022, 10, 3), out=str(tmp_path)
    )
    assert_same_rows(report_df, FALL_REPORT)
    header, *rows = read_csv(tmp_path / "student_activity_20221003")
    assert header == report_df.columns
    assert [row[0] for row in rows] == [row[0] for row in FALL_REPORT]
    assert rows[0][1:3] == ["", "1970-01-01 00:00:00.000000"]


def test_rerun_overwrites_only_export_for_same_run_date(spark, campus, tmp_path):
    for term, day in [("2022.Fall", 3), ("2022.Fall", 4), ("2022.Spring", 4)]:
        run_date = date(2022, 10, day)
        student_last_activity(
            spark, campus, term=term, run_date=run_date, out=str(tmp_path)
        )
    assert len(read_csv(tmp_path / "student_activity_20221003")) == 1 + 3
    assert len(read_csv(tmp_path / "student_activity_20221004")) == 1 + 1


def test_grouping_by_user_id_separates_users_with_same_name(spark, campus):
    report_df = activity_report(read_dimensions(spark, campus), key="user_id")
    assert_same_rows(
        report_df.select("user_id", "sis_user_id"),
        [(1, "P001"), (2, "9"), (3, "10"), (5, None)],
    )


def test_duplicate_input_rows_do_not_affect_report(spark, campus):
    duplicated_dimensions = Dimensions(
        *(df.union(df) for df in read_dimensions(spark, campus))
    )
    assert_same_rows(activity_report(duplicated_dimensions), FALL_REPORT)


def test_avoids_join_fan_out_for_user_with_many_enrollments_and_logins(spark, tmp_path):
    skewed_tables = {
        name: [CAMPUS_TABLES[name][0] | {"id": row_id} for row_id in range(200_000)]
        for name in ("enrollment_dim", "pseudonym_dim")
    }
    data_dir = write_tables(tmp_path, **CAMPUS_TABLES | skewed_tables)
    report_df = student_last_activity(spark, data_dir)
    assert_same_rows(
        report_df,
        [
            (
                "Lee, Ann",
                "P001",
                september_timestamp(8),
                september_timestamp(10),
                september_timestamp(5),
            )
        ],
    )
    assert ("term_students", 200_000**2, 19) in activity_stage_counts(
        spark, data_dir
    ).collect()


def test_filters_are_pushed_down_to_scans(spark, campus, capsys):
    activity_report(read_dimensions(spark, campus)).explain("formatted")
    plan = capsys.readouterr().out
    for predicate in (
        "workflow_state,active",
        "type,StudentEnrollment",
        "sis_source_id,2022.Fall",
    ):
        assert f"EqualTo({predicate})" in plan
    assert "unique_name" not in plan


def test_missing_column_raises_analysis_exception(spark, campus):
    path = f"{campus}/pseudonym_dim.parquet"
    pq.write_table(pq.read_table(path).drop_columns("last_login_at"), path)
    with pytest.raises(AnalysisException, match="last_login_at"):
        student_last_activity(spark, campus)


def test_export_is_partitioned_by_term(spark, campus, tmp_path):
    student_last_activity_by_user(
        spark, campus, run_date=date(2022, 10, 3), out=str(tmp_path)
    )
    export_dir = tmp_path / "student_activity_by_user_20221003"
    assert [row[0] for row in read_csv(export_dir / "term_id=1")] == [
        "user_id",
        "1",
        "2",
        "3",
        "5",
    ]
    assert [row[0] for row in read_csv(export_dir / "term_id=2")] == ["user_id", "1"]


@pytest.mark.parametrize(
    ("listing", "name"),
    [
        (enrollment_detail_sorted, "enrollment_detail"),
        (user_logins_sorted, "user_logins"),
    ],
)
def test_listings_are_written_in_sorted_order(
    spark, many_partitions, sample_dir, tmp_path, listing, name
):
    listing(spark, sample_dir, out=str(tmp_path))
    ranks = [row["sort_rank"] for row in read_parquet(tmp_path / name)]
    assert len(list((tmp_path / name).glob("part-*"))) > 1
    assert ranks == sorted(ranks)
    assert all(ranks.index(rank) + 1 == rank for rank in ranks)


def test_missing_snapshot_prevents_export(spark, tmp_path, catalog):
    land_dump(tmp_path / "landing", "user_dim", 1, CAMPUS_TABLES["user_dim"])
    paths = [f"{tmp_path}/landing", catalog, f"{tmp_path}/snapshots", f"{tmp_path}/out"]
    with pytest.raises(MissingTableError, match="enrollment_dim"):
        nightly_refresh_and_report(spark, *paths, "2022.Fall", date(2022, 10, 3))
    assert not (tmp_path / "out").exists()


def test_nightly_job_resumes_after_interruption(
    spark, tmp_path, catalog, stop_before_commit
):
    for name, rows in CAMPUS_TABLES.items():
        land_dump(tmp_path / "landing", name, 1, rows)
    paths = [
        str(tmp_path / "landing"),
        catalog,
        str(tmp_path / "snapshots"),
        str(tmp_path),
    ]
    export_dir = tmp_path / "student_activity_20221003"

    with stop_before_commit("pseudonym_dim"):
        nightly_refresh_and_report(spark, *paths, "2022.Fall", date(2022, 10, 3))
    assert not export_dir.exists()
    user_snapshot_paths = sorted((tmp_path / "snapshots" / "user_dim").iterdir())

    report_df = nightly_refresh_and_report(
        spark, *paths, "2022.Fall", date(2022, 10, 3)
    )
    assert_same_rows(report_df, FALL_REPORT)
    assert len(read_csv(export_dir)) == 1 + 3
    assert (
        sorted((tmp_path / "snapshots" / "user_dim").iterdir()) == user_snapshot_paths
    )
