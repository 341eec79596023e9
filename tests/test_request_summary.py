"""Test the daily request summary under both merge rules, plus request log compaction and exports."""

from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studytrail.operators.request_log import (
    daily_request_counts,
    dedupe_requests,
    merge_summaries,
)
from studytrail.operators.shapes import StageShape
from studytrail.plans.request_log.history import (
    request_log_compaction,
    request_summary_by_term,
)
from studytrail.plans.request_log.summary import (
    get_current_term,
    export_requests_csv,
    merge_requests_exact,
    scan_archive_or_empty,
    open_summary_table,
    update_request_summary,
    update_request_summary_exact,
    withdraw_request_dump,
)
from studytrail.sources.daily import DatePartitionedTable, KeyedTable
from studytrail.sources.sinks import publish_csv
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows
from tests.landed_files import land_dump, read_csv, read_parquet

DAY, NEXT_DAY = "2022-09-01", "2022-09-02"
COLUMNS = ["id", "user_id", "course_id", "timestamp_day"]
SCHEMA = ", ".join(f"{name} string" for name in COLUMNS)
DUMPS = {
    1: [
        ("r1", "1", "7", DAY),
        ("r2", "1", "7", DAY),
        ("r2", "1", "7", DAY),
        ("r3", "2", "7", DAY),
        ("r4", "3", "7", DAY),
        ("r5", "3", "7", DAY),
        ("r6", None, "7", DAY),
        ("r7", "1", None, DAY),
        (None, "10", "7", DAY),
    ],
    2: [
        ("r8", "1", "7", DAY),
        ("r9", "1", "7", DAY),
        ("r10", "2", "7", DAY),
        ("r11", "2", "7", DAY),
        ("r4", "3", "7", DAY),
        ("r5", "3", "7", DAY),
        ("r12", "1", "7", NEXT_DAY),
    ],
    3: [("r13", "1", "7", NEXT_DAY)],
}
KEYS = [
    ("1", "7", DAY),
    ("1", "7", NEXT_DAY),
    ("10", "7", DAY),
    ("2", "7", DAY),
    ("3", "7", DAY),
]


def summary(*counts):
    return [(*key, count) for key, count in zip(KEYS, counts) if count is not None]


@pytest.fixture
def run(spark, tmp_path, catalog):
    """Provide a function that lands the given dumps, runs a job and returns its stage shapes."""
    terms_df = spark.sql("VALUES ('FALL', 2022), ('SPRING', 2023) AS terms(term, year)")

    def land_and_run(job, *dump_seqs, **options):
        for dump_seq in dump_seqs:
            rows = [dict(zip(COLUMNS, row)) for row in DUMPS[dump_seq]]
            land_dump(tmp_path / "landing", "requests", dump_seq, rows)
        landing_dir = f"{tmp_path}/landing"
        archive_dir = f"{tmp_path}/archive"
        return job(
            spark,
            landing_dir,
            catalog,
            archive_dir,
            terms_df,
            out=str(tmp_path),
            **options,
        )

    return land_and_run


@pytest.fixture
def archived(spark, tmp_path):
    return lambda: scan_archive_or_empty(spark, f"{tmp_path}/archive")


def test_default_merge_undercounts_and_is_not_idempotent(spark):
    first_df, second_df = (
        daily_request_counts(spark.createDataFrame(DUMPS[n], SCHEMA)) for n in (1, 2)
    )
    merged_df = merge_summaries(first_df, second_df)
    assert_same_rows(merged_df, summary(2, 1, 0, 3, 2))
    assert_same_rows(merge_summaries(merged_df, second_df), summary(2, 1, 0, 5, 2))


def test_merges_each_dump_exactly_once_despite_failures(
    run, archived, tmp_path, stop_before_commit
):
    assert archived().isEmpty()
    shapes = run(update_request_summary, 1)
    assert shapes == [
        StageShape("dump 1", 9, 12),
        StageShape("batch 1", 4, 4),
        StageShape("archive", 4, 4),
    ]
    with stop_before_commit("counts"):
        run(update_request_summary, 2)
    assert_same_rows(archived(), summary(2, None, 0, 1, 2))
    run(update_request_summary)
    assert run(update_request_summary) == [StageShape("archive", 5, 4)]
    assert read_csv(tmp_path / "FALL2022_requests") == [
        ["user_id", "course_id", "timestamp_day", "requests"],
        *(list(map(str, row)) for row in summary(2, 1, 0, 3, 2)),
    ]


def test_pending_dumps_are_merged_in_order(run, archived):
    run(update_request_summary, 2, 1)
    assert_same_rows(archived(), summary(2, 1, 0, 3, 2))


@pytest.mark.parametrize(("merged", "late"), [((1, 3), 2), ((2,), 1)])
def test_out_of_order_dump_is_skipped_and_logged(run, caplog, merged, late):
    *_, archive_shape = run(update_request_summary, *merged)
    assert run(update_request_summary, late) == [
        StageShape(f"skipped dump {late}", 0, 0),
        archive_shape,
    ]
    assert f"Dump {late} landed after later ones" in caplog.text


@pytest.mark.parametrize("job", [update_request_summary, update_request_summary_exact])
def test_multiline_parsing_and_null_markers_are_configurable(
    run, archived, tmp_path, job
):
    request = {"id": "NA", "user_id": 1, "course_id": 7, "timestamp_day": DAY}
    rows = [
        request | {"url": '"a\nb"'},
        request | {"url": '"a\nc"'},
        request | {"user_id": "-"},
    ]
    land_dump(tmp_path / "landing", "requests", 1, rows)
    assert run(job, multi_line=True, extra_nulls=["-"])[0] == StageShape(
        "dump 1", 3, 12
    )
    assert_same_rows(archived(), [("1", "7", DAY, 2)])


def test_invalid_archive_is_not_treated_as_empty(run, tmp_path):
    (tmp_path / "archive").write_text("made up for the test: not an archive")
    with pytest.raises(ValueError, match="not a request archive"):
        run(update_request_summary, 1)


def test_merge_fails_on_corrupt_archive(run, tmp_path):
    run(update_request_summary, 1)
    for part_file in (tmp_path / "archive" / "counts").glob("*/*/part-*"):
        part_file.write_text("made up for the test: not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run(update_request_summary, 2)


@pytest.mark.parametrize("job", [update_request_summary, update_request_summary_exact])
def test_dump_with_only_malformed_lines_is_quarantined(spark, run, tmp_path, job):
    land_dump(
        tmp_path / "landing", "requests", 1, ['"made up for the test: never closed']
    )
    assert run(job)[0] == StageShape("dump 1", 0, 12)
    assert spark.read.parquet(f"{tmp_path}/archive/quarantine").count() == 1


@pytest.mark.parametrize("order", [1, -1])
def test_archive_rejects_different_merge_rule(run, order):
    first_job, second_job = [update_request_summary, update_request_summary_exact][
        ::order
    ]
    run(first_job, 1)
    with pytest.raises(ValueError, match="is kept by"):
        run(second_job, 2)


def test_any_later_run_recovers_exact_counts(
    spark, run, archived, tmp_path, stop_before_commit
):
    run(update_request_summary_exact, 2)
    with stop_before_commit("counts"):
        run(update_request_summary_exact, 1, dump_seq=1)
    run(update_request_summary_exact, dump_seq=2)
    assert_same_rows(archived(), summary(4, 1, 0, 3, 2))

    log = open_summary_table(spark, f"{tmp_path}/archive").log
    previous_version = log.version()
    run(update_request_summary_exact, 3)
    assert_same_rows(archived(), summary(4, 2, 0, 3, 2))
    assert_same_rows(
        log.read(after=previous_version).select("timestamp_day"), [(NEXT_DAY,)]
    )


def spy_on(target, method_name):
    return patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


def test_dump_is_cached_once_and_recorded_without_sorting(
    spark, run, monkeypatch, capsys
):
    run(update_request_summary_exact, 1)
    original_append = DatePartitionedTable.append

    def explain_and_append(table, df, *args):
        if table.path.endswith("/counted"):
            df.explain()
        original_append(table, df, *args)

    monkeypatch.setattr(DatePartitionedTable, "append", explain_and_append)
    with spy_on(type(spark.range(0)), "persist") as persist_spy:
        run(update_request_summary_exact, 2)
    assert persist_spy.call_count == 1
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_looks_up_only_dates_with_existing_counts(run, archived):
    run(update_request_summary_exact, 1)
    with spy_on(KeyedTable, "plus") as plus_spy:
        run(update_request_summary_exact, 2)
    _, increments_df = plus_spy.call_args.args
    assert_same_rows(increments_df, summary(2, None, None, 2, None))
    assert_same_rows(archived(), summary(4, 1, 0, 3, 2))


@pytest.mark.parametrize(
    ("job", "first"), [(update_request_summary, 2), (update_request_summary_exact, 4)]
)
@pytest.mark.usefixtures("many_partitions")
def test_export_shuffles_archive_once(run, tmp_path, capsys, job, first):
    run(job, 1)
    with patch(f"{job.__module__}.publish_csv", wraps=publish_csv) as publish_spy:
        assert run(job, 2)[-1] == StageShape("archive", 5, 4)
    publish_spy.call_args.args[0].explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = [list(map(str, row)) for row in summary(first, 1, 0, 3, 2)]
    assert read_csv(tmp_path / "FALL2022_requests")[1:] == expected


@pytest.mark.parametrize("dies_at", ["counted", "corrections", "counts"])
def test_withdrawal_preserves_requests_from_other_dumps(
    spark, run, archived, tmp_path, stop_before_commit, dies_at
):
    archive_dir = f"{tmp_path}/archive"
    for dump_seq in (1, 2):
        run(update_request_summary_exact, dump_seq)
    with stop_before_commit(dies_at):
        withdraw_request_dump(spark, archive_dir, 1)
    corrections = [
        ("1", "7", DAY, 4, 2),
        ("10", "7", DAY, 0, None),
        ("2", "7", DAY, 3, 2),
    ]
    assert_same_rows(withdraw_request_dump(spark, archive_dir, 1), corrections)
    assert_same_rows(archived(), summary(2, 1, None, 2, 2))
    assert open_summary_table(spark, archive_dir).log.pieces()[NEXT_DAY] == [1]


def test_withdrawn_dump_can_be_reingested(
    spark, run, archived, tmp_path, stop_before_commit
):
    archive_dir = f"{tmp_path}/archive"
    run(update_request_summary_exact, 1)
    assert [
        withdraw_request_dump(spark, archive_dir, n).count() for n in (99, 1, 1)
    ] == [0, 4, 0]
    assert archived().isEmpty()
    run(update_request_summary_exact, 2)
    with stop_before_commit("counts"):
        withdraw_request_dump(spark, archive_dir, 2)
    run(update_request_summary_exact, dump_seq=1)
    assert_same_rows(archived(), summary(2, None, 0, 1, 2))


REQUESTS = st.tuples(
    *(st.sampled_from(values) for values in (["a", "b", None], "12", "7", [DAY, ""]))
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.lists(REQUESTS, max_size=12), min_size=2, max_size=3))
def test_exact_summary_matches_distinct_count_over_all_batches(
    spark, tmp_path_factory, batches
):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    for batch in batches:
        merge_requests_exact(spark.createDataFrame(batch, SCHEMA), archive_dir)
    counts = Counter()
    for request_id, *key in set().union(*batches):
        counts[tuple(key)] += request_id is not None
    expected = [(*key, count) for key, count in counts.items()]
    assert_same_rows(scan_archive_or_empty(spark, archive_dir), expected)


def test_deduplication_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    deliveries = [("r", *row, dump_seq) for row in rows for dump_seq in (1, 2)]
    requests_df = spark.createDataFrame(
        deliveries, ["id", "url", "user_agent", "dump_seq"]
    )
    assert dedupe_requests(requests_df, "id").count() == len(rows)
    assert_same_rows(dedupe_requests(requests_df).drop("id"), rows)


def test_rejects_missing_term_and_unsafe_export_name(spark, archived, tmp_path):
    with pytest.raises(ValueError, match="names no term"):
        get_current_term(spark.createDataFrame([], "term string, year int"))
    with pytest.raises(ValueError, match="can't name an export"):
        export_requests_csv(archived(), str(tmp_path), "../FALL", "2022")


@pytest.fixture
def small_log(tmp_path):
    request = {"id": "r", "user_id": 1, "course_id": 7, "dump_seq": 1}
    return write_tables(
        tmp_path / "data",
        requests=[
            request | {"timestamp_day": day} for day in (DAY, DAY, NEXT_DAY, "", None)
        ],
        enrollment_term_dim=[
            {
                "id": 1,
                "date_start": datetime(2021, 9, 1),
                "date_end": datetime(2022, 9, 1),
            },
            {"id": 2, "date_start": datetime(2022, 9, 1, 12)},
        ],
    )


def test_compacted_log_is_partitioned_by_date(spark, small_log, tmp_path):
    for _ in range(2):
        assert request_log_compaction(spark, small_log, out=str(tmp_path)).count() == 4
    (stored_row,) = read_parquet(tmp_path / "request_log" / f"log_date={DAY}")
    assert (stored_row["timestamp_day"], stored_row["deliveries"]) == (DAY, 2)


def test_term_export_includes_only_dates_within_term(spark, small_log, tmp_path):
    request_summary_by_term(spark, small_log, out=str(tmp_path))
    export_dir = tmp_path / "requests_by_term"
    assert read_csv(export_dir / "term_id=1")[1:] == [
        ["1", "7", "", "1", "1", DAY, DAY]
    ]
    assert read_csv(export_dir / "term_id=2")[1:] == [
        ["1", "7", "", "2", "2", DAY, NEXT_DAY]
    ]
