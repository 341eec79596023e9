"""Test streaming jobs against brute-force results with late files, duplicates and mid-batch failures.

All test data is synthetic, including the malformed lines and API responses.
"""

import json
import os
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, time, timedelta
from functools import partial

import pytest

from studytrail.sources.daily import KeyedTable
from studytrail.sources.versioned import VersionedTable
from studytrail.streaming.closed_days import stream_closed_day_counts
from studytrail.streaming.error_windows import stream_error_windows
from studytrail.streaming.last_seen import stream_last_seen
from studytrail.streaming.participation import stream_section_participation
from studytrail.streaming.request_summary import (
    stream_request_counts,
    stream_request_dumps,
)
from studytrail.streaming.upload_checks import stream_upload_confirmations
from studytrail.streaming.user_dumps import QUARANTINE_SCHEMA, stream_user_dump_upserts
from studytrail.streaming.visits import stream_course_visits
from tests.awkward_tables import EdgeCaseTables, get_arrow_schema, write_tables
from tests.comparison import assert_same_rows
from tests.landed_files import land_dump, land_parquet

RAW_REQUESTS = EdgeCaseTables(seed=5).requests()
Request = namedtuple("Request", get_arrow_schema("requests").names[:-1])


def deduplicate_requests(rows, *required_fields):
    requests = {Request(*(row[name] for name in Request._fields)) for row in rows}
    return [
        r
        for r in requests
        if all(getattr(r, name) is not None for name in required_fields)
    ]


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups.items()


@pytest.fixture
def stream_with_a_stop(spark, tmp_path, stop_before_commit):
    """Stream rows in three runs: the second fails before commit and the third includes duplicates."""

    def run_with_failure(job, table, rows, failing_table):
        landing_dir = tmp_path / "landing"
        state_dir = str(tmp_path / "state")
        land_parquet(landing_dir, table, rows[0::3])
        job(spark, str(landing_dir), state_dir)
        land_parquet(landing_dir, table, rows[1::3])
        with stop_before_commit(failing_table):
            job(spark, str(landing_dir), state_dir)
        land_parquet(landing_dir, table, rows[2::3] + rows[::5])
        return job(spark, str(landing_dir), state_dir)

    return run_with_failure


def test_request_counts(stream_with_a_stop):
    counts_df = stream_with_a_stop(
        stream_request_counts, "requests", RAW_REQUESTS, "counts"
    )
    valid_requests = deduplicate_requests(
        RAW_REQUESTS, "user_id", "course_id", "timestamp_day"
    )
    daily_groups = group_by_key(
        valid_requests, lambda r: (str(r.user_id), str(r.course_id), r.timestamp_day)
    )
    assert_same_rows(
        counts_df,
        [(*key, sum(r.id is not None for r in group)) for key, group in daily_groups],
    )


def test_late_arriving_dump_files_are_counted_exactly_once(spark, tmp_path, catalog):
    request = {"user_id": 1, "course_id": 7, "timestamp_day": "2022-09-01"}
    landing_dir = tmp_path / "landing"
    state_dir = str(tmp_path / "state")
    land_dump(landing_dir, "requests", 2, [request | {"id": "a"}, '"never closed'])
    land_dump(
        landing_dir, "requests", 2, [request | {"id": "a"}, request | {"id": "b"}]
    )
    stream_request_dumps(spark, str(landing_dir), state_dir, catalog, files_per_batch=1)
    land_dump(
        landing_dir, "requests", 1, [request | {"id": "b"}, request | {"id": "c"}]
    )
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(next(landing_dir.glob("*/dump_seq=1/*")), (old_mtime, old_mtime))
    counts_df = stream_request_dumps(spark, str(landing_dir), state_dir, catalog)
    assert_same_rows(counts_df, [("1", "7", "2022-09-01", 3)])
    assert VersionedTable(spark, f"{state_dir}/quarantine").read().count() == 1


def test_deduplicates_requests_across_text_and_parquet_sources(
    spark, tmp_path, catalog
):
    request = {"id": "a", "ts": datetime(2022, 9, 1, 8), "timestamp_day": "2022-09-01"}
    request |= {"user_id": 1, "course_id": 7, "http_status": 200, "dump_seq": 1}
    land_dump(tmp_path / "lines", "requests", 1, [request])
    land_parquet(
        tmp_path / "typed", "requests", [request, request | {"http_status": 500}]
    )
    archive_dir = f"{tmp_path}/archive"
    stream_request_dumps(
        spark, f"{tmp_path}/lines", f"{tmp_path}/a", catalog, archive=archive_dir
    )
    counts_df = stream_request_counts(
        spark, f"{tmp_path}/typed", f"{tmp_path}/b", archive=archive_dir
    )
    assert_same_rows(counts_df, [("1", "7", "2022-09-01", 2)])


def test_last_seen(stream_with_a_stop):
    result_df = stream_with_a_stop(
        stream_last_seen, "requests", RAW_REQUESTS, "last_seen"
    )
    expected = []
    for user, requests in group_by_key(
        deduplicate_requests(RAW_REQUESTS, "user_id", "ts"), lambda r: r.user_id
    ):
        course_events = [
            (r.ts, r.course_id) for r in requests if r.course_id is not None
        ]
        timestamps = [r.ts for r in requests]
        expected.append(
            (
                user,
                min(timestamps),
                max(timestamps),
                *max(course_events, default=(None, None)),
            )
        )
    assert_same_rows(result_df, expected)


def test_replaying_already_written_batch_preserves_state(spark, tmp_path):
    first_ts = datetime(2022, 9, 1)
    last_ts = datetime(2022, 9, 2)
    landing_dir = tmp_path / "landing"
    state_dir = tmp_path / "state"
    land_parquet(
        landing_dir, "requests", [{"user_id": 1, "ts": last_ts, "course_id": 7}]
    )
    stream_last_seen(spark, str(landing_dir), str(state_dir))
    for commit_file in (state_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    land_parquet(
        landing_dir, "requests", [{"user_id": 1, "ts": first_ts, "course_id": 8}]
    )
    assert_same_rows(
        stream_last_seen(spark, str(landing_dir), str(state_dir)),
        [(1, first_ts, last_ts, last_ts, 7)],
    )


def test_error_windows(stream_with_a_stop):
    result_df = stream_with_a_stop(
        stream_error_windows, "requests", RAW_REQUESTS, "windows"
    )
    totals, errors = Counter(), Counter()
    for r in deduplicate_requests(RAW_REQUESTS, "ts"):
        latest_start = r.ts.replace(
            minute=r.ts.minute // 15 * 15, second=0, microsecond=0
        )
        for start in (
            latest_start - timedelta(minutes=offset) for offset in (0, 15, 30, 45)
        ):
            totals[start] += 1
            errors[start] += r.http_status in range(500, 600)
    expected = []
    for start, total in totals.items():
        error_count = errors[start]
        should_alert = error_count >= 5 and 5 * error_count >= total
        expected.append(
            (
                start,
                start + timedelta(hours=1),
                total,
                error_count,
                error_count / total,
                should_alert,
            )
        )
    assert_same_rows(result_df, expected)


def test_course_visits(stream_with_a_stop):
    result_df = stream_with_a_stop(
        stream_course_visits, "requests", RAW_REQUESTS, "visits"
    )
    valid_requests = deduplicate_requests(RAW_REQUESTS, "user_id", "course_id", "ts")
    expected = []
    for key, requests in group_by_key(
        valid_requests, lambda r: (r.user_id, r.course_id)
    ):
        visits = []
        for ts in sorted(r.ts for r in requests):
            if not visits or ts - visits[-1][-1] > timedelta(minutes=30):
                visits.append([])
            visits[-1].append(ts)
        expected += [(*key, visit[0], visit[-1], len(visit)) for visit in visits]
    assert_same_rows(result_df, expected)


def test_section_participation(stream_with_a_stop, tmp_path):
    enrollments = [
        (1, 1, 1),
        (1, 1, 1),
        (1, 1, 2),
        (1, 2, 1),
        (1, 3, None),
        (2, 1, 1),
        (2, 99, 1),
    ]
    student = {"workflow_state": "active", "type": "StudentEnrollment"}
    snapshots_dir = write_tables(
        tmp_path / "snapshots",
        enrollment_term_dim=[{"id": 1, "sis_source_id": "2022.Fall"}],
        course_section_dim=[
            {"id": section, "enrollment_term_id": 1} for section in (1, 2)
        ],
        enrollment_dim=[
            student
            | {"course_section_id": section, "user_id": user, "course_id": course}
            for section, user, course in [*enrollments, (3, 1, 1), (1, None, 1)]
        ],
    )
    job = partial(stream_section_participation, snapshots=snapshots_dir)
    result_df = stream_with_a_stop(job, "requests", RAW_REQUESTS, "section_weeks")
    weekly_participants = {
        (section, r.ts.date() - timedelta(days=r.ts.weekday()), user)
        for r in deduplicate_requests(RAW_REQUESTS, "ts", "course_id")
        for section, user, course in enrollments
        if (r.user_id, r.course_id) == (user, course)
    }
    sizes = {1: 3, 2: 2}
    counts = Counter((section, week) for section, week, _ in weekly_participants)
    assert_same_rows(
        result_df, [(s, w, n, sizes[s], n / sizes[s]) for (s, w), n in counts.items()]
    )


@pytest.mark.parametrize("dies_at", ["day_counts", "open_requests"])
def test_closed_days(spark, tmp_path, stop_before_commit, dies_at):
    valid_rows = [
        row
        for row in RAW_REQUESTS
        if row["course_id"] is not None and row["ts"] is not None
    ]
    valid_rows.sort(key=lambda row: row["dump_seq"])
    max_ts_before_dump = {
        dump: max(
            (row["ts"] for row in valid_rows if row["dump_seq"] < dump),
            default=datetime.min,
        )
        for dump in {row["dump_seq"] for row in valid_rows}
    }

    def is_closed(ts, dump_seq):
        return (
            datetime.combine(ts, time()) + timedelta(hours=24 + 48)
            <= max_ts_before_dump[dump_seq]
        )

    landing_dir = tmp_path / "landing"
    state_dir = str(tmp_path / "state")
    land_parquet(landing_dir, "requests", valid_rows[:300])
    stream_closed_day_counts(spark, str(landing_dir), state_dir)
    land_parquet(landing_dir, "requests", valid_rows[300:1100])
    with stop_before_commit(dies_at):
        stream_closed_day_counts(spark, str(landing_dir), state_dir)
    land_parquet(landing_dir, "requests", valid_rows[1100:])
    result_df = stream_closed_day_counts(spark, str(landing_dir), state_dir)

    late_rows = [row for row in valid_rows if is_closed(row["ts"], row["dump_seq"])]
    on_time_rows = deduplicate_requests(
        row for row in valid_rows if not is_closed(row["ts"], row["dump_seq"])
    )
    on_time_counts = Counter((r.course_id, r.ts.date()) for r in on_time_rows)
    late_counts = Counter((row["course_id"], row["ts"].date()) for row in late_rows)
    assert on_time_counts and late_counts
    assert_same_rows(
        result_df,
        [
            (*key, on_time_counts[key], late_counts[key])
            for key in on_time_counts | late_counts
        ],
    )
    assert_same_rows(
        VersionedTable(spark, f"{state_dir}/late_rows").read(),
        map(dict.values, late_rows),
    )
    open_requests = VersionedTable(spark, f"{state_dir}/open_requests").read().collect()
    assert open_requests and not any(
        is_closed(row.ts, max(max_ts_before_dump)) for row in open_requests
    )


def test_redelivered_dump_does_not_reopen_closed_days(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    state_dir = str(tmp_path / "state")
    rows = [
        {"course_id": 7, "ts": datetime(2022, 9, 9 * n), "dump_seq": n}
        for n in (1, 2, 3)
    ]
    for batch in (rows, rows[:1]):
        land_parquet(landing_dir, "requests", batch)
        result_df = stream_closed_day_counts(spark, str(landing_dir), state_dir)
    assert_same_rows(
        result_df.select("requests", "late_rows"), [(1, 1), (1, 0), (1, 0)]
    )


def test_user_dump_upserts(spark, stream_with_a_stop, catalog, tmp_path):
    rows = [
        ("8-b", 1, "user_dim", 8, "1\t\tNewest"),
        ("7-a", 1, "user_dim", 7, "1\t5\tOldest"),
        ("8-a", 9, "user_dim", 8, "1\t5\tEarlier file"),
        ("7-a", 2, "user_dim", 7, "01\t\tEarlier line"),
        ("7-a", 10, "user_dim", 7, "01\t\tGone since"),
        ("7-a", 4, "user_dim", 7, '"never closed'),
        ("7-a", 5, "user_dim", 7, "\\N\t\tNo id"),
        ("roles", 1, "role_dim", 9, "1\t\tTeacher"),
    ]
    lines = [dict(zip(get_arrow_schema("dump_lines").names, row)) for row in rows]
    job = partial(stream_user_dump_upserts, catalog=catalog)
    users_df = stream_with_a_stop(job, "dump_lines", lines, "users")
    assert_same_rows(
        users_df.drop("global_id", "sortable_name"),
        [("1", None, "Newest", 7, 8), ("01", None, "Gone since", 7, 7)],
    )
    keys = ["file_name", "line_no"]
    quarantine = KeyedTable(
        spark, f"{tmp_path}/state/quarantine", QUARANTINE_SCHEMA, keys
    )
    assert_same_rows(quarantine.read().select(*keys), [("7-a", 4)])


def test_upload_confirmations(stream_with_a_stop):
    def has_id(body):
        try:
            return "id" in json.loads(body).keys()
        except (TypeError, ValueError, AttributeError):
            return False

    responses = EdgeCaseTables(seed=5).api_responses()
    result_df = stream_with_a_stop(
        stream_upload_confirmations, "api_responses", responses, "uploads"
    )
    expected = []
    for upload in (row for row in responses if row["kind"] == "upload"):
        subject, uploaded_at = upload["subject"], upload["fetched_at"]
        profile_checks = [
            (row["fetched_at"], row["response_id"])
            for row in responses
            if (row["kind"], row["http_status"], row["subject"])
            == ("profile", 200, subject)
            and timedelta() <= uploaded_at - row["fetched_at"] <= timedelta(minutes=10)
        ]
        checked_at, check_id = max(profile_checks, default=(None, None))
        is_confirmed = has_id(upload["body"])
        expected.append(
            (
                upload["response_id"],
                subject,
                uploaded_at,
                is_confirmed,
                check_id,
                checked_at,
            )
        )
    assert_same_rows(result_df, expected)
