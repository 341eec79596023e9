"""Test traffic reports and request log audits against hand-computed results."""

from studytrail.plans.request_log import audits
from studytrail.plans.stages.tables import daily_counts_by_dump
from studytrail.plans.traffic import peaks, usage
from tests.comparison import assert_same_rows
from tests.small_rows import (
    MONDAY,
    ONE_MICROSECOND,
    redeliver,
    make_timestamp,
    make_date,
    request,
)

DAY = "2022-10-03"


def test_burst_window_spans_midnight_and_excludes_lower_bound(answer):
    start = make_timestamp(seconds=-30)
    end = make_timestamp(seconds=30)
    rows = [request(start, user) for user in (1, 2) for _ in range(29)]
    rows += [
        request(end - ONE_MICROSECOND, 1),
        request(end - ONE_MICROSECOND, 1),
        request(end, 2),
        redeliver(rows[-1]),
    ]
    assert_same_rows(
        answer(peaks.request_bursts, requests=rows),
        [(1, make_date(0), 31, end - ONE_MICROSECOND, 2)],
    )


def test_sessions_sharing_a_boundary_are_concurrent(answer):
    session_hours = {"a": (1, 2), "A": (2, 3), "b": (3,), "c": (23, 25)}
    rows = [
        request(make_timestamp(hours=n), session_id=name)
        for name, hours in session_hours.items()
        for n in hours
    ]
    assert_same_rows(
        answer(peaks.peak_concurrent_sessions, requests=rows),
        [
            (make_date(0), 4, 2, make_timestamp(hours=2)),
            (make_date(1), 1, 1, make_timestamp(hours=25)),
        ],
    )


def test_route_error_rates_normalize_numeric_segments_and_count_only_4xx_and_5xx(
    answer,
):
    statuses = (399, 400, 499, 500, 599, 600, None, 200)
    rows = [
        request(url=f"/c/{n}/2/x3/?q=/4#f", http_status=status)
        for n, status in enumerate(statuses)
    ]
    rows = [
        row | {"http_method": "GET"}
        for row in (*rows, request(user=None, url="/C/1#x?y"))
    ]
    assert_same_rows(
        answer(usage.route_error_rates, requests=rows),
        [
            ("/c/:id/:id/x3/", "GET", 8, 1, 2, 2, 0.5),
            ("/C/:id", "GET", 1, 0, 0, 0, 0.0),
        ],
    )


def test_usage_cube_distinguishes_null_values_from_subtotals(answer):
    rows = [request(controller="a"), request(course=99)]
    courses = [{"id": 1, "account_id": 5, "term": {"sis_term_id": "T"}}]
    group_keys = [("T", 5, "a"), ("T", 5, None), ("T", None, "a"), ("T", None, None)]
    group_keys += [(None, 5, "a"), (None, 5, None), (None, None, "a")]
    assert_same_rows(
        answer(usage.usage_cube, requests=rows, courses=courses),
        [
            *((grouping_id, *key, 1, 1) for grouping_id, key in enumerate(group_keys)),
            *((grouping_id, None, None, None, 1, 1) for grouping_id in range(7)),
            (7, None, None, None, 2, 1),
        ],
    )


def test_top_courses_are_ranked_by_users_then_requests_then_id(answer):
    users_by_course = {10: [1], 9: [1], 11: [1, 1, 1], 12: [1, 2], 13: [1, 2, 3]}
    rows = [
        request(MONDAY, user, course)
        for course, users in users_by_course.items()
        for user in users
    ]
    courses = [
        {"id": course, "account_id": 5 if course < 13 else None}
        for course in users_by_course
    ]
    top_courses_df = answer(
        usage.top_courses_per_account, requests=rows, courses=courses
    )
    ranking_df = top_courses_df.select("place", "course_id", "users", "requests")
    assert_same_rows(ranking_df, [(1, 12, 2, 2), (2, 11, 1, 3), (3, 9, 1, 1)])


def test_dump_audit_counts_each_data_quality_issue_separately(answer):
    valid_row = request()
    null_key_row = request(make_timestamp(1), None, id=None)
    rows = [
        valid_row,
        valid_row,
        null_key_row,
        redeliver(null_key_row),
        redeliver(request(None), 3),
    ]
    assert_same_rows(
        answer(audits.request_dump_audit, requests=rows),
        [
            (1, 3, 2, 0, 1, 1, 1, DAY, "2022-10-04"),
            (2, 1, 1, 1, 1, 1, 0, "2022-10-04", "2022-10-04"),
            (3, 1, 1, 0, 1, 0, 0, None, None),
        ],
    )


def test_id_conflicts_include_null_mismatches_but_not_redeliveries(answer):
    rows = [
        request(id="a"),
        redeliver(request(user=2, id="a", url=""), 3),
        redeliver(request(id="a"), 4),
    ]
    rows += [
        request(id="b"),
        redeliver(request(id="b")),
        request(id=None),
        request(user=2, id=None),
    ]
    conflicts_df = answer(audits.request_id_conflicts, requests=rows)
    assert_same_rows(conflicts_df, [("a", 2, 1, 4, ["user_id", "url"])])


def test_completeness_attributes_request_to_earliest_dump(answer):
    original = request()
    rows = [
        original,
        redeliver(original, 2),
        redeliver(original, 4),
        *(redeliver(request(), 4) for _ in range(3)),
    ]
    completeness_df = answer(audits.request_day_completeness, requests=rows)
    assert_same_rows(completeness_df, [(DAY, 1, 1, 1, 0.25), (DAY, 4, 3, 4, 1.0)])


def test_merge_drift_reports_undercounts_and_overcounts(answer):
    overlapping_row = request(user=2)
    duplicate_row = request(user=3)
    rows = [
        request(),
        redeliver(request()),
        overlapping_row,
        redeliver(overlapping_row),
        redeliver(request(user=2)),
    ]
    rows += [duplicate_row, redeliver(duplicate_row)]
    drift_df = answer(audits.summary_merge_drift, requests=rows)
    assert_same_rows(drift_df, [(1, 1, DAY, 1, 2, -1), (2, 1, DAY, 3, 2, 1)])


def test_daily_counts_are_computed_per_dump(answer):
    original = request()
    rows = [
        original,
        original,
        request(),
        redeliver(original),
        redeliver(request(id=None), 3),
        request(user=None),
    ]
    counts_df = answer(daily_counts_by_dump, requests=rows).select(
        "dump_seq", "requests"
    )
    assert_same_rows(counts_df, [(1, 2), (2, 1), (3, 0)])
