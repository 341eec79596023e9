"""Boundary tests for the engagement reports, with hand-computed expected results."""

from datetime import date, datetime

from studytrail.plans.engagement import classes, courses, users
from tests.comparison import assert_same_rows
from tests.small_rows import (
    MONDAY,
    TERMS,
    ONE_MICROSECOND,
    redeliver,
    make_timestamp,
    make_date,
    enrollment,
    request,
)


def test_median_averages_middle_values_for_even_class_size(answer):
    first_request = request()
    requests = [
        first_request,
        redeliver(first_request),
        request(make_timestamp(1)),
        request(None),
    ]
    requests += [request(user=user) for user in (2, 3, 5)]
    enrollments = [
        *map(enrollment, (1, 1, 2, 4, 6)),
        enrollment(5, course_section_id=2),
    ]
    assert_same_rows(
        answer(
            classes.student_course_engagement,
            requests=requests,
            enrollment_dim=enrollments,
            **TERMS
        ),
        [
            (1, 1, 3, 2, make_timestamp(1), 4, 1, 0.5),
            (2, 1, 1, 1, MONDAY, 4, 2, 0.5),
            (4, 1, 0, 0, None, 4, 3, 0.5),
            (6, 1, 0, 0, None, 4, 3, 0.5),
        ],
    )


def test_no_alert_at_exactly_fourteen_idle_days(answer):
    cutoff = datetime(2022, 10, 31)
    run_time = datetime(2022, 11, 14)
    enrollments = [
        enrollment(1, last_activity_at=cutoff),
        enrollment(2),
        enrollment(3, 2),
    ]
    enrollments += [enrollment(n, kind="Teacher") for n in (10, 9, 9, None)] + [
        enrollment(8, kind="Ta")
    ]
    requests = [
        request(cutoff - ONE_MICROSECOND, 2),
        request(run_time, 2),
        request(cutoff, 3),
    ]
    assert_same_rows(
        answer(
            classes.census_inactive_students,
            requests=requests,
            enrollment_dim=enrollments,
            **TERMS
        ),
        [(2, 1, cutoff - ONE_MICROSECOND, 15, [9, 10]), (3, 2, None, None, [])],
    )


def test_alerts_default_to_current_date(answer):
    enrollments = [enrollment(1, last_activity_at=MONDAY)]
    (alert,) = answer(
        classes.inactive_student_alerts, enrollment_dim=enrollments, **TERMS
    ).collect()
    assert (date.today() - make_date(0)).days - alert.idle_days in (0, 1)


def test_staff_visit_covers_same_day_and_next_six_days(answer):
    enrollments = [
        enrollment(1),
        enrollment(2),
        enrollment(2, kind="Ta"),
        enrollment(3, 2, "Teacher"),
    ]
    requests = [
        request(make_timestamp(1, hours=23), 2),
        *(request(make_timestamp(days)) for days in (0, 1, 7, 8)),
    ]
    presence = answer(
        classes.instructor_presence, requests=requests, enrollment_dim=enrollments
    )
    assert_same_rows(presence, [(1, 1, 1, 4, 1, 2, make_timestamp(1, hours=23))])


def test_lists_only_successful_requests_without_active_enrollment(answer):
    enrollments = [
        enrollment(1, kind="Teacher"),
        enrollment(2, workflow_state="Active"),
    ]
    requests = [request(user=user, http_status=399) for user in (1, 2)]
    requests += [request(None, 3, http_status=status) for status in (200, 400, None)]
    assert_same_rows(
        answer(
            classes.unenrolled_course_access,
            requests=requests,
            enrollment_dim=enrollments,
        ),
        [
            (2, 1, "not_active", 1, MONDAY, MONDAY),
            (3, 1, "never_enrolled", 1, None, None),
        ],
    )


def test_overlap_is_relative_to_smaller_course(answer):
    enrollments = [enrollment(user, 10) for user in (1, 1, 2, 3)] + [
        enrollment(n, 9) for n in (1, 4)
    ]
    enrollments += [enrollment(5, 8), enrollment(1, 8, course_section_id=2)]
    overlap = answer(classes.course_co_enrollment, enrollment_dim=enrollments, **TERMS)
    assert_same_rows(overlap, [(9, 10, 1, 2, 3, 0.5)])


def test_engagement_drop_requires_twenty_prior_requests_and_at_most_quarter_of_mean(
    answer,
):
    weekly_counts = {1: (32, 2), 2: (31, 2), 3: (20, 0), 4: (19, 0)}
    requests = []
    for user, (prior_count, current_count) in weekly_counts.items():
        requests += [
            request(make_timestamp(7) - ONE_MICROSECOND, user)
            for _ in range(prior_count)
        ]
        requests += [request(make_timestamp(7), user) for _ in range(current_count)]
    drops = answer(users.weekly_engagement_drops, requests=requests)
    assert_same_rows(
        drops, [(1, make_date(7), 2, 32, 0.25), (3, make_date(7), 0, 20, 0.0)]
    )


def test_longest_streak_breaks_ties_by_earliest_start(answer):
    requests = [request(make_timestamp(days)) for days in (0, 2, 3, 3, 7, 8)]
    requests += [request(make_timestamp(4), course=None), request(user=2)]
    streaks = answer(users.user_activity_streaks, requests=requests)
    assert_same_rows(
        streaks, [(1, 5, 3, 2, make_date(2), 3), (2, 1, 1, 1, make_date(0), 0)]
    )


def test_gap_of_exactly_thirty_minutes_continues_session(answer):
    first_end = make_timestamp(minutes=30)
    second_start = make_timestamp(minutes=60) + ONE_MICROSECOND
    requests = [request(controller=tool) for tool in (None, "pages", "files")]
    requests += [
        request(first_end, 1, n, controller=tool)
        for n, tool in ((2, "b"), (None, "a"), (2, None))
    ]
    requests += [
        redeliver(requests[0]),
        request(second_start),
        request(second_start + ONE_MICROSECOND, controller="z"),
    ]
    assert_same_rows(
        answer(users.study_sessions, requests=requests),
        [
            (1, MONDAY, first_end, 1, 6, 2, 1800.0, "files", "a"),
            (
                1,
                second_start,
                second_start + ONE_MICROSECOND,
                2,
                2,
                1,
                0.000001,
                None,
                "z",
            ),
        ],
    )


def test_rolling_active_users_use_seven_and_twenty_eight_day_windows(answer):
    requests = [
        request(make_timestamp(days), user)
        for user, days in enumerate((0, 6, 7, 27, 28))
    ]
    assert_same_rows(
        answer(
            users.rolling_active_users,
            requests=[*requests, request(make_timestamp(28), 3)],
        ),
        [
            (make_date(0), 1, 1, 1, 1.0),
            (make_date(6), 1, 2, 2, 1 / 2),
            (make_date(7), 1, 2, 3, 1 / 3),
            (make_date(27), 1, 1, 4, 1 / 4),
            (make_date(28), 2, 2, 4, 2 / 4),
        ],
    )


def test_cohort_week_ends_on_sunday_and_members_may_skip_weeks(answer):
    requests = [
        request(make_timestamp(7) - ONE_MICROSECOND, 1),
        request(make_timestamp(14), 1),
        request(make_timestamp(0), 2),
        request(make_timestamp(7), 3),
    ]
    assert_same_rows(
        answer(courses.cohort_retention, requests=requests),
        [
            (1, make_date(0), 0, 2, 2, 1.0),
            (1, make_date(0), 2, 2, 1, 0.5),
            (1, make_date(7), 0, 1, 1, 1.0),
        ],
    )


def test_daily_trend_zero_fills_six_days_but_not_past_last_log_date(answer):
    requests = [request(user=user) for user in (1, 1, None)] + [
        request(make_timestamp(7))
    ]
    requests += [request(make_timestamp(0), course=2)]
    means = {1: 3 / 7, 2: 1 / 7}
    inactive_days = [
        (course, make_date(n), 0, 0, mean, 0)
        for course, mean in means.items()
        for n in range(1, 7)
    ]
    active_days = [
        (1, make_date(0), 3, 1, 3 / 7, 3),
        (1, make_date(7), 1, 1, 1 / 7, -2),
        (2, make_date(0), 1, 1, 1 / 7, 1),
    ]
    assert_same_rows(
        answer(courses.course_daily_trend, requests=requests),
        active_days + inactive_days,
    )


def test_tool_usage_matches_names_exactly_and_includes_unused_courses(answer):
    tools = ["quizzes", "quizzes", "pages", "Pages", "discussions", None, None, None]
    requests = [request(controller=tool, http_method="post") for tool in tools]
    requests += [
        request(user=2, controller="pages", http_method="PUT"),
        request(course=3),
    ]
    usage = answer(
        courses.course_tool_usage, requests=requests, courses=[{"id": 1}, {"id": 2}]
    )
    assert_same_rows(usage, [(1, 2, 2, 1, 4, 1, "pages"), (2, 0, 0, 0, 0, 0, None)])
