"""Reports that join the request log to enrollments, so that inactive students are included."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studytrail.defaults import CENSUS_DATE, CURRENT_TERM
from studytrail.functions.ids import id_sort_key
from studytrail.functions.times import truncate_to_date, format_run_date, wall_clock
from studytrail.operators.enrollments import (
    ACTIVE,
    ASSISTANT,
    STUDENT,
    TEACHER,
    distinct_course_members,
    filter_active,
)
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.pairs import blocked_self_join
from studytrail.operators.request_log import dedupe_requests
from studytrail.operators.skew import salted_join, with_group_stats
from studytrail.plans.inputs import read_requests, read_tables, read_term_enrollments
from studytrail.scratch import checkpoint, new_scratch_path
from studytrail.sources.sinks import publish_table

# Number of days a course counts as attended after a teacher or assistant visit, including that day.
ATTENDED_DAYS = 7

_USER_COURSE_KEYS = ["user_id", "course_id"]


def with_class_rank_stats(students: DataFrame) -> DataFrame:
    """Add each student's class size, class rank by ``requests``, and the class median.

    All three are computed from the class's histogram of request counts, which stays small even for
    a very large course. This avoids sorting an entire class in a single task.
    """

    def add_rank_stats(histogram: DataFrame) -> DataFrame:
        course_window = Window.partitionBy("course_id")
        cumulative_count = F.sum("tied").over(course_window.orderBy(F.desc("requests")))
        ranked = histogram.withColumns(
            {
                "class_size": F.sum("tied").over(course_window),
                "class_rank": cumulative_count - F.col("tied") + 1,
            }
        )

        def get_requests_at_rank(rank: Column) -> Column:
            requests_up_to_rank = F.when(F.col("class_rank") <= rank, F.col("requests"))
            return F.min(requests_up_to_rank).over(course_window)

        mid_rank = (F.col("class_size") + 1) / 2
        median = (
            get_requests_at_rank(F.floor(mid_rank))
            + get_requests_at_rank(F.ceil(mid_rank))
        ) / 2
        return ranked.withColumn("class_median", median).drop("tied")

    tie_count = F.count("*").alias("tied")
    return with_group_stats(
        students, ["course_id", "requests"], [tie_count], ["user_id"], add_rank_stats
    )


def student_course_engagement(
    spark: SparkSession, data_dir: str, *, term: str = CURRENT_TERM
) -> DataFrame:
    """Compare each student's activity in a course with that of their class.

    Students with no requests are included with zero counts. ``class_rank`` is 1 for the most
    requests, and ties get the same rank.
    """
    requests = dedupe_requests(
        read_requests(spark, data_dir),
        *_USER_COURSE_KEYS,
        "ts",
        required=_USER_COURSE_KEYS,
    )
    activity = requests.groupBy(*_USER_COURSE_KEYS).agg(
        F.count("*").alias("requests"),
        F.count_distinct(truncate_to_date("ts")).alias("active_days"),
        F.max("ts").alias("last_seen_at"),
    )
    students = distinct_course_members(read_term_enrollments(spark, data_dir, term))
    students = students.join(activity, _USER_COURSE_KEYS, "left").fillna(
        {"requests": 0, "active_days": 0}
    )
    return with_class_rank_stats(checkpoint(students))


def inactive_student_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = CURRENT_TERM,
    run_date: date | None = None,
    max_idle_days: int = 14,
    out: str | None = None,
) -> DataFrame:
    """Publish alerts for students inactive in a course for more than ``max_idle_days``.

    Each alert lists the teachers to notify. Only activity before ``run_date`` (default: today)
    counts, so a later rerun for the same date produces the same alerts.
    """
    run_date = run_date or date.today()
    enrollments, requests = read_tables(spark, data_dir, "enrollment_dim", "requests")
    run_time = wall_clock(run_date)

    def get_latest_before_run(df: DataFrame, ts_col: str) -> DataFrame:
        prior_ts = F.when(F.col(ts_col) < run_time, F.col(ts_col))
        return (
            drop_null_keys(df, _USER_COURSE_KEYS)
            .groupBy(*_USER_COURSE_KEYS)
            .agg(F.max(prior_ts).alias(ts_col))
        )

    last_seen = F.col("last_seen_at")
    inactive_students = checkpoint(
        get_latest_before_run(
            read_term_enrollments(spark, data_dir, term), "last_activity_at"
        )
        .join(get_latest_before_run(requests, "ts"), _USER_COURSE_KEYS, "left")
        .select(
            *_USER_COURSE_KEYS,
            F.greatest("last_activity_at", "ts").alias("last_seen_at"),
        )
        .filter(
            last_seen.isNull() | (last_seen < run_time - timedelta(days=max_idle_days))
        )
    )
    teachers = (
        drop_null_keys(filter_active(enrollments), ["user_id"])
        .filter(F.col("type") == TEACHER)
        .groupBy("course_id")
        .agg(
            F.sort_array(F.collect_set(id_sort_key("user_id")))["id"].alias(
                "teacher_ids"
            )
        )
    )
    alerts = salted_join(
        inactive_students, teachers, ["course_id"], ["user_id"], "left"
    ).select(
        *_USER_COURSE_KEYS,
        last_seen,
        F.datediff(F.lit(run_date), truncate_to_date("last_seen_at")).alias(
            "idle_days"
        ),
        F.coalesce("teacher_ids", F.array()).alias("teacher_ids"),
    )
    out = out or new_scratch_path(spark, "alerts")
    return publish_table(alerts, f"{out}/inactive_students_{format_run_date(run_date)}")


def census_inactive_students(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish inactive student alerts as of the term's census date."""
    return inactive_student_alerts(spark, data_dir, run_date=CENSUS_DATE, out=out)


def instructor_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each course's days with student activity but no staff activity in the trailing week.

    Teachers and assistants count as staff, even if they are also enrolled as students.
    """
    enrollments, requests = read_tables(spark, data_dir, "enrollment_dim", "requests")
    is_staff = F.col("is_staff")
    members = (
        drop_null_keys(filter_active(enrollments), _USER_COURSE_KEYS)
        .filter(F.col("type").isin(STUDENT, TEACHER, ASSISTANT))
        .groupBy(*_USER_COURSE_KEYS)
        .agg(F.bool_or(F.col("type") != STUDENT).alias("is_staff"))
    )
    course_days = (
        drop_null_keys(requests, ["ts"])
        .groupBy(*_USER_COURSE_KEYS, truncate_to_date("ts").alias("day"))
        .agg(F.max("ts").alias("ts"))
        .join(members, _USER_COURSE_KEYS)
        .groupBy("course_id", "day")
        .agg(
            F.bool_or(~is_staff).alias("has_students"),
            F.max(F.when(is_staff, F.col("ts"))).alias("staff_seen_at"),
        )
    )
    last_staff_day = F.max(truncate_to_date("staff_seen_at")).over(
        Window.partitionBy("course_id").orderBy("day")
    )
    is_attended = F.coalesce(
        F.datediff("day", last_staff_day) < ATTENDED_DAYS, F.lit(False)
    )
    presence = (
        course_days.withColumn("unattended", F.col("has_students") & ~is_attended)
        .groupBy("course_id")
        .agg(
            F.count_if("has_students").alias("student_days"),
            F.count("staff_seen_at").alias("staff_days"),
            F.count_if("unattended").alias("unattended_days"),
            F.max("staff_seen_at").alias("staff_last_seen_at"),
        )
    )
    return (
        members.groupBy("course_id")
        .agg(
            F.count_if(~is_staff).alias("students"), F.count_if(is_staff).alias("staff")
        )
        .filter(F.col("students") > 0)
        .join(presence, "course_id", "left")
        .fillna({"student_days": 0, "staff_days": 0, "unattended_days": 0})
    )


def unenrolled_course_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who accessed a course in which they have no active enrollment.

    Only successful requests count, so each row is access that should be investigated.
    """
    enrollments, requests = read_tables(spark, data_dir, "enrollment_dim", "requests")
    access_stats = (
        dedupe_requests(
            requests.filter(F.col("http_status") < 400),
            *_USER_COURSE_KEYS,
            "ts",
            required=_USER_COURSE_KEYS,
        )
        .groupBy(*_USER_COURSE_KEYS)
        .agg(
            F.count("*").alias("requests"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )
    enrollment_counts = enrollments.groupBy(*_USER_COURSE_KEYS).agg(
        F.count_if(F.col("workflow_state") == ACTIVE).alias("active")
    )
    reason = F.when(F.isnull("active"), "never_enrolled").when(
        F.col("active") == 0, "not_active"
    )
    return (
        access_stats.join(enrollment_counts, _USER_COURSE_KEYS, "left")
        .select(
            *_USER_COURSE_KEYS,
            reason.alias("reason"),
            "requests",
            "first_at",
            "last_at",
        )
        .filter(F.isnotnull("reason"))
    )


def course_co_enrollment(
    spark: SparkSession, data_dir: str, *, term: str = CURRENT_TERM
) -> DataFrame:
    """Count the students shared by each pair of courses in a term, for exam and timetable planning.

    The self-join key is the student, not the course. Every generated pair contributes to the
    result, and the cost of a large course is only linear in its enrollments.
    """
    students = distinct_course_members(read_term_enrollments(spark, data_dir, term))
    with_course_size = with_group_stats(
        students, ["course_id"], [F.count("*").alias("students")], ["user_id"]
    )
    pair_counts = (
        blocked_self_join(checkpoint(with_course_size), ["user_id"], "course_id")
        .groupBy(
            F.col("a.course_id").alias("course_a"),
            F.col("b.course_id").alias("course_b"),
            F.col("a.students").alias("students_a"),
            F.col("b.students").alias("students_b"),
        )
        .agg(F.count("*").alias("shared_students"))
    )
    overlap = F.col("shared_students") / F.least("students_a", "students_b")
    return pair_counts.select(
        "course_a", "course_b", "shared_students", "students_a", "students_b"
    ).withColumn("overlap", overlap)
