"""Report each active student's latest course activity, request and login.

Advisers use the report to find disengaged students. Each timestamp is an independent maximum, and
the epoch is a sentinel for "never". Exports are named by the run date, which defaults to today.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.defaults import CURRENT_TERM
from studytrail.functions.times import latest_login, format_run_date
from studytrail.operators.enrollments import (
    LOGIN_TIMES,
    fill_epoch,
    filter_active,
    filter_students,
)
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import sort_by_group_keys
from studytrail.plans.inputs import Dimensions, read_dimensions
from studytrail.scratch import checkpoint, new_scratch_path
from studytrail.sources.sinks import publish_csv

REPORT_COLUMNS = ("sis_user_id", "last_activity_at", "last_request_at", "login_at")


def user_activity(
    enrollments: DataFrame,
    users: DataFrame,
    logins: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the report columns by ``group_cols`` and user, for known users with a login.

    Enrollments and logins are pre-aggregated before the join to avoid fan-out for users with many
    of both.
    """
    activity = (
        fill_epoch(enrollments, ["last_activity_at"])
        .groupBy(*group_cols, "user_id")
        .agg(F.max("last_activity_at").alias("last_activity_at"))
    )
    login_at = latest_login(F.col("current_login_at"), F.col("last_login_at"))
    login_stats = (
        fill_epoch(logins, LOGIN_TIMES)
        .groupBy("user_id")
        .agg(
            F.max("sis_user_id").alias("sis_user_id"),
            F.max("last_request_at").alias("last_request_at"),
            F.max(login_at).alias("login_at"),
        )
    )
    user_names = users.select(F.col("id").alias("user_id"), "sortable_name")
    joined = activity.join(login_stats, "user_id").join(user_names, "user_id")
    return joined.select(*group_cols, "user_id", "sortable_name", *REPORT_COLUMNS)


def latest_per_student(activity: DataFrame, key: str = "sortable_name") -> DataFrame:
    """Return the maximum of each report column per non-null ``key``."""
    max_exprs = (F.max(name).alias(name) for name in REPORT_COLUMNS)
    return drop_null_keys(activity, [key]).groupBy(key).agg(*max_exprs)


def activity_report(
    dimensions: Dimensions, term: str = CURRENT_TERM, key: str = "sortable_name"
) -> DataFrame:
    """Build a term's report. Students who share a name are merged unless ``key`` is ``user_id``."""
    enrollments = dimensions.term_enrollments(term)
    return latest_per_student(
        user_activity(enrollments, dimensions.users, dimensions.logins), key
    )


def activity_by_term(dimensions: Dimensions) -> DataFrame:
    """Build the report for all terms, grouped by term and user."""
    terms = dimensions.terms.select(
        F.col("id").alias("term_id"), F.col("sis_source_id").alias("sis_term_id")
    )
    sections = dimensions.sections.select(
        F.col("id").alias("course_section_id"),
        F.col("enrollment_term_id").alias("term_id"),
    )
    students = filter_students(filter_active(dimensions.enrollments))
    enrollments = students.join(sections.join(terms, "term_id"), "course_section_id")
    activity = user_activity(
        enrollments, dimensions.users, dimensions.logins, terms.columns
    )
    return activity.select(
        "term_id", "user_id", "sis_term_id", "sortable_name", *REPORT_COLUMNS
    )


def export_activity_csv(report: DataFrame, out: str, run_date: date) -> str:
    """Write the report as CSV, sorted by its first column, and return the date-stamped path."""
    path = f"{out}/student_activity_{format_run_date(run_date)}"
    publish_csv(sort_by_group_keys(report, report.columns[:1]), path)
    return path


def student_last_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = CURRENT_TERM,
    run_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Export each active student's latest activity, request and login in a term, by name."""
    report = checkpoint(activity_report(read_dimensions(spark, data_dir), term))
    export_activity_csv(
        report, out or new_scratch_path(spark, "activity"), run_date or date.today()
    )
    return report


def student_last_activity_by_user(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Export the per-user activity report for all terms as CSV, partitioned by term."""
    report = checkpoint(activity_by_term(read_dimensions(spark, data_dir)))
    out = out or new_scratch_path(spark, "activity")
    publish_csv(
        sort_by_group_keys(report, ["term_id", "user_id"]),
        f"{out}/student_activity_by_user_{format_run_date(run_date or date.today())}",
        partition_by=["term_id"],
    )
    return report
