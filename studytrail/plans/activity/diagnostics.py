"""Diagnostics for students that the activity report drops, merges or misclassifies."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.defaults import CURRENT_TERM
from studytrail.operators.enrollments import (
    DETAIL_COLUMNS,
    filter_active,
    filter_students,
    filter_term,
    join_enrollment_sections,
    join_section_terms,
    join_user_logins,
)
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.shapes import compute_stage_shapes
from studytrail.operators.skew import salted_join, with_group_stats
from studytrail.plans.activity.report import user_activity
from studytrail.plans.inputs import read_dimensions, read_tables
from studytrail.scratch import checkpoint

# Maximum difference at which the platform's last activity timestamp still matches the request log.
ACTIVITY_TOLERANCE = timedelta(hours=1)


def activity_stage_counts(
    spark: SparkSession, data_dir: str, *, term: str = CURRENT_TERM
) -> DataFrame:
    """Count the rows and columns after each join, to show where rows are dropped or fan out."""
    dimensions = read_dimensions(spark, data_dir)
    active_enrollments = filter_active(dimensions.enrollments)
    section_terms = join_section_terms(dimensions.sections, dimensions.terms)
    enrollment_sections = join_enrollment_sections(active_enrollments, section_terms)
    user_logins = join_user_logins(dimensions.users, dimensions.logins)
    shapes = compute_stage_shapes(
        {
            "users": dimensions.users,
            "logins": dimensions.logins,
            "terms": dimensions.terms,
            "sections": dimensions.sections,
            "active_enrollments": active_enrollments,
            "user_logins": user_logins,
            "section_terms": section_terms,
            "enrollment_sections": enrollment_sections,
        }
    )
    # The final join fans out each user's enrollments by their logins, so derive its row count from
    # the two per-user counts. It has the detail columns plus the latest login timestamp.
    students = filter_term(filter_students(enrollment_sections), term)
    enrollment_counts = students.groupBy("user_id").agg(
        F.count("*").alias("enrollments")
    )
    login_counts = user_logins.groupBy("user_id").agg(F.count("*").alias("logins"))
    joined_row_count = F.sum(F.col("enrollments") * F.coalesce("logins", F.lit(1)))
    return shapes.union(
        enrollment_counts.join(login_counts, "user_id", "left").agg(
            F.lit("term_students"),
            F.zeroifnull(joined_row_count),
            F.lit(len(DETAIL_COLUMNS) + 1),
        )
    )


def namesake_collisions(
    spark: SparkSession, data_dir: str, *, term: str = CURRENT_TERM
) -> DataFrame:
    """List students who share a report row due to a name collision, and flag masked inactivity.

    ``masked`` is true when the last activity reported for the name is later than the student's
    own.
    """
    dimensions = read_dimensions(spark, data_dir)
    activity = user_activity(
        dimensions.term_enrollments(term), dimensions.users, dimensions.logins
    )
    students = checkpoint(
        drop_null_keys(activity, ["sortable_name"]).select(
            "user_id",
            "sortable_name",
            F.col("last_activity_at").alias("own_activity_at"),
        )
    )
    collisions = with_group_stats(
        students,
        ["sortable_name"],
        [
            F.count("*").alias("namesakes"),
            F.max("own_activity_at").alias("reported_activity_at"),
        ],
        spread_by=["user_id"],
        refine=lambda groups: groups.filter(F.col("namesakes") > 1),
    )
    return collisions.select(
        "user_id",
        "sortable_name",
        "namesakes",
        "own_activity_at",
        "reported_activity_at",
        (F.col("reported_activity_at") > F.col("own_activity_at")).alias("masked"),
    )


def students_missing_from_report(
    spark: SparkSession, data_dir: str, *, term: str = CURRENT_TERM
) -> DataFrame:
    """List the term's students who are missing from the report, with the reason.

    The ``reason`` is the first of ``unknown_user``, ``no_login`` and ``no_name`` that applies.
    """
    dimensions = read_dimensions(spark, data_dir)
    students = (
        drop_null_keys(dimensions.term_enrollments(term), ["user_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("enrollments"),
            F.max("last_activity_at").alias("last_activity_at"),
        )
    )
    users = dimensions.users.select(
        F.col("id").alias("user_id"), F.isnotnull("sortable_name").alias("has_name")
    )
    logins = dimensions.logins.select(
        "user_id", F.lit(True).alias("has_login")
    ).distinct()
    reason = (
        F.when(F.isnull("has_name"), "unknown_user")
        .when(F.isnull("has_login"), "no_login")
        .when(~F.col("has_name"), "no_name")
    )
    return (
        students.join(users, "user_id", "left")
        .join(logins, "user_id", "left")
        .select("user_id", reason.alias("reason"), "enrollments", "last_activity_at")
        .filter(F.isnotnull("reason"))
    )


def section_term_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sections whose term differs from their course's term, with active student counts.

    The activity report uses the section's term, so these students appear under that term instead.
    """
    enrollments, sections, terms, courses = read_tables(
        spark,
        data_dir,
        "enrollment_dim",
        "course_section_dim",
        "enrollment_term_dim",
        "courses",
    )
    section_terms = terms.select(
        F.col("id").alias("enrollment_term_id"),
        F.col("sis_source_id").alias("section_term"),
    )
    course_terms = courses.select(
        F.col("id").alias("course_id"), F.col("term.sis_term_id").alias("course_term")
    )
    student_counts = (
        filter_students(filter_active(enrollments))
        .groupBy(F.col("course_section_id").alias("section_id"))
        .agg(F.count_distinct("user_id").alias("active_students"))
    )
    return (
        sections.withColumnRenamed("id", "section_id")
        .join(course_terms, "course_id")
        .join(section_terms, "enrollment_term_id", "left")
        .filter(~F.col("section_term").eqNullSafe(F.col("course_term")))
        .join(student_counts, "section_id", "left")
        .select(
            "section_id", "course_id", "section_term", "course_term", "active_students"
        )
        .fillna({"active_students": 0})
    )


def last_activity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active enrollment's recorded last activity with its last logged request.

    The platform updates its record lazily, so ``status`` indicates whether the report is reliable
    for an enrollment: the timestamps match within an hour, the record is behind or ahead of the
    log, or one or both are null.
    """
    enrollments, requests = read_tables(spark, data_dir, "enrollment_dim", "requests")
    keys = ["user_id", "course_id"]
    recorded_activity = drop_null_keys(filter_active(enrollments), keys).select(
        F.col("id").alias("enrollment_id"),
        *keys,
        F.col("last_activity_at").alias("recorded_at")
    )
    last_requests = requests.groupBy(*keys).agg(F.max("ts").alias("logged_at"))
    recorded_at = F.col("recorded_at")
    logged_at = F.col("logged_at")
    status = (
        F.when(recorded_at.isNull() & logged_at.isNull(), "no_activity")
        .when(recorded_at.isNull(), "log_only")
        .when(logged_at.isNull(), "record_only")
        .when(logged_at > recorded_at + ACTIVITY_TOLERANCE, "record_behind")
        .when(logged_at < recorded_at - ACTIVITY_TOLERANCE, "record_ahead")
        .otherwise("agrees")
    )
    return salted_join(
        recorded_activity, last_requests, keys, ["enrollment_id"], "left"
    ).select("enrollment_id", *keys, recorded_at, logged_at, status.alias("status"))
