"""Filters and joins over the dimension snapshots.

An enrollment's term comes from its section, not its course. Null ids never match in a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.defaults import CURRENT_TERM
from studytrail.functions.times import EPOCH, wall_clock
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import sort_by_group_keys
from studytrail.operators.skew import salted_join

# Enrollment workflow states and types as defined by the source platform.
ACTIVE, COMPLETED = "active", "completed"
STUDENT = "StudentEnrollment"
TEACHER = "TeacherEnrollment"
ASSISTANT = "TaEnrollment"

LOGIN_TIMES = ("last_request_at", "last_login_at", "current_login_at")
DETAIL_ORDER = ("sortable_name", "sis_source_id_section")

# Columns that each join input contributes to the enrollment detail, in output order.
_LOGIN_COLUMNS = ("sis_user_id", "name", "sortable_name", "unique_name", *LOGIN_TIMES)
_ENROLLMENT_COLUMNS = ("user_id", "type", "course_section_id", "course_id")
_SECTION_COLUMNS = (
    "name_section",
    "sis_source_id_section",
    "name_term",
    "date_start",
    "date_end",
    "sis_source_id_term",
)
DETAIL_COLUMNS = (
    *_ENROLLMENT_COLUMNS,
    *_SECTION_COLUMNS,
    *_LOGIN_COLUMNS,
    "last_activity_at",
)


def filter_active(enrollments: DataFrame, state: str = ACTIVE) -> DataFrame:
    """Filter enrollments by exact match on workflow state."""
    return enrollments.filter(F.col("workflow_state") == state)


def filter_students(
    enrollments: DataFrame, enrollment_type: str = STUDENT
) -> DataFrame:
    """Filter enrollments by exact match on enrollment type."""
    return enrollments.filter(F.col("type") == enrollment_type)


def filter_term(df: DataFrame, term: str = CURRENT_TERM) -> DataFrame:
    """Filter by exact term SIS id. Rows must already be joined to their section's term."""
    return df.filter(F.col("sis_source_id_term") == term)


def fill_epoch(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null timestamps with the epoch, the sentinel value for "never"."""
    epoch = wall_clock(EPOCH)
    return df.withColumns({name: F.coalesce(name, epoch) for name in columns})


def suffix_collisions(
    left: DataFrame, right: DataFrame, suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to only those column names that appear on both sides of a join."""
    common_columns = [name for name in left.columns if name in right.columns]
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in common_columns}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in common_columns}),
    )


def join_user_logins(
    users: DataFrame, logins: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per login with a matching user. ``keep`` lists extra login columns."""
    user_names = users.select(F.col("id").alias("user_id"), "name", "sortable_name")
    return logins.join(user_names, "user_id").select(*keep, "user_id", *_LOGIN_COLUMNS)


def join_section_terms(sections: DataFrame, terms: DataFrame) -> DataFrame:
    """Left join sections to their terms."""
    sections, terms = suffix_collisions(sections, terms, ("_section", "_term"))
    joined = sections.join(
        terms, F.col("enrollment_term_id") == F.col("id_term"), "left"
    )
    return joined.select("id_section", *_SECTION_COLUMNS)


def join_enrollment_sections(
    enrollments: DataFrame, section_terms: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Left join enrollments to their section and term. ``keep`` lists extra columns to select."""
    join_condition = F.col("course_section_id") == F.col("id_section")
    return enrollments.join(section_terms, join_condition, "left").select(
        *keep, *_ENROLLMENT_COLUMNS, *_SECTION_COLUMNS, "last_activity_at"
    )


def join_enrollment_users(enrollments: DataFrame, user_logins: DataFrame) -> DataFrame:
    """Left join enrollments to their user's logins, giving one row per enrollment and login.

    Salted because the logins come from a join on the same key, so AQE can't split a skewed user.
    """
    salt_columns = [
        name for name in enrollments.columns if name not in _SECTION_COLUMNS
    ]
    return salted_join(
        enrollments, user_logins, ["user_id"], spread_by=salt_columns, how="left"
    )


def project_enrollment_detail(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the enrollment detail columns, followed by those in ``keep``."""
    return df.select(*DETAIL_COLUMNS, *keep)


def sort_enrollment_detail(
    detail: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by name, then section. Tie-breakers let Spark split a skewed name across partitions."""
    return sort_by_group_keys(detail, [*DETAIL_ORDER, *tie_breakers])


def sort_by_join_key(
    user_logins: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by user id lexicographically, so that '10' comes before '9'."""
    return user_logins.orderBy(F.col("user_id").cast("string"), *tie_breakers)


def term_enrollments(
    enrollments: DataFrame,
    sections: DataFrame,
    terms: DataFrame,
    term: str = CURRENT_TERM,
) -> DataFrame:
    """Return the active student enrollments in a term's sections.

    Semi-joins bound Spark's size estimate for the term's sections by the size of the sections
    table, so it avoids shuffling the enrollments when that table is small.
    """
    terms = terms.select(
        F.col("id").alias("enrollment_term_id"),
        F.col("sis_source_id").alias("sis_source_id_term"),
    )
    term_sections = sections.join(
        filter_term(terms, term), "enrollment_term_id", "left_semi"
    )
    return filter_students(filter_active(enrollments)).join(
        term_sections.select(F.col("id").alias("course_section_id")),
        "course_section_id",
        "left_semi",
    )


def filter_current_or_completed_enrollments(enrollments: DataFrame) -> DataFrame:
    """Return active or completed student enrollments across all terms."""
    return filter_students(enrollments).filter(
        F.col("workflow_state").isin(ACTIVE, COMPLETED)
    )


def distinct_course_members(enrollments: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``user_id`` and ``course_id``."""
    keys = ["user_id", "course_id"]
    return drop_null_keys(enrollments, keys).select(*keys).distinct()
