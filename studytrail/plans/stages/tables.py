"""Intermediate tables that are not exposed in any job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.photos import needs_avatar
from studytrail.operators.enrollments import join_section_terms
from studytrail.operators.request_log import daily_request_counts
from studytrail.operators.responses import (
    explode_avatar_options,
    found_profiles,
    join_roster_profiles,
)
from studytrail.operators.standards import join_grading_standards
from studytrail.plans.inputs import read_requests
from studytrail.sources.snapshots import scan_snapshot, scan_snapshots


def daily_counts_by_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request dump's daily counts before merging."""
    return daily_request_counts(read_requests(spark, data_dir), "dump_seq")


def section_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term that the activity report assigns to each section."""
    tables = scan_snapshots(
        spark, data_dir, "course_section_dim", "enrollment_term_dim"
    )
    return join_section_terms(*tables)


def course_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grading standards of every course, across all accounts and terms."""
    return join_grading_standards(scan_snapshot(spark, data_dir, "courses")).select(
        F.col("id").alias("course_id"),
        "account_id",
        "term.sis_term_id",
        "standard_id",
        "title",
    )


def roster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile that the photo worklist uses for each student on the roster."""
    roster, responses = scan_snapshots(spark, data_dir, "roster", "api_responses")
    students = join_roster_profiles(roster, found_profiles(responses))
    return students.withColumn("needs_avatar", needs_avatar(F.col("avatar_url")))


def avatar_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest avatar options from the platform, in order."""
    return explode_avatar_options(scan_snapshot(spark, data_dir, "api_responses"))
