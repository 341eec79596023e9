"""Transformations for the account and course exports and their nested grading standards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.defaults import ACADEMIC_ACCOUNT_ID, AUDITED_TERM


def lookup_by_id(entities: DataFrame, entity_id: int) -> DataFrame:
    """Return the account or course with the given id, or an empty DataFrame if not found."""
    return entities.filter(F.col("id") == entity_id)


def filter_course_term(courses: DataFrame, term: str = AUDITED_TERM) -> DataFrame:
    """Filter courses by exact match on the SIS id of the course-level term."""
    return courses.filter(F.col("term.sis_term_id") == term)


def join_subaccounts(
    accounts: DataFrame, parent_id: int = ACADEMIC_ACCOUNT_ID
) -> DataFrame:
    """Return an account's direct children, or no rows if the account doesn't exist."""
    parent = lookup_by_id(accounts, parent_id).select(
        F.col("id").alias("parent_account_id")
    )
    return accounts.join(parent, "parent_account_id", "left_semi").select(
        *accounts.columns
    )


def join_account_courses(accounts: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the courses that belong directly to any of the given accounts."""
    account_ids = accounts.select(F.col("id").alias("account_id"))
    return courses.join(account_ids, "account_id", "left_semi").select(*courses.columns)


def join_grading_standards(entities: DataFrame) -> DataFrame:
    """Explode accounts or courses to one row per standard, with ``standard_id`` and ``title``.

    Standards are nested in each exported record, so no shuffle is needed. An entity with no
    standards keeps one row with nulls.
    """
    exploded = entities.withColumn(
        "grading_standards", F.explode_outer("grading_standards")
    )
    standard = F.col("grading_standards")
    return exploded.withColumns(
        {"standard_id": standard["id"], "title": standard["title"]}
    ).drop("grading_standards")
