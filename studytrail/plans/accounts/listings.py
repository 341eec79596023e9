"""Listings of accounts and courses with their grading standards, excluding inherited standards."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.defaults import ACADEMIC_ACCOUNT_ID, AUDITED_TERM, ROOT_ACCOUNT_ID
from studytrail.operators.ordering import first_n
from studytrail.operators.standards import (
    filter_course_term,
    join_account_courses,
    join_grading_standards,
    join_subaccounts,
    lookup_by_id,
)
from studytrail.sources.exports import scan_entities
from studytrail.sources.sinks import publish_table

CATALOG_COURSES = 10

_COLUMNS = ("level", "account_id", "course_id", "sis_term_id", "standard_id", "title")


def audit_listing(
    accounts: DataFrame,
    courses: DataFrame,
    term: str = AUDITED_TERM,
    root_id: int = ROOT_ACCOUNT_ID,
    academic_id: int = ACADEMIC_ACCOUNT_ID,
) -> DataFrame:
    """List root and academic account standards, departments, and their course standards in a term.

    Departments are the academic account's direct children; their own standards aren't listed.
    """
    departments = join_subaccounts(accounts, academic_id)
    return _combine_listings(
        _account_standard_rows("root", lookup_by_id(accounts, root_id)),
        _account_standard_rows("academic", lookup_by_id(accounts, academic_id)),
        departments.select(
            F.lit("department").alias("level"), F.col("id").alias("account_id")
        ),
        _course_standard_rows(
            filter_course_term(join_account_courses(departments, courses), term)
        ),
    )


def catalog_listing(
    accounts: DataFrame,
    courses: DataFrame,
    n: int = CATALOG_COURSES,
    account_id: int | None = None,
) -> DataFrame:
    """List the standards of every account and of one account's first ``n`` courses.

    ``account_id`` selects that account and defaults to the lowest account id.
    """
    account = (
        first_n(accounts, 1)
        if account_id is None
        else lookup_by_id(accounts, account_id)
    )
    first_courses = first_n(join_account_courses(account, courses), n)
    return _combine_listings(
        _account_standard_rows("account", accounts),
        _course_standard_rows(first_courses),
    )


def grading_standards_audit(
    spark: SparkSession,
    accounts: str,
    courses: str,
    out: str,
    *,
    term: str = AUDITED_TERM,
    root_id: int = ROOT_ACCOUNT_ID,
    academic_id: int = ACADEMIC_ACCOUNT_ID,
) -> DataFrame:
    """Write the standards of the root and academic accounts and of a term's department courses."""
    listing = audit_listing(
        *_read_exports(spark, accounts, courses), term, root_id, academic_id
    )
    return publish_table(listing, f"{out}/grading_standards_audit")


def account_catalog(
    spark: SparkSession,
    accounts: str,
    courses: str,
    out: str,
    *,
    n: int = CATALOG_COURSES,
    account_id: int | None = None,
) -> DataFrame:
    """Write the grading standards of every account and of one account's first ``n`` courses."""
    listing = catalog_listing(*_read_exports(spark, accounts, courses), n, account_id)
    return publish_table(listing, f"{out}/account_catalog")


def _read_exports(
    spark: SparkSession, accounts: str, courses: str
) -> tuple[DataFrame, DataFrame]:
    return scan_entities(spark, accounts, "accounts"), scan_entities(
        spark, courses, "courses"
    )


def _account_standard_rows(level: str, accounts: DataFrame) -> DataFrame:
    return join_grading_standards(accounts).select(
        F.lit(level).alias("level"),
        F.col("id").alias("account_id"),
        "standard_id",
        "title",
    )


def _course_standard_rows(courses: DataFrame) -> DataFrame:
    return join_grading_standards(courses).select(
        F.lit("course").alias("level"),
        "account_id",
        F.col("id").alias("course_id"),
        "term.sis_term_id",
        "standard_id",
        "title",
    )


def _combine_listings(*listings: DataFrame) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), listings
    )
    return combined.select(*_COLUMNS)
