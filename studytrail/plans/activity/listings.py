"""Publish the joined datasets behind the activity report as sorted tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.operators.dimensions import cast_ids_to_string
from studytrail.operators.enrollments import (
    DETAIL_ORDER,
    filter_active,
    join_enrollment_sections,
    join_enrollment_users,
    join_section_terms,
    join_user_logins,
    project_enrollment_detail,
    sort_by_join_key,
    sort_enrollment_detail,
)
from studytrail.operators.ordering import with_sort_rank
from studytrail.plans.inputs import Dimensions, read_dimensions, read_tables
from studytrail.scratch import checkpoint, new_scratch_path
from studytrail.sources.sinks import publish_table


def enrollment_detail(dimensions: Dimensions, keep: Sequence[str] = ()) -> DataFrame:
    """Join active enrollments to sections, terms and users, with one row per enrollment and login.

    ``keep`` lists additional enrollment columns to include in the output.
    """
    sections = join_section_terms(dimensions.sections, dimensions.terms)
    enrollments = join_enrollment_sections(
        filter_active(dimensions.enrollments), sections, keep
    )
    user_logins = join_user_logins(dimensions.users, dimensions.logins)
    return project_enrollment_detail(
        join_enrollment_users(enrollments, user_logins), keep
    )


def enrollment_detail_sorted(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish the enrollment detail sorted by name and section, with each row's rank."""
    detail = checkpoint(
        cast_ids_to_string(enrollment_detail(read_dimensions(spark, data_dir), ["id"]))
    )
    ranked = with_sort_rank(detail, DETAIL_ORDER, spread_by=["id", "unique_name"])
    sorted_df = sort_enrollment_detail(ranked, tie_breakers=["id", "unique_name"]).drop(
        "id"
    )
    return publish_table(
        sorted_df, f"{out or new_scratch_path(spark, 'detail')}/enrollment_detail"
    )


def user_logins_sorted(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish all users' logins sorted lexicographically by user id, with each row's rank."""
    users, logins = read_tables(spark, data_dir, "user_dim", "pseudonym_dim")
    logins = logins.withColumn("login_id", F.col("id"))
    user_logins = checkpoint(
        cast_ids_to_string(join_user_logins(users, logins, keep=["login_id"]))
    )
    ranked = with_sort_rank(user_logins, ["user_id"], spread_by=["login_id"])
    sorted_df = sort_by_join_key(ranked, tie_breakers=["login_id"])
    return publish_table(
        sorted_df, f"{out or new_scratch_path(spark, 'logins')}/user_logins"
    )
