"""Account hierarchy paths and activity rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.operators.hierarchy import build_closure_table, build_ancestor_paths
from studytrail.operators.request_log import dedupe_requests
from studytrail.plans.inputs import read_tables
from studytrail.sources.snapshots import scan_snapshot


def account_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's path from its topmost ancestor, flagging orphaned and cyclic branches.

    ``descendants`` counts the other accounts whose path contains this one.
    """
    paths = build_ancestor_paths(scan_snapshot(spark, data_dir, "accounts"))
    descendant_counts = (
        paths.select(F.explode("path").alias("account_id"))
        .groupBy("account_id")
        .agg((F.count("*") - 1).alias("descendants"))
    )
    return paths.join(descendant_counts, "account_id").select(
        "account_id",
        "status",
        F.element_at("path", -1).alias("top_account_id"),
        (F.size("path") - 1).alias("depth"),
        F.reverse("path").alias("path"),
        "descendants",
    )


def account_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up course, request and distinct user counts over each account's subtree.

    The log is pre-aggregated to one row per account and user before joining the closure table.
    """
    accounts, courses, requests = read_tables(
        spark, data_dir, "accounts", "courses", "requests"
    )
    closure_table = build_closure_table(accounts)
    courses = courses.select(F.col("id").alias("course_id"), "account_id")
    course_counts = (
        courses.groupBy("account_id")
        .count()
        .join(closure_table, "account_id")
        .groupBy("ancestor_id")
        .agg(F.sum("count").alias("n_courses"))
    )
    activity_counts = (
        dedupe_requests(requests, "course_id", "user_id", required=["course_id"])
        .groupBy("course_id", "user_id")
        .count()
        .join(courses, "course_id")
        .groupBy("account_id", "user_id")
        .agg(F.sum("count").alias("requests"))
        .join(closure_table, "account_id")
        .groupBy("ancestor_id")
        .agg(
            F.sum(F.when(F.col("distance") == 0, F.col("requests"))).alias(
                "direct_requests"
            ),
            F.sum("requests").alias("requests"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    return (
        accounts.select(F.col("id").alias("ancestor_id"))
        .join(course_counts, "ancestor_id", "left")
        .join(activity_counts, "ancestor_id", "left")
        .withColumnRenamed("ancestor_id", "account_id")
        .fillna(0)
    )
