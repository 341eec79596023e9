"""Request log aggregates by route, term, account, tool and course."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.ids import id_sort_key
from studytrail.functions.text import url_route
from studytrail.functions.times import truncate_to_week
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import top_per_group
from studytrail.operators.request_log import dedupe_requests
from studytrail.plans.inputs import read_requests, read_tables


def route_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request, user and error counts and the error rate per route and HTTP method.

    A route is a URL path with its numeric ids stripped, so errors on the same page are aggregated
    across all courses.
    """
    requests = dedupe_requests(
        read_requests(spark, data_dir),
        url_route(F.col("url")).alias("route"),
        "http_method",
        "user_id",
        "http_status",
        required=["url", "http_method"],
    )
    status = F.col("http_status")
    route_stats = requests.groupBy("route", "http_method").agg(
        F.count("*").alias("requests"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
    )
    error_count = F.col("client_errors") + F.col("server_errors")
    return route_stats.withColumn("error_share", error_count / F.col("requests"))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and users by term, account and tool, including all subtotals.

    ``rollup_code`` is a bitmask that distinguishes subtotals from real nulls: 4 for term, 2 for
    account and 1 for tool. The log is pre-aggregated per user before the join and cube expansion.
    """
    requests, courses = read_tables(spark, data_dir, "requests", "courses")
    group_keys = ["course_id", "controller", "user_id"]
    course_lookup = courses.select(
        F.col("id").alias("course_id"), "term.sis_term_id", "account_id"
    )
    dimensions = ["sis_term_id", "account_id", "controller"]
    return (
        dedupe_requests(requests, *group_keys)
        .groupBy(*group_keys)
        .count()
        .join(course_lookup, "course_id", "left")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_code"),
            F.sum("count").alias("requests"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("rollup_code", *dimensions, "requests", "users")
    )


def top_courses_per_account(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Return the top ``n`` courses per account and week, ranked by users and then by requests.

    A course counts only toward its own account and is not rolled up to parent accounts.
    """
    requests, courses = read_tables(spark, data_dir, "requests", "courses")
    week = truncate_to_week("ts").alias("week_start")
    required = ["course_id", "user_id", "ts"]
    weekly_usage = (
        dedupe_requests(requests, "course_id", week, "user_id", required=required)
        .groupBy("course_id", "week_start")
        .agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("requests"))
    )
    course_lookup = drop_null_keys(courses, ["account_id"]).select(
        F.col("id").alias("course_id"), "account_id", F.col("name").alias("course_name")
    )
    group_keys = ["account_id", "week_start"]
    sort_keys = [F.desc("users"), F.desc("requests"), id_sort_key("course_id")]
    return top_per_group(
        weekly_usage.join(course_lookup, "course_id"), group_keys, sort_keys, n
    ).select(*group_keys, "place", "course_id", "course_name", "users", "requests")
