"""Estimate distinct users, quantiles and frequent pages with Spark's mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.text import url_path
from studytrail.functions.times import truncate_to_date, truncate_to_week
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.request_log import daily_request_counts, dedupe_requests
from studytrail.plans.inputs import read_requests
from studytrail.scratch import new_scratch_path
from studytrail.sources.sinks import publish_table

# 2^14 registers give a standard error of 0.8% in at most 16 KB; small sets take far less.
USER_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many pages bounds each count's error at 0.025% of the week's requests. So all pages
# above 0.2% reach the reporting threshold, none below 0.1% does, and at most 800 pages qualify.
TRACKED_PAGES = 10_000
MIN_REPORTED_SHARE = 0.0015
_MAX_REPORTED_PAGES = 1000


def daily_user_sketches(requests: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``users`` per course and day."""
    return (
        drop_null_keys(requests, ["user_id", "course_id", "ts"])
        .groupBy("course_id", truncate_to_date("ts").alias("activity_date"))
        .agg(F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"))
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per course and week from daily sketches; null keys mark totals."""
    group_keys = ["course_id", "week_start"]
    weekly_sketches = (
        sketches.withColumn("week_start", truncate_to_week("activity_date"))
        .groupBy(*group_keys)
        .agg(F.hll_union_agg("users").alias("users"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return weekly_sketches.cube(*group_keys).agg(estimate.alias("approx_users"))


def approx_active_users(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish daily user sketches per course, and merge them into weekly and overall estimates."""
    path = f"{out or new_scratch_path(spark, 'sketches')}/daily_user_sketches"
    return estimate_users(
        publish_table(daily_user_sketches(read_requests(spark, data_dir)), path)
    )


def approx_request_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of requests per user and active day for each course.

    The row with a null course covers all courses.
    """
    counts = daily_request_counts(
        drop_null_keys(read_requests(spark, data_dir), ["id"])
    )
    estimates = F.percentile_approx(
        "requests", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return counts.rollup("course_id").agg(
        F.count("*").alias("user_days"),
        F.max("requests").alias("max_requests"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's most requested pages with a top-k sketch instead of exact counts.

    Every page with at least 0.2% of a week's requests is reported, and none with less than 0.1%.
    """
    requests = dedupe_requests(
        read_requests(spark, data_dir),
        truncate_to_week("ts").alias("week_start"),
        url_path(F.col("url")).alias("url_path"),
        required=["url", "ts"],
    )
    top_pages = F.call_function(
        "approx_top_k",
        F.col("url_path"),
        F.lit(_MAX_REPORTED_PAGES),
        F.lit(TRACKED_PAGES),
    )
    return (
        requests.groupBy("week_start")
        .agg(F.count("*").alias("week_requests"), top_pages.alias("pages"))
        .select("*", F.inline("pages").alias("url_path", "approx_requests"))
        .filter(F.col("approx_requests") >= MIN_REPORTED_SHARE * F.col("week_requests"))
        .select("week_start", "url_path", "week_requests", "approx_requests")
    )
