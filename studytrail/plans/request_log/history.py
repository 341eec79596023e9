"""Compacts the full request history by day and summarizes it by term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.times import truncate_to_date, parse_date
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import sort_by_group_keys
from studytrail.operators.request_log import daily_request_counts, request_columns
from studytrail.plans.inputs import read_requests
from studytrail.scratch import checkpoint, materialize, new_scratch_path
from studytrail.sources.sinks import publish_csv, publish_table
from studytrail.sources.snapshots import scan_snapshots

_MAX_DATE = "9999-12-31"


def request_log_compaction(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Compact the overlapping dumps into one deduplicated table, partitioned by day.

    The partition column is ``log_date``, the parsed date, because ``timestamp_day`` is free text
    that would not round-trip through a partition path. Requests without a valid date share one
    partition.
    """
    requests = read_requests(spark, data_dir)
    compacted = requests.groupBy(*request_columns(requests)).agg(
        F.min("dump_seq").alias("first_dump_seq"), F.count("*").alias("deliveries")
    )
    # Rebalancing avoids small files while still splitting a skewed day across many tasks.
    rebalanced = compacted.withColumn(
        "log_date", parse_date(F.col("timestamp_day"))
    ).hint("rebalance", "log_date")
    path = f"{out or new_scratch_path(spark, 'log')}/request_log"
    return publish_table(rebalanced, path, partition_by=["log_date"]).drop("log_date")


def summarize_by_term(daily_counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Sum daily counts per user and course for every term whose date range contains the day."""
    term_ranges = drop_null_keys(terms, ["date_start"]).select(
        F.col("id").alias("term_id"),
        F.col("sis_source_id").alias("sis_term_id"),
        truncate_to_date("date_start").alias("starts"),
        F.coalesce(truncate_to_date("date_end"), F.lit(_MAX_DATE).cast("date")).alias(
            "ends"
        ),
    )
    dated_counts = materialize(
        daily_counts.withColumn("day", parse_date(F.col("timestamp_day")))
    )
    # The log has few distinct dates, so collect them into one array and filter it per term.
    log_dates = dated_counts.agg(F.collect_set("day")).scalar()
    dates_in_term = F.filter(
        "calendar", lambda day: day.between(F.col("starts"), F.col("ends"))
    )
    term_days = term_ranges.withColumn("calendar", log_dates).select(
        "term_id", "sis_term_id", F.explode(dates_in_term).alias("day")
    )
    return (
        dated_counts.join(term_days, "day")
        .groupBy("term_id", "user_id", "course_id", "sis_term_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("active_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def request_summary_by_term(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Export request counts per term, user and course as CSV, partitioned by term."""
    requests, terms = scan_snapshots(spark, data_dir, "requests", "enrollment_term_dim")
    daily_counts = daily_request_counts(drop_null_keys(requests, ["id"]))
    summary = checkpoint(summarize_by_term(daily_counts, terms))
    publish_csv(
        sort_by_group_keys(summary, ["term_id", "user_id", "course_id"]),
        f"{out or new_scratch_path(spark, 'terms')}/requests_by_term",
        partition_by=["term_id"],
    )
    return summary
