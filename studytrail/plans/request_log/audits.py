"""Audits duplicates, overlap and late data in request dumps, and their effect on daily counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studytrail.functions.text import names_where
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.request_log import (
    FINGERPRINT_COLUMNS,
    SUMMARY_KEYS,
    select_with_fingerprint,
    request_columns,
)
from studytrail.plans.inputs import read_requests
from studytrail.scratch import materialize


def count_requests_by_dump(requests: DataFrame) -> DataFrame:
    """Count each dump's requests by user, course and day, any of which may be null.

    ``requests`` counts distinct requests and ``new`` counts those not seen in an earlier dump. The
    two ``*_with_id`` columns are the same counts restricted to requests with an id. The row whose
    keys are all null also holds the dump's total row count in ``deliveries``.
    """
    request_key = [*SUMMARY_KEYS, "has_id", *FINGERPRINT_COLUMNS]
    deliveries = (
        select_with_fingerprint(
            requests, *SUMMARY_KEYS, F.isnotnull("id").alias("has_id"), "dump_seq"
        )
        .withColumn("whole_dump", F.col("dump_seq"))
        .groupingSets([request_key, ["whole_dump"]], *request_key, "whole_dump")
        .agg(F.collect_set("dump_seq").alias("dumps"), F.count("*").alias("deliveries"))
        .withColumn("dump_seq", F.explode("dumps"))
    )
    is_request = F.isnull("whole_dump")
    is_new = is_request & (F.col("dump_seq") == F.array_min("dumps"))
    return deliveries.groupBy(*SUMMARY_KEYS, "dump_seq").agg(
        F.sum(F.when(~is_request, F.col("deliveries"))).alias("deliveries"),
        F.count_if(is_request).alias("requests"),
        F.count_if(is_new).alias("new"),
        F.count_if("has_id").alias("requests_with_id"),
        F.count_if(is_new & F.col("has_id")).alias("new_with_id"),
    )


def request_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump's duplicate, redelivered and invalid rows, and the rows in its summary.

    ``n_rows`` includes duplicates. The other counts are computed after deduplicating within the
    dump; ``n_redelivered`` counts requests already seen in an earlier dump.
    """
    has_null_key = (
        F.isnull("user_id") | F.isnull("course_id") | F.isnull("timestamp_day")
    )
    distinct_count = F.col("requests")
    return (
        count_requests_by_dump(read_requests(spark, data_dir))
        .groupBy("dump_seq")
        .agg(
            F.sum("deliveries").alias("n_rows"),
            F.sum(distinct_count).alias("n_distinct"),
            F.sum(distinct_count - F.col("new")).alias("n_redelivered"),
            F.sum(F.when(has_null_key, distinct_count).otherwise(0)).alias(
                "n_null_key"
            ),
            F.sum(distinct_count - F.col("requests_with_id")).alias("n_null_id"),
            F.count_if(~has_null_key).alias("summary_rows"),
            F.min("timestamp_day").alias("first_day"),
            F.max("timestamp_day").alias("last_day"),
        )
    )


def summary_merge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily counts that the established merge rule gets wrong, and by how much.

    The rule is replayed over all dumps and compared with the exact, deduplicated counts. A positive
    ``drift`` is an overcount.
    """

    def merge_counts(archived: Column, batch: Column) -> Column:
        return F.when(archived == batch, archived).otherwise(archived + batch)

    batches = count_requests_by_dump(
        drop_null_keys(read_requests(spark, data_dir), SUMMARY_KEYS)
    )
    # One entry per dump that contains the key.
    sorted_batches = F.sort_array(
        F.collect_list(F.struct("dump_seq", "requests_with_id"))
    )
    merged = F.aggregate(
        sorted_batches["requests_with_id"], F.lit(0).cast("bigint"), merge_counts
    )
    return (
        batches.groupBy(*SUMMARY_KEYS)
        .agg(
            merged.alias("merged_requests"),
            F.sum("new_with_id").alias("exact_requests"),
        )
        .withColumn("drift", F.col("merged_requests") - F.col("exact_requests"))
        .filter(F.col("drift") != 0)
    )


def request_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each day's requests received as of each dump.

    Rows can arrive weeks late, so this shows when a day's counts become reliable. Each request is
    attributed to the first dump that contains it.
    """
    dated_requests = drop_null_keys(read_requests(spark, data_dir), ["timestamp_day"])
    arrivals = (
        select_with_fingerprint(dated_requests, "timestamp_day", "dump_seq")
        .groupBy("timestamp_day", *FINGERPRINT_COLUMNS)
        .agg(F.min("dump_seq").alias("dump_seq"))
        .groupBy("timestamp_day", "dump_seq")
        .agg(F.count("*").alias("new_requests"))
    )
    day_window = Window.partitionBy("timestamp_day")
    running_total = F.sum("new_requests").over(day_window.orderBy("dump_seq"))
    return arrivals.withColumns(
        {
            "known_requests": running_total,
            "complete_share": running_total / F.sum("new_requests").over(day_window),
        }
    )


def request_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List request ids shared by conflicting rows, and the columns in which the rows differ.

    The daily summary counts each of an id's ``variants`` as a separate request.
    """
    requests = drop_null_keys(read_requests(spark, data_dir), ["id"])
    # Find the few conflicting ids by fingerprint. Materializing them gives the join planner their
    # size, so full rows are shuffled only for those ids.
    first_half_differs, second_half_differs = (
        F.min(name) != F.max(name) for name in FINGERPRINT_COLUMNS
    )
    conflicting_ids = materialize(
        select_with_fingerprint(requests, "id")
        .groupBy("id")
        .agg((first_half_differs | second_half_differs).alias("varies"))
        .filter("varies")
        .select("id")
    )
    columns = request_columns(requests)
    variants = (
        requests.join(conflicting_ids, "id", "left_semi")
        .groupBy(*columns)
        .agg(
            F.min("dump_seq").alias("first_dump_seq"),
            F.max("dump_seq").alias("last_dump_seq"),
        )
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return variants.groupBy("id").agg(
        F.count("*").alias("variants"),
        F.min("first_dump_seq").alias("first_dump_seq"),
        F.max("last_dump_seq").alias("last_dump_seq"),
        names_where({name: has_conflict(name) for name in columns}).alias(
            "differing_columns"
        ),
    )
