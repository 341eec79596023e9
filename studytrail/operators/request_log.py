"""Deduplication and aggregation of the request log, where a request may be delivered many times.

Rows that match on every column except ``dump_seq`` are duplicates. ``id`` can't serve as the
deduplication key because it may be null or shared by different rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrail.operators.nulls import drop_null_keys

SUMMARY_KEYS = ("user_id", "course_id", "timestamp_day")
FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")
FINGERPRINT_SCHEMA = "fingerprint_a bigint, fingerprint_b bigint"


def request_columns(requests: DataFrame) -> list[str]:
    """Return the request's column names, excluding delivery metadata."""
    return [name for name in requests.columns if name != "dump_seq"]


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Hash ``columns`` into a 128-bit request fingerprint, returned as two 64-bit columns.

    Shuffling fingerprints instead of full rows keeps URLs and user agents out of the shuffle. The
    probability of a collision among a trillion distinct requests is about one in 10^15.
    """
    values = [F.col(name) for name in sorted(columns)]
    # Spark's hash functions skip nulls, so hash a null indicator for each value as well.
    hash_inputs = [*(value.isNull() for value in values), *values]
    return [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]


def select_with_fingerprint(requests: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` along with the request fingerprint."""
    return requests.select(*columns, *fingerprint(request_columns(requests)))


def dedupe_requests(
    requests: DataFrame, *columns: str | Column, required: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate requests, drop nulls in ``required``, and select ``columns`` (default: all)."""
    if required:
        requests = drop_null_keys(requests, required)
    if not columns:
        return requests.select(*request_columns(requests)).distinct()
    return (
        select_with_fingerprint(requests, *columns)
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )


def summary_columns(columns: Sequence[str]) -> list[str | Column]:
    """Return the daily summary's input projection, with a fingerprint of ``columns``."""
    return [*SUMMARY_KEYS, F.isnotnull("id").alias("has_id"), *fingerprint(columns)]


def prepare_summary_input(requests: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null user, course or day, and select ``columns`` plus the summary inputs."""
    input_columns = summary_columns(request_columns(requests))
    return drop_null_keys(requests, SUMMARY_KEYS).select(*columns, *input_columns)


def count_per_day(deduped: DataFrame, *extra_keys: str) -> DataFrame:
    """Count daily ``requests`` with an id in deduplicated summary input; 0 if all ids are null."""
    return deduped.groupBy(*extra_keys, *SUMMARY_KEYS).agg(
        F.count_if("has_id").alias("requests")
    )


def daily_request_counts(requests: DataFrame, *extra_keys: str) -> DataFrame:
    """Count distinct ``requests`` by user, course, day and any ``extra_keys``."""
    return count_per_day(
        prepare_summary_input(requests, *extra_keys).distinct(), *extra_keys
    )


def append_summaries(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Union two summaries, keeping duplicates."""
    return archive.unionByName(batch)


def dedupe_summaries(summaries: DataFrame) -> DataFrame:
    """Deduplicate summary rows by key and request count."""
    return summaries.select(*SUMMARY_KEYS, "requests").distinct()


def resum_summaries(summaries: DataFrame) -> DataFrame:
    """Sum the partial counts for each key."""
    return summaries.groupBy(*SUMMARY_KEYS).agg(F.sum("requests").alias("requests"))


def merge_summaries(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge summaries using the established rule: sum a key's two counts unless they are equal.

    Equal counts are treated as a redelivery of the same requests, which undercounts if they aren't.
    The merge is not idempotent: merging a batch twice can double-count it.
    """
    # A key has at most two rows, so one shuffle by key serves both steps without risk of skew.
    combined = append_summaries(archive, batch).repartition(*SUMMARY_KEYS)
    return resum_summaries(dedupe_summaries(combined))
