"""Sessionize each user's requests into course visits. Late requests may extend or merge visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.times import truncate_to_date, time_bucket
from studytrail.operators.intervals import SESSION_GAP, assign_session_numbers
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.request_log import (
    FINGERPRINT_COLUMNS,
    FINGERPRINT_SCHEMA,
    select_with_fingerprint,
)
from studytrail.sources.daily import DELETED_COLUMN, KeyedTable
from studytrail.sources.ledger import Ledger
from studytrail.streaming.runner import process_available_batches, stream_table

SCHEMA = (
    "user_id bigint, course_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "requests bigint"
)
_LEDGER_SCHEMA = (
    f"user_id bigint, course_id bigint, ts timestamp_ntz, {FINGERPRINT_SCHEMA}"
)
_USER_COURSE_KEY = ["user_id", "course_id"]


def compute_visit_changes(
    visits_df: DataFrame, new_requests_df: DataFrame
) -> DataFrame:
    """Return upserts for new or updated visits and tombstones for the visits they supersede."""
    new_intervals_df = new_requests_df.groupBy(
        *_USER_COURSE_KEY, time_bucket(F.col("ts"), SESSION_GAP)
    ).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("requests"),
    )
    intervals_df = visits_df.withColumn("is_new", F.lit(False)).unionByName(
        new_intervals_df.select(*visits_df.columns, F.lit(True).alias("is_new"))
    )
    sessions_df = (
        assign_session_numbers(intervals_df, _USER_COURSE_KEY, SESSION_GAP)
        .groupBy(*_USER_COURSE_KEY, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("new_end"),
            F.sum("requests").alias("requests"),
            F.bool_or("is_new").alias("has_changed"),
            F.collect_list(F.when(~F.col("is_new"), F.col("ended_at"))).alias(
                "old_ends"
            ),
        )
    )
    return (
        sessions_df.filter("has_changed")
        .withColumn(
            "ended_at", F.explode(F.array_union(F.array("new_end"), "old_ends"))
        )
        .select(
            *visits_df.columns,
            (F.col("ended_at") != F.col("new_end")).alias(DELETED_COLUMN),
        )
    )


def stream_course_visits(
    spark: SparkSession, landing: str, state: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain one row per visit, sessionizing by user and course with a 30-minute inactivity gap.

    Spark's session windows would require a watermark, which would impose a cutoff on late rows.
    """
    requests_df = stream_table(spark, landing, "requests", files_per_batch)
    ledger = Ledger(
        spark,
        f"{state}/counted",
        _LEDGER_SCHEMA,
        FINGERPRINT_COLUMNS,
        truncate_to_date("ts"),
    )
    # Partition by end date so visits that ended before a batch's first day are pruned on read.
    visits_table = KeyedTable(
        spark,
        f"{state}/visits",
        SCHEMA,
        ["ended_at", *_USER_COURSE_KEY],
        truncate_to_date("ended_at"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        version = ledger.record(batch_df)
        new_requests_df = ledger.unreflected(visits_table)
        (first_day,) = new_requests_df.agg(
            (F.min("ts") - SESSION_GAP).cast("date").cast("string")
        ).first()
        if first_day is not None:
            candidate_visits_df = visits_table.lookup(
                new_requests_df.select(*_USER_COURSE_KEY).distinct(),
                visits_table.log.days_from(first_day),
            )
            visits_table.upsert(
                compute_visit_changes(candidate_visits_df, new_requests_df), version
            )

    course_requests_df = drop_null_keys(requests_df, [*_USER_COURSE_KEY, "ts"])
    process_available_batches(
        select_with_fingerprint(course_requests_df, *_USER_COURSE_KEY, "ts"),
        state,
        process_batch,
    )
    return visits_table.read()
