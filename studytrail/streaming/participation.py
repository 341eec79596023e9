"""Maintain the weekly student participation rate for each section."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.defaults import CURRENT_TERM
from studytrail.functions.times import truncate_to_week
from studytrail.operators.nulls import drop_null_keys
from studytrail.plans.inputs import read_term_enrollments
from studytrail.scratch import materialize
from studytrail.sources.daily import KeyedTable
from studytrail.sources.ledger import Ledger
from studytrail.streaming.runner import process_available_batches, stream_table

SCHEMA = "section_id bigint, week_start date, participants bigint, students bigint, participation double"
_LEDGER_SCHEMA = "week_start date, section_id bigint, user_id bigint"
_SECTION_WEEK_KEY = ["week_start", "section_id"]


def stream_section_participation(
    spark: SparkSession,
    landing: str,
    state: str,
    snapshots: str,
    *,
    term: str = CURRENT_TERM,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count the term's enrolled students who are active in their course, per section and week.

    Snapshots are read once, at the start of the run.
    """
    requests_df = stream_table(spark, landing, "requests", files_per_batch)
    enrollments_df = read_term_enrollments(spark, snapshots, term)
    dedup_keys = [*_SECTION_WEEK_KEY, "user_id"]
    week_start = F.col("week_start")
    ledger = Ledger(
        spark, f"{state}/participants", _LEDGER_SCHEMA, dedup_keys, week_start
    )
    participation_table = KeyedTable(
        spark, f"{state}/section_weeks", SCHEMA, _SECTION_WEEK_KEY, week_start
    )
    roster_df = materialize(
        drop_null_keys(enrollments_df, ["user_id"])
        .select(F.col("course_section_id").alias("section_id"), "user_id", "course_id")
        .distinct()
    )
    section_sizes_df = materialize(
        roster_df.groupBy("section_id").agg(
            F.count_distinct("user_id").alias("students")
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        version = ledger.record(
            batch_df.distinct().join(roster_df, ["user_id", "course_id"])
        )
        new_participants_df = ledger.unreflected(participation_table)
        increments_df = new_participants_df.groupBy(*_SECTION_WEEK_KEY).agg(
            F.count("*").alias("participants")
        )
        totals_df = participation_table.plus(increments_df).join(
            section_sizes_df, "section_id"
        )
        participation_rate = F.col("participants") / F.col("students")
        participation_table.upsert(
            totals_df.withColumn("participation", participation_rate), version
        )

    course_requests_df = drop_null_keys(requests_df, ["user_id", "course_id", "ts"])
    process_available_batches(
        course_requests_df.select(
            "user_id", "course_id", truncate_to_week("ts").alias("week_start")
        ),
        state,
        process_batch,
    )
    return participation_table.read()
