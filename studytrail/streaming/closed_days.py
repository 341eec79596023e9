"""Count daily requests per course, closing old days to keep state bounded.

Spark's built-in watermark would also bound state, but it silently drops late rows and depends on
batch boundaries. This job retains late rows, and lateness depends only on a row's source dump.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.times import truncate_to_date, wall_clock
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.request_log import (
    FINGERPRINT_COLUMNS,
    FINGERPRINT_SCHEMA,
    select_with_fingerprint,
)
from studytrail.scratch import checkpoint
from studytrail.sources.daily import KeyedTable
from studytrail.sources.versioned import VersionedTable
from studytrail.streaming.runner import (
    STREAM_SCHEMAS,
    process_available_batches,
    stream_table,
)

# A day closes once an earlier dump contains a request at least this long after the day's end.
ALLOWED_LATENESS = timedelta(hours=48)

SCHEMA = "course_id bigint, activity_date date, requests bigint, late_rows bigint"
_OPEN_SCHEMA = f"course_id bigint, ts timestamp_ntz, {FINGERPRINT_SCHEMA}, dump_seq int"
_COURSE_DAY_KEY = ["activity_date", "course_id"]


def compute_day_watermarks(state_df: DataFrame, batch_df: DataFrame) -> dict[int, date]:
    """Return each dump's watermark: the earliest day left open by the preceding dumps.

    The latest request is always in an open day, so ``state_df`` has the maximum event time so far.
    """
    event_times_df = state_df.select(
        "dump_seq", "ts", F.lit(True).alias("is_held")
    ).union(batch_df.select("dump_seq", "ts", F.lit(False)))
    dump_stats_df = event_times_df.groupBy("dump_seq").agg(
        (F.max("ts") - ALLOWED_LATENESS).cast("date"), F.bool_or("is_held")
    )
    watermarks, current_watermark, eviction_watermark = {}, date.min, date.min
    for dump_seq, candidate_watermark, is_in_state in sorted(dump_stats_df.collect()):
        watermarks[dump_seq] = current_watermark
        if is_in_state:
            eviction_watermark = current_watermark
        current_watermark = max(current_watermark, candidate_watermark)
    # An out-of-order dump can't reopen days whose requests have been evicted from state.
    return {
        dump_seq: max(day, eviction_watermark) for dump_seq, day in watermarks.items()
    }


def stream_closed_day_counts(
    spark: SparkSession, landing: str, state: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Count requests per course and day, separately counting rows that arrive after the day closes.

    Dumps should arrive in ascending order; a batch may contain several dumps or part of one. Late
    rows are written to ``<state>/late_rows``. Deduplication state is retained only for open days.
    """
    requests_df = stream_table(spark, landing, "requests", files_per_batch)
    counts_table = KeyedTable(
        spark, f"{state}/day_counts", SCHEMA, _COURSE_DAY_KEY, F.col("activity_date")
    )
    late_rows_table = VersionedTable(
        spark, f"{state}/late_rows", STREAM_SCHEMAS["requests"]
    )
    open_requests_table = VersionedTable(spark, f"{state}/open_requests", _OPEN_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Open requests are committed last, so a replayed batch gets the same late/on-time split.
        if open_requests_table.version() == batch_id:
            return
        state_df = open_requests_table.read()
        watermarks = compute_day_watermarks(state_df, batch_df)
        if not watermarks:
            return
        watermark_timestamps = F.array(*map(wall_clock, watermarks.values()))
        watermark_by_dump = F.map_from_arrays(
            F.lit(list(watermarks)), watermark_timestamps
        )
        is_late = F.col("ts") < watermark_by_dump[F.col("dump_seq")]

        if late_rows_table.version() != batch_id:
            late_rows_table.append(batch_df.filter(is_late), batch_id)
        merged_df = checkpoint(
            _merge_open_requests(state_df, batch_df.filter(~is_late))
        )
        if counts_table.log.version() != batch_id:
            increments_df = _count_by_course_day(
                merged_df.filter("is_new"), late_rows_table.read(after=batch_id - 1)
            )
            counts_table.upsert(counts_table.plus(increments_df), batch_id)
        retained_df = merged_df.filter(F.col("ts") >= F.array_max(watermark_timestamps))
        open_requests_table.replace(retained_df.drop("is_new"), batch_id)

    process_available_batches(
        drop_null_keys(requests_df, ["course_id", "ts"]), state, process_batch
    )
    return counts_table.read()


def _merge_open_requests(state_df: DataFrame, on_time_df: DataFrame) -> DataFrame:
    """Merge and deduplicate open requests, keeping the lowest ``dump_seq`` and flagging new ones."""
    incoming_df = select_with_fingerprint(
        on_time_df, "course_id", "ts", "dump_seq", F.lit(True).alias("is_new")
    )
    return (
        state_df.withColumn("is_new", F.lit(False))
        .unionByName(incoming_df)
        .groupBy("course_id", "ts", *FINGERPRINT_COLUMNS)
        .agg(F.min("dump_seq").alias("dump_seq"), F.bool_and("is_new").alias("is_new"))
    )


def _count_by_course_day(new_requests_df: DataFrame, late_df: DataFrame) -> DataFrame:
    activity_date = truncate_to_date("ts").alias("activity_date")
    return (
        new_requests_df.select(
            activity_date, "course_id", F.lit(False).alias("is_late")
        )
        .union(late_df.select(activity_date, "course_id", F.lit(True)))
        .groupBy(*_COURSE_DAY_KEY)
        .agg(
            F.count_if(~F.col("is_late")).alias("requests"),
            F.count_if("is_late").alias("late_rows"),
        )
    )
