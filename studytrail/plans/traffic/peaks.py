"""Finds activity peaks with a sweep-line algorithm over interval start and end events.

The sweep is a running sum ordered by time. Events are partitioned into time buckets that are
processed in parallel, so a skewed user or day does not end up in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studytrail.functions.times import truncate_to_date, time_bucket
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.request_log import select_with_fingerprint
from studytrail.plans.inputs import read_requests
from studytrail.scratch import materialize

# Requests per RATE_WINDOW at which traffic is considered too fast to be human.
BURST_RATE = 30
RATE_WINDOW = timedelta(seconds=60)

_RATE_BUCKET_SIZE = 10 * RATE_WINDOW
_SESSION_BUCKET_SIZE = timedelta(minutes=1)
_ONE_MICROSECOND = timedelta(microseconds=1)


def find_burst_requests(requests: DataFrame, min_rate: int) -> DataFrame:
    """Return each ``ts`` at which a user's trailing one-minute ``rate`` is at least ``min_rate``.

    The ``requests`` column is the number of requests at that exact timestamp.
    """
    ts = F.col("ts")
    expiry = ts + RATE_WINDOW
    # A request whose rate window crosses a bucket boundary is replicated into the next bucket.
    buckets = F.sequence(
        time_bucket(ts, _RATE_BUCKET_SIZE), time_bucket(expiry, _RATE_BUCKET_SIZE)
    )
    deltas = (
        _filter_burst_candidates(drop_null_keys(requests, ["user_id", "ts"]), min_rate)
        .withColumn("block", F.explode(buckets))
        .select("user_id", "block", _interval_to_deltas(ts, expiry))
        .groupBy("user_id", "block", "moment")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("requests")
        )
    )
    rate = F.sum("step").over(Window.partitionBy("user_id", "block").orderBy("moment"))
    is_in_bucket = time_bucket(F.col("moment"), _RATE_BUCKET_SIZE) == F.col("block")
    return (
        deltas.withColumn("rate", rate)
        .filter((F.col("requests") > 0) & is_in_bucket & (F.col("rate") >= min_rate))
        .select("user_id", F.col("moment").alias("ts"), "requests", "rate")
    )


def request_bursts(
    spark: SparkSession, data_dir: str, *, min_rate: int = BURST_RATE
) -> DataFrame:
    """Find the days on which a user's request rate reached ``min_rate``.

    A request's rate is the user's request count over the trailing 60 seconds. Such bursts come
    from scripts and inflate the activity counts.
    """
    return (
        find_burst_requests(read_requests(spark, data_dir), min_rate)
        .groupBy("user_id", truncate_to_date("ts").alias("activity_date"))
        .agg(
            F.max("rate").alias("peak_rate"),
            _first_peak_time("ts", "rate").alias("peak_at"),
            F.sum("requests").alias("burst_requests"),
        )
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent browser sessions per day.

    A session is open from its first to its last request of the day, inclusive. The peak is the
    figure to use for capacity planning.
    """
    sessions = (
        drop_null_keys(read_requests(spark, data_dir), ["session_id", "ts"])
        .groupBy(truncate_to_date("ts").alias("activity_date"), "session_id")
        .agg(
            F.min("ts").alias("opened"),
            (F.max("ts") + _ONE_MICROSECOND).alias("closed"),
        )
    )
    deltas = (
        sessions.select(
            "activity_date", _interval_to_deltas(F.col("opened"), F.col("closed"))
        )
        .groupBy("activity_date", "moment")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("sessions")
        )
        .withColumn("block", time_bucket(F.col("moment"), _SESSION_BUCKET_SIZE))
    )
    bucket_keys = ["activity_date", "block"]
    bucket_stats = (
        deltas.withColumn(
            "rise",
            F.sum("step").over(Window.partitionBy(*bucket_keys).orderBy("moment")),
        )
        .groupBy(*bucket_keys)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("step").alias("step"),
            F.max("rise").alias("rise"),
            _first_peak_time("moment", "rise").alias("moment"),
        )
    )
    open_at_bucket_end = F.sum("step").over(
        Window.partitionBy("activity_date").orderBy("block")
    )
    return (
        bucket_stats.withColumn(
            "peak", open_at_bucket_end - F.col("step") + F.col("rise")
        )
        .groupBy("activity_date")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.max("peak").alias("peak_sessions"),
            _first_peak_time("moment", "peak").alias("peak_at"),
        )
    )


def _filter_burst_candidates(requests: DataFrame, min_rate: int) -> DataFrame:
    """Return distinct requests in adjacent minute pairs where a user has ``min_rate`` or more rows.

    Only these requests can reach that rate or contribute to it, and they are a small fraction of
    the log.
    """
    minute = time_bucket(F.col("ts"), RATE_WINDOW)
    end_minute = F.col("later")
    candidate_minutes = materialize(
        requests.select(
            "user_id", F.explode(F.array(minute, minute + 1)).alias("later")
        )
        .groupBy("user_id", end_minute)
        .count()
        .filter(F.col("count") >= min_rate)
        .select(
            "user_id", F.explode(F.array(end_minute - 1, end_minute)).alias("minute")
        )
        .distinct()
    )
    fingerprinted = select_with_fingerprint(
        requests, "user_id", "ts", minute.alias("minute")
    )
    return fingerprinted.join(candidate_minutes, ["user_id", "minute"]).distinct()


def _interval_to_deltas(start: Column, end: Column) -> Column:
    """Expand ``[start, end)`` into two ``(moment, step)`` rows: +1 at the start, -1 at the end."""
    return F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("moment", "step")


def _first_peak_time(time_col: str, value_col: str) -> Column:
    return F.min_by(time_col, F.struct(-F.col(value_col), time_col))
