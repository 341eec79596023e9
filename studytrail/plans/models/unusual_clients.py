"""Computes per-user anomaly scores, so bots and shared accounts can be excluded from reports.

Each signal is computed per user and scaled from 0 (normal human use) to 1 (only possible for a bot
or shared account). The score is their noisy-OR: the probability that at least one signal is a true
positive, assuming independence. User agent strings are never parsed, since they can be spoofed.
"""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.times import time_bucket
from studytrail.operators.request_log import dedupe_requests
from studytrail.plans.inputs import read_requests
from studytrail.scratch import materialize

# (lower, upper) bounds per signal: it scores 0 at or below lower and 1 at or above upper.
SIGNAL_SCALES = {
    "peak_per_minute": (12, 40),
    "busiest_day_hours": (14, 22),
    "sessionless_share": (0.3, 0.9),
    "peak_addresses_per_hour": (3, 8),
    "peak_clients_per_hour": (3, 8),
}
ANOMALY_THRESHOLD = 0.5

# Added to the denominator of the sessionless share so that a few requests can't trigger it.
_SHARE_SHRINKAGE = 10

_CLIENT_COLUMNS = ["remote_ip", "user_agent"]


def compute_client_signals(requests: DataFrame) -> DataFrame:
    """Return each user's ``requests`` count and signals, rolled up by minute, hour and day."""
    deduped = dedupe_requests(
        requests,
        "user_id",
        time_bucket(F.col("ts"), timedelta(minutes=1)).alias("minute"),
        F.isnull("session_id").alias("lacks_session"),
        *(
            F.when(F.isnotnull(name), F.xxhash64(name)).alias(name)
            for name in _CLIENT_COLUMNS
        ),
        required=["user_id", "ts"],
    )
    minute_counts = materialize(deduped.groupBy(*deduped.columns).count())
    count = F.col("count")
    sessionless_count = F.sum(count * F.col("lacks_session").cast("int"))
    totals = [F.sum(name).alias(name) for name in ("requests", "sessionless")]
    sessionless_share = F.sum("sessionless") / (F.sum("requests") + _SHARE_SHRINKAGE)
    activity = (
        minute_counts.groupBy("user_id", "minute")
        .agg(F.sum(count).alias("requests"), sessionless_count.alias("sessionless"))
        .groupBy("user_id", F.floor(F.col("minute") / 60).alias("hour"))
        .agg(*totals, F.max("requests").alias("peak"))
        .groupBy("user_id", F.floor(F.col("hour") / 24))
        .agg(*totals, F.max("peak").alias("peak"), F.count("*").alias("hours"))
        .groupBy("user_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("peak").alias("peak_per_minute"),
            F.max("hours").alias("busiest_day_hours"),
            sessionless_share.alias("sessionless_share"),
        )
    )
    return activity.join(
        _count_peak_hourly_clients(minute_counts), "user_id", "left"
    ).fillna(0)


def score_signals(signals: DataFrame) -> DataFrame:
    """Add the anomaly ``score`` (0 to 1), the ``main_signal`` (if any) and the ``unusual`` flag."""
    signal_scores = {
        name: F.least(
            F.greatest((F.col(name) - lower) / (upper - lower), F.lit(0.0)), F.lit(1.0)
        )
        for name, (lower, upper) in SIGNAL_SCALES.items()
    }
    score = 1 - reduce(operator.mul, (1 - value for value in signal_scores.values()))
    max_score = F.greatest(*signal_scores.values())
    main_signal = F.coalesce(
        *(
            F.when((value > 0) & (value == max_score), name)
            for name, value in signal_scores.items()
        )
    )
    return signals.withColumns(
        {
            "score": score,
            "main_signal": main_signal,
            "unusual": score >= ANOMALY_THRESHOLD,
        }
    )


def unusual_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's anomaly score from request timing, clients and IP addresses."""
    return score_signals(compute_client_signals(read_requests(spark, data_dir)))


def _count_peak_hourly_clients(minute_counts: DataFrame) -> DataFrame:
    """Return each user's peak counts of distinct IP addresses and user agents per clock hour."""

    def max_distinct_count(source: str) -> Column:
        return F.max(F.when(F.col("source") == source, F.col("values")))

    return (
        minute_counts.withColumn("hour", F.floor(F.col("minute") / 60))
        .unpivot(["user_id", "hour"], _CLIENT_COLUMNS, "source", "value")
        .groupBy("user_id", "hour", "source")
        .agg(F.count_distinct("value").alias("values"))
        .groupBy("user_id")
        .agg(
            max_distinct_count("remote_ip").alias("peak_addresses_per_hour"),
            max_distinct_count("user_agent").alias("peak_clients_per_hour"),
        )
    )
