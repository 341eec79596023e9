"""Sessionization of activity intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = timedelta(minutes=30)


def assign_session_numbers(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a 1-based ``session_no`` per key to intervals from ``started_at`` to ``ended_at``.

    An interval starts a new session if it begins more than ``gap`` after all earlier ones ended.

    Callers pre-aggregate events to one interval per time bucket of length ``gap``, since a bucket
    can't contain a session boundary. This bounds the rows per key by time range, not event count.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("started_at") > max_previous_end + gap, F.lit(True)
    )
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn("session_no", F.count_if("_opens").over(window))
        .drop("_opens")
    )
