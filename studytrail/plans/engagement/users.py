"""User activity reports: engagement drops, streaks, sessions and rolling active users.

The log is pre-aggregated to one row per user and week, day or half hour. This bounds each user's
window partition by the number of periods, even for high-volume automated accounts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studytrail.functions.times import (
    EPOCH,
    truncate_to_date,
    seconds_between,
    time_bucket,
    wall_clock,
    truncate_to_week,
)
from studytrail.operators.intervals import SESSION_GAP, assign_session_numbers
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.request_log import dedupe_requests
from studytrail.plans.inputs import read_requests
from studytrail.scratch import materialize

# A week is flagged as a drop if its request count is at most this fraction of the lookback mean.
DROP_RATIO = 0.25
LOOKBACK_WEEKS = 4
MIN_PREVIOUS_REQUESTS = 20

_COURSE_REQUEST_COLUMNS = ["user_id", "course_id", "ts"]


def weekly_engagement_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a user's activity fell far below their average, including inactive weeks.

    ``previous_requests`` covers the preceding four weeks, and ``ratio`` is the week's request count
    divided by their mean. Weeks start on Monday, and weeks after the end of the log are excluded.
    """
    requests = drop_null_keys(read_requests(spark, data_dir), _COURSE_REQUEST_COLUMNS)
    weekly_counts = materialize(
        dedupe_requests(requests, "user_id", truncate_to_week("ts").alias("week"))
        .groupBy("user_id", "week")
        .count()
    )
    # Explode each count into the weeks whose lookback includes it. This also fills inactive weeks.
    week_offset = F.col("ahead")
    count = F.col("count")
    rolling_counts = (
        weekly_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_WEEKS)))
        )
        .groupBy("user_id", F.date_add("week", week_offset * 7).alias("week_start"))
        .agg(
            F.sum(F.when(week_offset == 0, count).otherwise(0)).alias("requests"),
            F.sum(F.when(week_offset > 0, count).otherwise(0)).alias(
                "previous_requests"
            ),
        )
    )
    baseline = F.col("previous_requests") / LOOKBACK_WEEKS
    last_week = weekly_counts.agg(F.max("week")).scalar()
    return rolling_counts.filter(
        (F.col("previous_requests") >= MIN_PREVIOUS_REQUESTS)
        & (F.col("requests") <= baseline * DROP_RATIO)
        & (F.col("week_start") <= last_week)
    ).withColumn("ratio", F.col("requests") / baseline)


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's longest streak of days with course activity, and their longest break.

    Ties for the longest streak go to the earliest. A break is the number of inactive days between
    two active days.
    """
    requests = drop_null_keys(read_requests(spark, data_dir), _COURSE_REQUEST_COLUMNS)
    user_days = requests.select(
        "user_id", truncate_to_date("ts").alias("day")
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("day")
    # Gaps and islands: date minus row number is constant within a streak, so it is the group key.
    streaks = (
        user_days.withColumns(
            {
                "streak": F.date_sub("day", F.row_number().over(user_window)),
                "idle_before": F.datediff("day", F.lag("day").over(user_window)) - 1,
            }
        )
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("length"),
            F.min("day").alias("start"),
            F.max("idle_before").alias("idle_before"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias(
            "longest_streak_start"
        ),
        F.zeroifnull(F.max("idle_before")).cast("bigint").alias("longest_break"),
    )


def sessionize(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session, splitting on inactivity longer than ``gap``.

    The log is scanned once and pre-aggregated by user, course and time bucket. Session boundaries
    are derived from those rows. Timestamp ties between tools go to the name that sorts first.
    """
    tool = F.col("controller")
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    ts_desc_key = wall_clock(EPOCH) - F.col("ts")
    bucket_stats = materialize(
        dedupe_requests(
            requests, *_COURSE_REQUEST_COLUMNS, "controller", required=["user_id", "ts"]
        )
        .groupBy("user_id", time_bucket(F.col("ts"), gap).alias("slot"), "course_id")
        .agg(
            F.count("*").alias("requests"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
            F.min_by(tool, F.struct("ts", tool.isNull(), tool)).alias("first_tool"),
            F.min_by(tool, F.struct(ts_desc_key, tool.isNull(), tool)).alias(
                "last_tool"
            ),
        )
    )
    bucket_bounds = bucket_stats.groupBy("user_id", "slot").agg(
        F.min(first_at).alias("started_at"), F.max(last_at).alias("ended_at")
    )
    session_window = Window.partitionBy("user_id", "session_no")
    session_bounds = assign_session_numbers(
        bucket_bounds, ["user_id"], gap
    ).withColumns(
        {
            "started_at": F.min("started_at").over(session_window),
            "ended_at": F.max("ended_at").over(session_window),
        }
    )
    return (
        bucket_stats.join(session_bounds, ["user_id", "slot"])
        .groupBy("user_id", "started_at", "ended_at", "session_no")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("course_id").alias("courses"),
            seconds_between(F.col("started_at"), F.col("ended_at")).alias(
                "duration_seconds"
            ),
            F.min(F.when(first_at == F.col("started_at"), F.col("first_tool"))).alias(
                "entry_tool"
            ),
            F.min(F.when(last_at == F.col("ended_at"), F.col("last_tool"))).alias(
                "exit_tool"
            ),
        )
    )


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's requests, with duration, course count, and entry and exit tools.

    More than 30 minutes of inactivity ends a session; the browser's session id is ignored.
    """
    return sessionize(read_requests(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts per day and over trailing 7-day and 28-day windows.

    For any date, a user is counted only through their most recent active day. Each window's
    distinct count is then a sum over days, which avoids building a set of users per window.
    """
    max_window_days = 28
    requests = drop_null_keys(read_requests(spark, data_dir), ["user_id", "ts"])
    user_days = requests.select(
        "user_id", truncate_to_date("ts").alias("day")
    ).distinct()
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    recency_counts = (
        user_days.withColumn(
            "lasts", F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days))
        )
        .groupBy("day", "lasts")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
    )
    window_aggs = (
        F.sum(F.when(F.col("age") < window_days, F.col("count"))).alias(
            f"users_{window_days}d"
        )
        for window_days in (1, 7, max_window_days)
    )
    return (
        recency_counts.groupBy(F.date_add("day", F.col("age")).alias("activity_date"))
        .agg(*window_aggs)
        .filter(F.isnotnull("users_1d"))
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )
