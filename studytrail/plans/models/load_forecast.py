"""Forecasts daily request volume per course.

Each forecast is the course's exponentially weighted average multiplied by a campus-wide weekday
factor. Most courses have too little traffic to estimate their own weekly seasonality, so it is
estimated across all courses.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.defaults import MODEL_CUTOFF
from studytrail.functions.times import truncate_to_date, format_run_date
from studytrail.operators.request_log import dedupe_requests
from studytrail.plans.inputs import read_requests
from studytrail.scratch import checkpoint, new_scratch_path
from studytrail.sources.sinks import publish_table

HORIZON_DAYS = 14

# Half-life of the exponential decay used to weight past days in the average.
HALF_LIFE_DAYS = 21


def forecast_daily_requests(daily_counts: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``forecast`` per course and day from ``cutoff``, based on earlier ``requests``."""
    age_days = F.datediff(F.lit(cutoff), "day") - 1
    history = daily_counts.filter(age_days >= 0)
    weekday_stats = (
        history.groupBy(F.weekday("day").alias("weekday"))
        .agg(F.sum("requests").alias("requests"), F.max(age_days).alias("oldest"))
        .collect()
    )
    # Add-one smoothing prevents zero weekday factors when the history is short.
    weekday_totals = [1] * 7
    for row in weekday_stats:
        weekday_totals[row.weekday] += row.requests
    weekday_factors = F.lit(
        [7 * total / sum(weekday_totals) for total in weekday_totals]
    )

    # Days without requests have no row but count as zeros, so normalize by the total weight of
    # all days since the start of the log.
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    history_days = max([7, *(row.oldest + 1 for row in weekday_stats)])
    total_weight = (1 - decay**history_days) / (1 - decay)
    level = F.sum(F.col("requests") * F.pow(decay, age_days)) / total_weight

    horizon = F.sequence(F.lit(cutoff), F.date_add(F.lit(cutoff), HORIZON_DAYS - 1))
    return (
        history.groupBy("course_id")
        .agg(level.alias("level"))
        .withColumn("forecast_date", F.explode(horizon))
        .withColumn(
            "forecast", F.col("level") * weekday_factors[F.weekday("forecast_date")]
        )
        .drop("level")
    )


def course_load_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = MODEL_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Publish two weeks of daily forecasts per course alongside the actual request counts."""
    requests = dedupe_requests(
        read_requests(spark, data_dir),
        "course_id",
        truncate_to_date("ts").alias("day"),
        required=["course_id", "ts"],
    )
    daily_counts = checkpoint(
        requests.groupBy("course_id", "day").agg(F.count("*").alias("requests"))
    )
    actuals = daily_counts.toDF("course_id", "forecast_date", "actual_requests")
    forecast_vs_actual = (
        forecast_daily_requests(daily_counts, cutoff)
        .join(actuals, ["course_id", "forecast_date"], "left")
        .fillna({"actual_requests": 0})
    )
    out = out or new_scratch_path(spark, "models")
    return publish_table(
        forecast_vs_actual, f"{out}/course_load_forecast_{format_run_date(cutoff)}"
    )
