"""Predict which recently active users are about to become inactive.

The model is trained on examples as of two weeks before the cutoff, so all labels are known by the
cutoff. Its features are based on distinct active days, so duplicate requests don't affect them.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.defaults import MODEL_CUTOFF
from studytrail.functions.times import truncate_to_date, format_run_date
from studytrail.operators.nulls import drop_null_keys
from studytrail.plans.inputs import read_requests
from studytrail.scratch import checkpoint, new_scratch_path
from studytrail.sources.sinks import publish

# Users active within RECENT_DAYS are scored on their risk of inactivity over the next HORIZON_DAYS.
RECENT_DAYS = 28
HORIZON_DAYS = 14

_LOOKBACK_DAYS = (7, 14, 28, 56)
FEATURES = ("idle", *(f"active_{days}" for days in _LOOKBACK_DAYS))


def active_days(requests: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``day``) pairs with at least one request."""
    valid_requests = drop_null_keys(requests, ["user_id", "ts"])
    return valid_requests.select(
        "user_id", truncate_to_date("ts").alias("day")
    ).distinct()


def build_examples(user_days: DataFrame, cutoff: date) -> DataFrame:
    """Build one labeled example per recently active user.

    Features use activity before ``cutoff``; the label covers the horizon starting at ``cutoff``.
    """
    days_ago = F.datediff(F.lit(cutoff), "day")

    def count_active_days(lookback_days: int) -> Column:
        return F.count_if(days_ago.between(1, lookback_days))

    return (
        user_days.groupBy("user_id")
        .agg(
            F.log(F.min(F.when(days_ago >= 1, days_ago))).alias("idle"),
            *(
                F.log1p(count_active_days(days)).alias(f"active_{days}")
                for days in _LOOKBACK_DAYS
            ),
            (F.count_if(days_ago.between(1 - HORIZON_DAYS, 0)) == 0).alias(
                "went_silent"
            ),
        )
        .filter(F.col(f"active_{RECENT_DAYS}") > 0)
    )


def train(user_days: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a logistic regression on the latest examples whose labels are known at ``cutoff``."""
    training_df = build_examples(
        user_days, cutoff - timedelta(days=HORIZON_DAYS)
    ).select(
        *FEATURES,
        F.col("went_silent").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    # A low-weight synthetic example per label keeps the fit defined on single-class or empty data.
    prior_df = user_days.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in FEATURES),
        F.col("id").cast("double").alias("label"),
        F.lit(0.01).alias("weight"),
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(checkpoint(training_df.unionByName(prior_df)))


def score(model: PipelineModel, user_days: DataFrame, cutoff: date) -> DataFrame:
    """Return each recently active user's predicted ``risk`` and observed outcome."""
    risk = vector_to_array(F.col("probability"))[1]
    predictions = model.transform(build_examples(user_days, cutoff))
    return predictions.select("user_id", risk.alias("risk"), "went_silent")


def disengagement_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = MODEL_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Train and save a model that predicts two weeks of inactivity, and score users with it."""
    user_days = checkpoint(active_days(read_requests(spark, data_dir)))
    path = f"{out or new_scratch_path(spark, 'models')}/disengagement_{format_run_date(cutoff)}"
    publish(spark, path, train(user_days, cutoff).save)
    return score(PipelineModel.load(path), user_days, cutoff)
