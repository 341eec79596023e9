"""Clusters users by the time of day they study, to help schedule support."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.operators.request_log import dedupe_requests
from studytrail.plans.inputs import read_requests
from studytrail.scratch import checkpoint, new_scratch_path
from studytrail.session import run_concurrently
from studytrail.sources.sinks import publish_table

# One column per six-hour bucket, starting at midnight.
SHARE_COLUMNS = ("night_share", "morning_share", "afternoon_share", "evening_share")

MIN_REQUESTS = 10
NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def compute_time_of_day_shares(requests: DataFrame) -> DataFrame:
    """Return the request share per six-hour bucket for each user with at least ``MIN_REQUESTS``."""
    day_quarter = F.floor(F.hour("ts") / 6).alias("quarter")
    share_exprs = (
        (F.count_if(F.col("quarter") == index) / F.count("*")).alias(name)
        for index, name in enumerate(SHARE_COLUMNS)
    )
    return (
        dedupe_requests(requests, "user_id", day_quarter, required=["user_id", "ts"])
        .groupBy("user_id")
        .agg(*share_exprs, F.count("*").alias("requests"))
        .filter(F.col("requests") >= MIN_REQUESTS)
        .drop("requests")
    )


def with_segments(shares: DataFrame) -> DataFrame:
    """Cluster users' time-of-day shares with k-means and add the cluster id as ``segment``."""
    shares = checkpoint(shares)
    # Spark's k-means fails with fewer than two distinct points.
    if len(shares.select(*SHARE_COLUMNS).distinct().take(2)) < 2:
        return shares.withColumn("segment", F.lit(0))
    features = shares.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=NUM_SEGMENTS, seed=seed, maxIter=100, predictionCol="segment"
        ).fit(features)

    models = run_concurrently(shares.sparkSession, fit_kmeans, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def study_habit_segments(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Assign each user to one of four segments by when they study, and publish the centroids."""
    user_segments = with_segments(
        compute_time_of_day_shares(read_requests(spark, data_dir))
    )
    centroids = user_segments.groupBy("segment").agg(
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
        F.count("*").alias("users"),
    )
    publish_table(
        centroids, f"{out or new_scratch_path(spark, 'models')}/study_habit_centres"
    )
    return user_segments
