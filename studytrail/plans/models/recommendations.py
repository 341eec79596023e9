"""Recommends courses based on what other students enrolled in around the same time.

The model is a set of association rules: "students who took A also took B". Rules are learned from
courses that co-occur within a sliding window over each student's enrollment sequence, so the cost
is linear in the number of enrollments and students are never scored against the whole catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.ids import id_sort_key
from studytrail.operators.enrollments import filter_current_or_completed_enrollments
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import top_per_group, with_position, with_sort_rank
from studytrail.operators.skew import with_group_stats
from studytrail.scratch import checkpoint, new_scratch_path
from studytrail.sources.sinks import publish_table
from studytrail.sources.snapshots import scan_snapshot

NUM_RECOMMENDATIONS = 5

# A student's latest course is held out for testing if they have at least this many courses.
MIN_COURSES_FOR_TEST = 3

# Two courses co-occur if they are at most MAX_CONTEXT_COURSES positions apart. A rule's confidence
# is the fraction of a course's students for whom the pair co-occurs. SHRINKAGE is added to the
# denominator to avoid overconfident rules for small courses.
MAX_CONTEXT_COURSES = 4
SHRINKAGE = 5
MIN_CONFIDENCE = 0.05

_USER_COURSE_KEY = ["user_id", "course_id"]


def split_history(enrollments: DataFrame) -> DataFrame:
    """Return the latest ``enrollment_id`` and a ``held_out`` flag per student and course."""
    user_courses = (
        drop_null_keys(
            filter_current_or_completed_enrollments(enrollments), _USER_COURSE_KEY
        )
        .groupBy(*_USER_COURSE_KEY)
        .agg(F.max(id_sort_key("id")).alias("enrollment_id"))
    )
    holdout_id = F.when(
        F.count("*") >= MIN_COURSES_FOR_TEST, F.max("enrollment_id")
    ).alias("tested")
    return with_group_stats(
        user_courses, ["user_id"], [holdout_id], ["course_id"]
    ).select(
        *_USER_COURSE_KEY,
        "enrollment_id",
        F.col("enrollment_id").eqNullSafe(F.col("tested")).alias("held_out"),
    )


def learn_association_rules(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the ``related`` courses for each ``course_id``, with each rule's ``confidence``."""
    indexed = with_position(
        history.select(*_USER_COURSE_KEY, "enrollment_id"),
        ["user_id"],
        ["enrollment_id"],
    )
    next_positions = F.explode(
        F.sequence(F.col("position") + 1, F.col("position") + MAX_CONTEXT_COURSES)
    )
    preceding = indexed.select(
        "user_id", F.col("course_id").alias("earlier"), next_positions.alias("position")
    )
    symmetric_pairs = (
        F.struct(
            F.col(antecedent).alias("course_id"), F.col(consequent).alias("related")
        )
        for antecedent, consequent in (
            ("course_id", "earlier"),
            ("earlier", "course_id"),
        )
    )
    confidence = F.col("count") / (F.col("students") + SHRINKAGE)
    return (
        indexed.join(preceding, ["user_id", "position"])
        .select(F.inline(F.array(*symmetric_pairs)))
        .groupBy("course_id", "related")
        .count()
        .join(popularity, "course_id")
        .select("course_id", "related", confidence.alias("confidence"))
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
    )


def recommend_courses(history: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each student's top ``n`` new courses by summed confidence, with popular fallbacks."""
    popularity = checkpoint(
        history.groupBy("course_id").agg(F.count("*").alias("students"))
    )
    rule_candidates = history.join(
        checkpoint(learn_association_rules(history, popularity)), "course_id"
    ).select(
        "user_id",
        F.col("related").alias("course_id"),
        F.col("confidence").alias("score"),
    )
    candidates = (
        rule_candidates.unionByName(_get_popular_fallbacks(history, popularity, n))
        .groupBy(*_USER_COURSE_KEY)
        # Decimal sums are order-independent, which keeps tie-breaking deterministic.
        .agg(F.sum(F.col("score").cast("decimal(12,11)")).cast("double").alias("score"))
        .join(history, _USER_COURSE_KEY, "left_anti")
    )
    return top_per_group(
        candidates, ["user_id"], [F.desc("score"), id_sort_key("course_id")], n
    )


def course_recommendations(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish five recommendations per student, flagging matches with their held-out course."""
    history = checkpoint(
        split_history(scan_snapshot(spark, data_dir, "enrollment_dim"))
    )
    recommendations = (
        recommend_courses(history.filter(~F.col("held_out")))
        .join(history.filter("held_out"), _USER_COURSE_KEY, "left")
        .select("user_id", "place", "course_id", "score", "held_out")
        .fillna({"held_out": False})
    )
    return publish_table(
        recommendations,
        f"{out or new_scratch_path(spark, 'models')}/course_recommendations",
    )


def _get_popular_fallbacks(
    history: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return enough popular courses to give each student ``n`` new ones, scored below any rule."""
    sort_keys = {"rarity": -F.col("students"), "course": id_sort_key("course_id")}
    ranked = with_sort_rank(
        popularity.withColumns(sort_keys), list(sort_keys), ["course_id"]
    )
    rank_limits = history.groupBy("user_id").agg((F.count("*") + n).alias("depth"))
    ranked = ranked.filter(
        F.col("sort_rank") <= rank_limits.agg(F.max("depth")).scalar()
    )
    score = MIN_CONFIDENCE / 10 / F.col("sort_rank")
    return (
        rank_limits.withColumn("sort_rank", F.explode(F.sequence(F.lit(1), "depth")))
        .join(ranked, "sort_rank")
        .select(*_USER_COURSE_KEY, score.alias("score"))
    )
