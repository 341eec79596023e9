"""Find courses with nearly the same students, such as labs, cross-listings and duplicates.

Courses with identical student sets are first deduplicated into one class. Candidate pairs are then
generated by prefix filtering, pruned by MinHash signature and verified exactly. Only the MinHash
filter can cause false negatives. Class members are never collected into an array.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studytrail.functions.ids import id_sort_key
from studytrail.operators.enrollments import (
    distinct_course_members,
    filter_current_or_completed_enrollments,
)
from studytrail.operators.pairs import blocked_self_join
from studytrail.operators.skew import salted_join, with_group_stats
from studytrail.scratch import checkpoint
from studytrail.sources.snapshots import scan_snapshot

MIN_SIMILARITY = 0.5

# Two signatures match at a position with probability equal to the Jaccard similarity. About 0.1% of
# pairs at MIN_SIMILARITY fail the filter, and about 2% of pairs at similarity 0.2 pass it.
SIGNATURE_LENGTH = 64
MIN_SIGNATURE_MATCHES = 20


def find_similar_classes(members: DataFrame) -> DataFrame:
    """Return course pairs whose ``user_id`` sets have a Jaccard similarity of at least 0.5."""
    members = checkpoint(members)
    courses = checkpoint(_compute_course_signatures(members))
    classes = courses.filter(F.col("course_id") == F.col("class_id"))
    class_members = members.join(classes.select("course_id"), "course_id", "left_semi")
    class_courses = courses.select("class_id", "size", "course_id")

    identical_pairs = blocked_self_join(
        class_courses, ["class_id", "size"], "course_id"
    ).select(
        F.col("a.course_id").alias("course_a"),
        F.col("b.course_id").alias("course_b"),
        F.col("size").alias("shared_students"),
        F.lit(1.0).alias("similarity"),
    )
    similar_pairs = (
        _verify_candidate_pairs(
            _filter_by_signature(_generate_candidate_pairs(class_members), classes),
            members,
        )
        .join(
            class_courses.select("class_id", "course_id").toDF("smaller", "one"),
            "smaller",
        )
        .join(
            class_courses.select("class_id", "course_id").toDF("larger", "other"),
            "larger",
        )
        .select(
            F.least(id_sort_key("one"), id_sort_key("other"))["id"].alias("course_a"),
            F.greatest(id_sort_key("one"), id_sort_key("other"))["id"].alias(
                "course_b"
            ),
            "shared_students",
            "similarity",
        )
    )
    return identical_pairs.unionByName(similar_pairs)


def approx_similar_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses with nearly the same students, across all terms."""
    enrollments = scan_snapshot(spark, data_dir, "enrollment_dim")
    return find_similar_classes(
        distinct_course_members(filter_current_or_completed_enrollments(enrollments))
    )


def _compute_course_signatures(members: DataFrame) -> DataFrame:
    """Compute each course's ``size``, MinHash ``signature`` and ``class_id``.

    ``class_id`` is the minimum ``course_id`` among courses with identical members.
    """
    hashes = [F.xxhash64(F.lit(seed), "user_id") for seed in range(SIGNATURE_LENGTH)]
    # Sums of hashes don't depend on the order of the members, so they fingerprint the set.
    fingerprint = F.struct(
        *(F.sum(user_hash.cast("decimal(38,0)")) for user_hash in hashes[:2])
    )
    courses = members.groupBy("course_id").agg(
        F.count("*").alias("size"),
        fingerprint.alias("content"),
        F.array(*map(F.min, hashes)).alias("signature"),
    )
    class_id = F.min("course_id").alias("class_id")
    return with_group_stats(checkpoint(courses), ["content"], [class_id], ["course_id"])


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Generate candidate (``smaller``, ``larger``) class pairs, a superset of the similar pairs.

    Uses prefix filtering: with members ordered by ascending frequency, the prefixes of similar
    classes must overlap (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). A user
    enrolled in every course sorts last, and so doesn't make every pair a candidate.
    """

    def with_position(histogram: DataFrame) -> DataFrame:
        course_window = Window.partitionBy("course_id")
        rarer_count = F.sum("tied").over(course_window.orderBy("frequency")) - F.col(
            "tied"
        )
        return histogram.withColumns(
            {"size": F.sum("tied").over(course_window), "rarer": rarer_count}
        )

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return F.col("size") - F.col("rarer") >= min_overlap_ratio * F.col("size")

    frequency = F.count("*").alias("frequency")
    tie_count = F.count("*").alias("tied")
    members = checkpoint(
        with_group_stats(members, ["user_id"], [frequency], ["course_id"])
    )
    ranked_members = with_group_stats(
        members, ["course_id", "frequency"], [tie_count], ["user_id"], with_position
    ).withColumn("class", F.struct("size", "course_id"))
    probe_prefixes = checkpoint(ranked_members.filter(is_in_prefix(MIN_SIMILARITY)))
    index_prefixes = probe_prefixes.filter(
        is_in_prefix(2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY))
    )

    smaller = F.col("smaller")
    larger = F.col("larger")
    matches = salted_join(
        probe_prefixes.select("user_id", F.col("class").alias("larger")),
        index_prefixes.select("user_id", F.col("class").alias("smaller")),
        ["user_id"],
        spread_by=["larger"],
    )
    return (
        matches.filter(
            (smaller < larger) & (smaller["size"] >= MIN_SIMILARITY * larger["size"])
        )
        .select(
            smaller["course_id"].alias("smaller"),
            larger["course_id"].alias("larger"),
            (smaller["size"] + larger["size"]).alias("sizes"),
        )
        .distinct()
    )


def _filter_by_signature(candidates: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep candidate pairs with enough MinHash matches to be worth verifying exactly."""
    signatures = classes.select("course_id", "signature")
    return (
        candidates.join(signatures.toDF("smaller", "one"), "smaller")
        .join(signatures.toDF("larger", "other"), "larger")
        .filter(F.size(F.array_intersect("one", "other")) >= MIN_SIGNATURE_MATCHES)
        .select(*candidates.columns)
    )


def _verify_candidate_pairs(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each candidate pair's exact Jaccard similarity and filter by ``MIN_SIMILARITY``."""
    shared_count = F.col("shared_students")
    return (
        candidates.join(members.withColumnRenamed("course_id", "smaller"), "smaller")
        .join(
            members.withColumnRenamed("course_id", "larger"),
            ["larger", "user_id"],
            "left_semi",
        )
        .groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("shared_students"))
        .withColumn("similarity", shared_count / (F.col("sizes") - shared_count))
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )
