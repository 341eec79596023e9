"""Test that hot keys are distributed across partitions and the request log is scanned only once."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from studytrail.operators.enrollments import join_enrollment_users, join_user_logins
from studytrail.operators.ordering import with_position
from studytrail.plans import inputs
from studytrail.plans.dimensions.integrity import dimension_orphan_audit
from studytrail.plans.engagement.courses import course_daily_trend, course_tool_usage
from studytrail.plans.engagement.users import study_sessions, weekly_engagement_drops
from studytrail.plans.models.recommendations import (
    MAX_CONTEXT_COURSES,
    SHRINKAGE,
    learn_association_rules,
)
from studytrail.plans.models.unusual_clients import unusual_client_scores
from studytrail.plans.request_log.audits import request_dump_audit
from studytrail.sources import snapshots
from tests.comparison import assert_same_rows


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("hot_user", [1, None])
def test_enrollment_join_distributes_hot_key_across_partitions(
    spark, awkward_dir, hot_user
):
    users_df, logins_df = snapshots.scan_snapshots(
        spark, awkward_dir, "user_dim", "pseudonym_dim"
    )
    user_id = F.when(F.col("id") % 3 > 0, F.col("id") + 100).otherwise(F.lit(hot_user))
    enrollments_df = spark.range(9000).withColumn("user_id", user_id)
    assert (
        largest_partition_share(
            join_enrollment_users(enrollments_df, join_user_logins(users_df, logins_df))
        )
        < 0.3
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_group_is_numbered_correctly_across_partitions(spark):
    df = spark.range(6000).select(
        "id", F.nullif(F.col("id") % 2, F.lit(0)).alias("key")
    )
    numbered_df = with_position(df, ["key"], ["id"])
    assert_same_rows(
        numbered_df.select("id", "position"), [(n, n // 2) for n in range(6000)]
    )
    rows_per_file_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < 1200


@pytest.mark.usefixtures("many_partitions")
def test_association_rules_match_brute_force_for_long_history(spark):
    course_ids = [7 * index % 2500 for index in range(2500)]
    rows = [(1, course, index) for index, course in enumerate(course_ids)]
    history_df = spark.createDataFrame(rows, ["user_id", "course_id", "enrollment_id"])
    rules_df = learn_association_rules(
        history_df, history_df.select("course_id", F.lit(1).alias("students"))
    )
    expected = [
        (course, related, 1 / (1 + SHRINKAGE))
        for index, course in enumerate(course_ids)
        for related in course_ids[
            max(index - MAX_CONTEXT_COURSES, 0) : index + MAX_CONTEXT_COURSES + 1
        ]
        if related != course
    ]
    assert_same_rows(rules_df, expected)


@pytest.mark.parametrize(
    "query",
    [
        course_daily_trend,
        course_tool_usage,
        weekly_engagement_drops,
        study_sessions,
        request_dump_audit,
        unusual_client_scores,
        dimension_orphan_audit,
    ],
)
def test_request_log_is_scanned_once(spark, awkward_dir, monkeypatch, query):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_scan = snapshots.scan_snapshot

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def scan_and_count(session, root, table):
        df = original_scan(session, root, table)
        return df.mapInArrow(count_rows, df.schema) if table == "requests" else df

    for module in (snapshots, inputs):
        monkeypatch.setattr(module, "scan_snapshot", scan_and_count)
    query(spark, awkward_dir).collect()
    assert rows_scanned.value == original_scan(spark, awkward_dir, "requests").count()
