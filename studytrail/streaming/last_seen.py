"""Maintain a table of each user's last activity time and most recent course."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.operators.nulls import drop_null_keys
from studytrail.session import session_settings
from studytrail.sources.daily import KeyedTable
from studytrail.streaming.runner import process_available_batches, stream_table

SCHEMA = (
    "user_id bigint, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, "
    "last_course_at timestamp_ntz, last_course_id bigint"
)

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_last_seen(
    spark: SparkSession,
    landing: str,
    state: str,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track each user's first request, latest request and latest course request.

    Min and max are unaffected by ordering or duplicates, so the state store needs one row per user.
    ``state_partitions`` defaults to the shuffle partition count and is fixed by the first run.
    """
    requests_df = stream_table(spark, landing, "requests", files_per_batch)
    last_seen_table = KeyedTable(spark, f"{state}/last_seen", SCHEMA, ["user_id"])
    latest_course_request = F.max(
        F.when(F.isnotnull("course_id"), F.struct("ts", "course_id"))
    )
    user_activity_df = (
        drop_null_keys(requests_df, ["user_id", "ts"])
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first_seen_at"),
            F.max("ts").alias("last_seen_at"),
            latest_course_request["ts"].alias("last_course_at"),
            latest_course_request["course_id"].alias("last_course_id"),
        )
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if last_seen_table.log.version() == batch_id:
            # This replayed batch is already committed, but must run for Spark to save its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            last_seen_table.upsert(updates_df, batch_id)

    spark_conf = dict(_ROCKSDB_STATE_STORE_CONF)
    if state_partitions is not None:
        spark_conf["spark.sql.shuffle.partitions"] = str(state_partitions)
    with session_settings(spark, spark_conf):
        process_available_batches(
            user_activity_df, state, process_batch, output_mode="update"
        )
    return last_seen_table.read()
