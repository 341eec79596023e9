"""Helpers for reading file streams with explicit schemas and processing all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from studytrail.functions.dump_format import strip_carriage_return
from studytrail.sources.dumps import LINES_SCHEMA, get_table_dir
from studytrail.sources.exports import ENTITY_SCHEMAS
from studytrail.sources.text_files import file_name

STREAM_SCHEMAS = {
    "requests": (
        "id string, ts timestamp_ntz, timestamp_day string, user_id bigint, course_id bigint, "
        "session_id string, url string, controller string, http_method string, "
        "http_status bigint, user_agent string, remote_ip string, dump_seq int"
    ),
    "dump_lines": LINES_SCHEMA,
    "api_responses": ENTITY_SCHEMAS["api_responses"],
}


def stream_table(
    spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``landing`` using the table's schema in ``STREAM_SCHEMAS``."""
    return _build_stream_reader(spark, STREAM_SCHEMAS[table], files_per_batch).parquet(
        landing
    )


def stream_dump_lines(
    spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from a table's tab-separated dump files."""
    reader = _build_stream_reader(spark, "value string, dump_seq int", files_per_batch)
    return reader.text(get_table_dir(landing, table), lineSep="\n").select(
        file_name(),
        F.lit(table).alias("table_name"),
        "dump_seq",
        strip_carriage_return(F.col("value")).alias("raw_line"),
    )


def process_available_batches(
    stream_df: DataFrame,
    state: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each available micro-batch, then stop. Batches may be replayed."""
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader
