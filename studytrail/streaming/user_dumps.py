"""Maintain a table of all users seen in any dump, from raw lines that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.operators.decoding import (
    apply_schema,
    bad_lines,
    validate_table_lines,
    filter_valid_lines,
)
from studytrail.operators.dimensions import SNAPSHOT_COLUMNS
from studytrail.operators.nulls import drop_null_keys
from studytrail.scratch import cached
from studytrail.sources.catalog import read_catalog
from studytrail.sources.daily import KeyedTable
from studytrail.streaming.runner import process_available_batches, stream_table

# Store the latest record's source position so later batches can determine which record is newer.
SCHEMA = (
    "id string, local_id string, global_id string, name string, sortable_name string, "
    "first_dump_seq int, last_dump_seq int, file_name string, line_no bigint"
)
QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, dump_seq int, reason string, column_name string, "
    "raw_line string"
)
_TABLE = "user_dim"
_LINE = ["file_name", "line_no"]


def get_latest_users(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each user ID, along with the first dump it appeared in."""
    value_columns = [
        name for name in records_df.columns if name not in ("id", "first_dump_seq")
    ]
    latest_record = F.max_by(
        F.struct(*value_columns), F.struct("last_dump_seq", *_LINE)
    )
    return (
        records_df.groupBy("id")
        .agg(
            F.min("first_dump_seq").alias("first_dump_seq"),
            latest_record.alias("newest"),
        )
        .select("id", "first_dump_seq", "newest.*")
    )


def stream_user_dump_upserts(
    spark: SparkSession,
    landing: str,
    state: str,
    catalog: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each user's latest record. Write deduplicated invalid lines to ``<state>/quarantine``."""
    lines_df = stream_table(spark, landing, "dump_lines", files_per_batch)
    columns_by_table = read_catalog(spark, catalog)
    users_table = KeyedTable(spark, f"{state}/users", SCHEMA, ["id"])
    quarantine_table = KeyedTable(
        spark, f"{state}/quarantine", QUARANTINE_SCHEMA, _LINE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if quarantine_table.log.version() != batch_id:
                quarantine_table.upsert(
                    bad_lines(batch_df).dropDuplicates(_LINE), batch_id
                )
            if users_table.log.version() != batch_id:
                parsed_df = apply_schema(
                    filter_valid_lines(batch_df),
                    columns_by_table[_TABLE],
                    keep=["dump_seq", *_LINE],
                )
                incoming_df = drop_null_keys(parsed_df, ["id"]).select(
                    *SNAPSHOT_COLUMNS[_TABLE],
                    F.col("dump_seq").alias("first_dump_seq"),
                    F.col("dump_seq").alias("last_dump_seq"),
                    *_LINE,
                )
                existing_df = users_table.lookup(incoming_df.select("id").distinct())
                users_table.upsert(
                    get_latest_users(existing_df.unionByName(incoming_df)), batch_id
                )

    process_available_batches(
        validate_table_lines(lines_df, columns_by_table, _TABLE), state, process_batch
    )
    return users_table.read().drop(*_LINE)
