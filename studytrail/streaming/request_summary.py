"""Incrementally update the daily request summary.

A batch may contain any part of a dump and may be replayed, so exact deduplication is required. The
archive is stored in the state directory unless an existing exact archive is specified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.operators.decoding import (
    ERROR_COLUMN,
    bad_lines,
    validate_table_lines,
    apply_schema_with_errors,
)
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.request_log import SUMMARY_KEYS, summary_columns
from studytrail.plans.request_log.summary import (
    REQUESTS,
    ExactArchive,
    merge_requests_exact,
    scan_archive_or_empty,
)
from studytrail.scratch import cached
from studytrail.sources.catalog import read_catalog
from studytrail.sources.versioned import VersionedTable
from studytrail.streaming.runner import (
    process_available_batches,
    stream_dump_lines,
    stream_table,
)


def stream_request_counts(
    spark: SparkSession,
    landing: str,
    state: str,
    *,
    archive: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count distinct requests per user, course and day from incoming Parquet files."""
    archive = archive or f"{state}/archive"
    requests_df = stream_table(spark, landing, REQUESTS, files_per_batch)
    process_available_batches(
        requests_df, state, lambda batch_df, _: merge_requests_exact(batch_df, archive)
    )
    return scan_archive_or_empty(spark, archive)


def stream_request_dumps(
    spark: SparkSession,
    landing: str,
    state: str,
    catalog: str,
    *,
    archive: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count distinct requests from incoming dump files and quarantine invalid lines."""
    exact_archive = ExactArchive(spark, archive or f"{state}/archive")
    columns_by_table = read_catalog(spark, catalog)
    quarantine_table = VersionedTable(spark, f"{state}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if quarantine_table.version() != batch_id:
                quarantine_table.append(
                    bad_lines(batch_df.select("dump_seq", f"{ERROR_COLUMN}.*")),
                    batch_id,
                )
            valid_df = drop_null_keys(
                batch_df.filter(F.isnull(ERROR_COLUMN)), SUMMARY_KEYS
            )
            exact_archive.count(valid_df, is_cached=True)

    lines_df = stream_dump_lines(spark, landing, REQUESTS, files_per_batch)
    parsed_df = apply_schema_with_errors(
        validate_table_lines(lines_df, columns_by_table, REQUESTS),
        columns_by_table[REQUESTS],
        ["dump_seq"],
    )
    required_columns = summary_columns(
        [column.name for column in columns_by_table[REQUESTS]]
    )
    process_available_batches(
        parsed_df.select(*required_columns, "dump_seq", ERROR_COLUMN),
        state,
        process_batch,
    )
    return exact_archive.summary.read()
