"""Import legacy Feather snapshots and archives into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from studytrail.plans.request_log.summary import (
    SUMMARY_SCHEMA,
    open_summary_table,
    update_request_summary,
)
from studytrail.sources.feather import import_feather
from studytrail.sources.snapshots import store_table
from studytrail.sources.versioned import NO_DUMP_SEQ, FULL


def import_feather_archive(
    spark: SparkSession, source: str, schema: str, out: str, table: str
) -> DataFrame:
    """Import a folder of Feather files as one typed table that reports can read from ``out``.

    ``schema`` is a DDL string. Reimporting overwrites the table. A file that doesn't match the
    schema fails the job before anything is overwritten.
    """
    return store_table(import_feather(spark, source, schema), out, table)


def import_request_archive(
    spark: SparkSession,
    source: str,
    landing: str,
    catalog: str,
    archive: str,
    term_rows: DataFrame,
    out: str,
    *,
    archived_through: int = NO_DUMP_SEQ,
    through_dump: int | None = None,
) -> DataFrame:
    """Seed the request archive from a Feather summary, then apply the landed dumps incrementally.

    An existing archive is never overwritten, so the same command can be run after every dump;
    ``update_request_summary`` handles the incremental load. If the landing folder still contains
    dumps already included in the summary, set ``archived_through`` to the last of them.
    """
    summary = open_summary_table(spark, archive)
    if summary.log.version() is None:
        summary.upsert(
            import_feather(spark, source, SUMMARY_SCHEMA), archived_through, FULL
        )
    elif summary.log.commits()[0][:2] != (archived_through, FULL):
        raise ValueError(f"{archive} was started from other dumps")
    update_request_summary(
        spark, landing, catalog, archive, term_rows, out, through_dump=through_dump
    )
    return summary.read()
