"""Ingest landed files into queryable tables, other than the dimension snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.dump_format import EXTRA_NULL_MARKERS
from studytrail.operators.shapes import StageShape
from studytrail.sources.catalog import read_catalog, scan_catalog_document
from studytrail.sources.dumps import (
    QUARANTINE,
    LandedDump,
    list_landed_dumps,
    scan_numbered_lines,
)
from studytrail.sources.exports import scan_entities, scan_roster
from studytrail.sources.snapshots import open_snapshot_table, store_table


def store_request_dumps(
    spark: SparkSession,
    landing: str,
    catalog: str,
    out: str,
    *,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
    multi_line: bool = False,
) -> list[StageShape]:
    """Append the request dumps that landed since the last run to the ``requests`` table."""
    catalog_columns = read_catalog(spark, catalog)
    requests_table = open_snapshot_table(spark, out, "requests")

    def append_dump(dump_seq: int) -> StageShape:
        dump = LandedDump(
            spark,
            landing,
            catalog_columns,
            "requests",
            dump_seq,
            extra_nulls,
            multi_line,
        )
        with dump.decoded(dump.columns, f"{out}/{QUARANTINE}") as (valid_df, shape):
            requests_table.append(
                valid_df.withColumn("dump_seq", F.lit(dump_seq)), dump_seq
            )
        return shape

    return list(
        map(
            append_dump,
            requests_table.lacks(list_landed_dumps(spark, landing, "requests")),
        )
    )


def store_dump_lines(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Write the raw lines of every landed dump file to the ``dump_lines`` table.

    Lines are not trimmed or validated, and a zero-byte file yields one null line. Each run
    overwrites the table; the previous version stays readable until the new one is complete.
    """
    return store_table(scan_numbered_lines(spark, landing), out, "dump_lines")


def store_catalog(
    spark: SparkSession, catalog: str, schema_version: int, out: str
) -> DataFrame:
    """Append a landed catalog document to ``schema_catalog``, unless its version already exists."""
    catalog_table = open_snapshot_table(spark, out, "schema_catalog")
    if schema_version not in {commit.version for commit in catalog_table.commits()}:
        document = scan_catalog_document(spark, catalog)
        version_col = F.lit(schema_version).cast("bigint").alias("schema_version")
        catalog_table.append(
            document.select(version_col, "schema_json"), schema_version
        )
    return catalog_table.read()


def store_export(spark: SparkSession, source: str, table: str, out: str) -> DataFrame:
    """Write an export to the ``accounts``, ``courses``, ``api_responses`` or ``roster`` table."""
    df = (
        scan_roster(spark, source)
        if table == "roster"
        else scan_entities(spark, source, table)
    )
    return store_table(df, out, table)
