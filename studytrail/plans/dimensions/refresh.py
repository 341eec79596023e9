"""Load landed dimension dumps into the typed, column-pruned snapshots used by reports."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.dump_format import EXTRA_NULL_MARKERS
from studytrail.functions.times import format_timestamp
from studytrail.operators.dimensions import (
    SNAPSHOT_COLUMNS,
    project_dimension,
    require_snapshot_columns,
)
from studytrail.operators.shapes import StageShape
from studytrail.plans.activity.report import student_last_activity
from studytrail.session import run_concurrently
from studytrail.sources.catalog import read_catalog
from studytrail.sources.dumps import QUARANTINE, LandedDump, list_landed_dumps
from studytrail.sources.snapshots import (
    get_snapshot_row_count,
    open_snapshot_table,
    write_snapshot_if_nonempty,
)

log = logging.getLogger(__name__)

_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, snapshot_dump_seq int, n_rows bigint, n_null bigint, "
    "min_value string, max_value string"
)


def refresh_dimensions(
    spark: SparkSession,
    landing: str,
    catalog: str,
    out: str,
    *,
    through_dump: int | None = None,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
    multi_line: bool = False,
) -> list[StageShape]:
    """Overwrite each dimension snapshot with the valid rows of its latest landed dump.

    All dumps newer than the snapshot are applied in order, and malformed lines are written to
    ``<out>/quarantine``. A dump with no valid rows leaves the snapshot unchanged. Already loaded
    dumps are skipped, so a restart processes only the pending ones. ``through_dump`` excludes later
    dumps, ``extra_nulls`` lists additional null markers, and ``multi_line`` allows line breaks in
    quoted fields.

    Returns the shape of each table's latest dump, with 0 rows if it was empty or missing.
    """
    catalog_columns = read_catalog(spark, catalog)
    require_snapshot_columns(catalog_columns)

    def load_dump(table: str, dump_seq: int) -> int:
        dump = LandedDump(
            spark, landing, catalog_columns, table, dump_seq, extra_nulls, multi_line
        )
        with dump.decoded(SNAPSHOT_COLUMNS[table], f"{out}/{QUARANTINE}") as (
            valid_df,
            shape,
        ):
            projected_df = project_dimension(valid_df, table)
            if not write_snapshot_if_nonempty(
                projected_df, out, table, dump_seq, shape.n_rows
            ):
                log.warning("Dump %d of %s has no good rows", dump_seq, table)
        return shape.n_rows

    def refresh_table(table: str) -> StageShape:
        landed_dumps = list_landed_dumps(spark, landing, table, through_dump)
        row_counts = [
            load_dump(table, seq)
            for seq in open_snapshot_table(spark, out, table).lacks(landed_dumps)
        ]
        if landed_dumps and not row_counts:
            row_counts.append(get_snapshot_row_count(spark, out, table))
        return StageShape(
            table, row_counts[-1] if row_counts else 0, len(SNAPSHOT_COLUMNS[table])
        )

    return run_concurrently(spark, refresh_table, SNAPSHOT_COLUMNS)


def nightly_refresh_and_report(
    spark: SparkSession,
    landing: str,
    catalog: str,
    snapshots: str,
    out: str,
    term: str,
    run_date: date,
    *,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Refresh the snapshots, then export the term's student activity report from them.

    The report starts only when every snapshot is complete, and fails if one has never been
    written. If the job is interrupted, rerun it to resume.
    """
    format_options = {"extra_nulls": extra_nulls, "multi_line": multi_line}
    for shape in refresh_dimensions(
        spark, landing, catalog, snapshots, **format_options
    ):
        log.info("Newest dump of %s: %d rows, %d columns", *shape)
    return student_last_activity(
        spark, snapshots, term=term, run_date=run_date, out=out
    )


def describe_snapshots(spark: SparkSession, snapshots: str) -> DataFrame:
    """Profile each snapshot column: source dump, row and null counts, and min and max values."""

    def profile_table(table: str) -> DataFrame:
        snapshot = open_snapshot_table(spark, snapshots, table)
        dump_seq = snapshot.version()
        if dump_seq is None:
            return spark.createDataFrame([], _DESCRIPTION_SCHEMA)
        df = snapshot.read()
        stats = F.array(
            *(_column_stats(name, data_type) for name, data_type in df.dtypes)
        )
        return (
            df.agg(stats.alias("facts"))
            .select(F.inline("facts"))
            .select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.lit(dump_seq).try_cast("int").alias("snapshot_dump_seq"),
                "n_rows",
                "n_null",
                "min_value",
                "max_value",
            )
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, profile_table, SNAPSHOT_COLUMNS)
    )


def _column_stats(name: str, data_type: str) -> Column:
    def to_string(value: Column) -> Column:
        return (
            format_timestamp(value)
            if data_type == "timestamp_ntz"
            else value.cast("string")
        )

    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull(name)).alias("n_null"),
        to_string(F.min(name)).alias("min_value"),
        to_string(F.max(name)).alias("max_value"),
    )
