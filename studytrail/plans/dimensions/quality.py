"""Data quality checks for the raw dumps and their schema catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.dump_format import parse_field
from studytrail.operators.decoding import (
    Catalog,
    bad_lines,
    validate_lines,
    field_text,
    filter_valid_lines,
)
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import with_sort_rank
from studytrail.scratch import new_scratch_path
from studytrail.sources.catalog import read_current_catalog, parse_declared_columns
from studytrail.sources.sinks import publish_table
from studytrail.sources.snapshots import scan_snapshot


def dump_quarantine(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Quarantine every invalid dump line, with its source location and rejection reason."""
    lines = scan_snapshot(spark, data_dir, "dump_lines")
    invalid_lines = bad_lines(
        validate_lines(lines, read_current_catalog(spark, data_dir))
    ).select(
        "file_name",
        "line_no",
        "table_name",
        "dump_seq",
        "reason",
        "column_name",
        "raw_line",
    )
    # An unknown table's name can be arbitrary text, so it isn't used in a partition path.
    known_table = F.when(F.col("reason") != "unknown_table", F.col("table_name"))
    partition_cols = ["table", "dump_seq"]
    rebalanced = invalid_lines.withColumn("table", known_table).hint(
        "rebalance", *partition_cols
    )
    path = f"{out or new_scratch_path(spark, 'quality')}/bad_lines"
    return publish_table(rebalanced, path, partition_by=partition_cols).drop("table")


def dump_file_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, invalid, blank and short lines in each dump file.

    Short lines load without error, but a high count means that the catalog is out of date.
    """
    lines = scan_snapshot(spark, data_dir, "dump_lines")
    file_key = ["table_name", "dump_seq", "file_name"]
    is_valid = F.isnull("reason")
    validation_counts = (
        validate_lines(lines, read_current_catalog(spark, data_dir))
        .groupBy(*file_key)
        .agg(
            F.count_if(is_valid).alias("n_good"),
            F.count_if(is_valid & F.col("is_short")).alias("n_short"),
            F.count("reason").alias("n_bad"),
        )
    )
    return (
        lines.groupBy(*file_key)
        .agg(F.count("*").alias("n_lines"))
        .join(validation_counts, file_key, "left")
        .fillna(0)
        .withColumn("n_blank", F.col("n_lines") - F.col("n_good") - F.col("n_bad"))
    )


def profile_columns(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute row, null and distinct counts and max string length per dump and column in one scan."""

    def lookup_by_table(arrays: dict[str, Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("table_name") == table, array)
                for table, array in arrays.items()
            ),
            F.array().cast("array<string>"),
        )

    column_names = lookup_by_table(
        {table: F.lit([c.name for c in catalog[table]]) for table in catalog}
    )
    column_types = lookup_by_table(
        {table: F.lit([c.loaded_type for c in catalog[table]]) for table in catalog}
    )

    text = field_text(F.col("position"))
    loaded_type = F.col("loaded_type")
    # Normalize typed values before comparing, so that '030' and '30' count as the same number.
    value = text
    for data_type in ("boolean", "bigint", "timestamp_ntz"):
        normalized = parse_field(text, data_type).cast("string")
        value = F.when(loaded_type == data_type, normalized).otherwise(value)

    column_key = ["table_name", "dump_seq", "position"]
    frequencies = (
        filter_valid_lines(validate_lines(lines, catalog))
        .select("*", F.posexplode(column_types).alias("position", "loaded_type"))
        .groupBy(
            *column_key,
            (loaded_type == "string").alias("is_text"),
            value.alias("value"),
        )
        .count()
    )
    profile = frequencies.groupBy(*column_key).agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.max(F.when(F.col("is_text"), F.length("value"))).alias("max_length"),
    )
    return profile.select(
        "table_name",
        "dump_seq",
        (F.col("position") + 1).alias("ordinal"),
        F.get(column_names, F.col("position")).alias("column_name"),
        "n_rows",
        "n_null",
        "n_distinct",
        "max_length",
    )


def dump_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each dump to detect all-null columns and duplicate keys early."""
    lines = scan_snapshot(spark, data_dir, "dump_lines")
    return profile_columns(lines, read_current_catalog(spark, data_dir))


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that each catalog version added, removed, retyped or moved.

    Dump fields map to catalog columns by position, so even a move silently changes what is loaded.
    """
    catalog_versions = scan_snapshot(spark, data_dir, "schema_catalog")
    catalog_versions = with_sort_rank(
        catalog_versions, ["schema_version"], spread_by=["schema_version"]
    )
    column_key = ["sort_rank", "table_name", "column_name"]
    columns = (
        drop_null_keys(parse_declared_columns(catalog_versions), ["column_name"])
        .groupBy(*column_key)
        .agg(F.min("ordinal"), F.min_by("declared_type", "ordinal"))
    )
    new_columns = columns.toDF(*column_key, "new_ordinal", "new_type")
    old_columns = columns.toDF(*column_key, "old_ordinal", "old_type").withColumn(
        "sort_rank", F.col("sort_rank") + 1
    )
    later_versions = catalog_versions.select("sort_rank", "schema_version").filter(
        F.col("sort_rank") > 1
    )
    change_type = (
        F.when(F.isnull("old_ordinal"), "added")
        .when(F.isnull("new_ordinal"), "removed")
        .when(~F.col("old_type").eqNullSafe(F.col("new_type")), "retyped")
        .when(F.col("old_ordinal") != F.col("new_ordinal"), "moved")
    )
    return (
        old_columns.join(new_columns, column_key, "full")
        .join(later_versions, "sort_rank")
        .select(
            "schema_version",
            "table_name",
            "column_name",
            change_type.alias("change"),
            "old_ordinal",
            "new_ordinal",
            "old_type",
            "new_type",
        )
        .filter(F.isnotnull("change"))
    )
