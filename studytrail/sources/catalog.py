"""The schema catalog: a JSON document that lists each dump table's columns in order."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.dump_format import SPARK_TYPE_MAPPING
from studytrail.functions.json_text import (
    extract_json_fields,
    parse_json_array,
    parse_json_object,
)
from studytrail.operators.decoding import Catalog, DumpColumn
from studytrail.sources.snapshots import scan_snapshot

log = logging.getLogger(__name__)


def parse_declared_columns(documents: DataFrame) -> DataFrame:
    """Explode ``schema_json`` into one row per table and column, passing other columns through."""
    passthrough_cols = [name for name in documents.columns if name != "schema_json"]
    tables = documents.select(
        *passthrough_cols,
        F.explode(parse_json_object(F.col("schema_json"))).alias("table_name", "table"),
    )
    column_specs = parse_json_array(
        extract_json_fields(F.col("table"), ["columns"])["columns"]
    )
    entries = tables.select(
        *passthrough_cols,
        "table_name",
        F.posexplode(column_specs).alias("position", "entry"),
    )
    entries = entries.withColumn(
        "entry", extract_json_fields(F.col("entry"), ["name", "type"])
    )
    type_mapping = F.map_from_arrays(
        F.lit(list(SPARK_TYPE_MAPPING)), F.lit(list(SPARK_TYPE_MAPPING.values()))
    )
    loaded_type = F.try_element_at(type_mapping, F.col("entry.type"))
    return entries.select(
        *passthrough_cols,
        "table_name",
        (F.col("position") + 1).alias("ordinal"),
        F.col("entry.name").alias("column_name"),
        F.col("entry.type").alias("declared_type"),
        F.coalesce(loaded_type, F.lit("string")).alias("loaded_type"),
        loaded_type.isNotNull().alias("known_type"),
    )


def scan_catalog_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed catalog document as a single ``schema_json`` row."""
    return spark.read.text(path, wholetext=True).toDF("schema_json")


def scan_schema_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the columns declared in a landed catalog document."""
    return parse_declared_columns(scan_catalog_document(spark, path))


def read_catalog(spark: SparkSession, path: str) -> Catalog:
    """Load a landed catalog document for decoding. Unknown declared types are logged."""
    return _collect_catalog(scan_schema_catalog(spark, path))


def scan_current_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``schema_json`` of the highest version in the ``schema_catalog`` table."""
    versions = scan_snapshot(spark, data_dir, "schema_catalog")
    return versions.orderBy(F.desc("schema_version")).limit(1).select("schema_json")


def read_current_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the current version of the stored catalog for decoding."""
    return _collect_catalog(
        parse_declared_columns(scan_current_document(spark, data_dir))
    )


def _collect_catalog(columns: DataFrame) -> Catalog:
    catalog: dict[str, list[DumpColumn]] = {}
    unknown_type_cols = []
    for column in sorted(columns.collect(), key=lambda column: column.ordinal):
        name = column.column_name or f"unnamed_{column.ordinal}"
        catalog.setdefault(column.table_name, []).append(
            DumpColumn(name, column.loaded_type)
        )
        if not column.known_type:
            unknown_type_cols.append(
                f"{column.table_name}.{name} ({column.declared_type})"
            )
    if unknown_type_cols:
        log.warning(
            "Loading columns of unknown type as text: %s",
            ", ".join(sorted(unknown_type_cols)),
        )
    return catalog
