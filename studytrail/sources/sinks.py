"""Sinks for downstream consumers: directories of CSV, JSON Lines or Parquet part files.

Output is written to a staging directory and renamed into place once complete, so a failed write
leaves the previous output intact. Replaced output is archived under ``_superseded`` in the same
parent directory.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from studytrail.functions.times import TIME_FORMAT
from studytrail.sources import files

PENDING = "_pending"
SUPERSEDED = "_superseded"

# Use RFC 4180 quoting and preserve whitespace. By default Spark trims and escapes with backslashes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
}


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Call ``write_fn`` with a staging directory, then rename that directory to ``path``."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if not parent:
        raise ValueError(f"{path} must lie inside a folder")
    attempt_name = f"{name}.{uuid.uuid4().hex}"
    write_fn(f"{parent}/{PENDING}/{attempt_name}")
    if files.exists(spark, path):
        files.move(spark, path, f"{parent}/{SUPERSEDED}/{attempt_name}")
    files.move(spark, f"{parent}/{PENDING}/{attempt_name}", path)


def publish_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Publish CSV part files, each with a header. Sorted input stays sorted in file name order."""
    writer = rows.write.options(**CSV_OPTIONS).partitionBy(*partition_by)
    publish(rows.sparkSession, path, writer.csv)


def publish_json_lines(rows: DataFrame, path: str) -> None:
    """Publish one JSON object per row, including null fields."""
    publish(rows.sparkSession, path, rows.write.option("ignoreNullFields", False).json)


def publish_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a Parquet table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    publish(spark, path, rows.write.partitionBy(*partition_by).parquet)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
