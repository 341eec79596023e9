"""Read and write the snapshot tables used by reports.

A table is either versioned, at ``<root>/<table>`` (as written by the dimension refresh), or plain
Parquet at ``<root>/<table>.parquet``. If both exist, the versioned table takes precedence.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from studytrail.session import run_concurrently
from studytrail.sources import files
from studytrail.sources.versioned import NO_DUMP_SEQ, VersionedTable

_MIN_DUMP_SEQ = -(2**31)


class MissingTableError(FileNotFoundError):
    """Raised when a table has no completed write."""


def open_snapshot_table(spark: SparkSession, root: str, table: str) -> VersionedTable:
    """Open a versioned table. Snapshots use their dump's sequence number as the version."""
    return VersionedTable(spark, f"{root}/{table}")


def get_unversioned_table_path(root: str, table: str) -> str:
    """Return the path of an unversioned Parquet table."""
    return f"{root}/{table}.parquet"


def scan_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table using its files' schema, so referencing a missing column raises an error."""
    versioned_table = open_snapshot_table(spark, root, table)
    if versioned_table.version() is not None:
        return versioned_table.read()
    if not files.exists(spark, get_unversioned_table_path(root, table)):
        raise MissingTableError(f"there is no table {table} in {root}")
    return spark.read.parquet(get_unversioned_table_path(root, table))


def scan_snapshots(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    """Open multiple snapshot tables concurrently."""
    return run_concurrently(
        spark, lambda table: scan_snapshot(spark, root, table), tables
    )


def write_snapshot(df: DataFrame, root: str, table: str, dump_seq: int) -> None:
    """Overwrite a snapshot and record its row count. Readers see the old version until commit."""
    snapshot = open_snapshot_table(df.sparkSession, root, table)
    observation = Observation()
    pending_commit = snapshot.prepare(
        df.observe(observation, F.count("*").alias("n_rows")), dump_seq
    )
    snapshot.add_note(pending_commit, observation.get)
    snapshot.commit(pending_commit)


def get_snapshot_row_count(spark: SparkSession, root: str, table: str) -> int:
    """Return a snapshot's row count from commit metadata, without scanning the data."""
    snapshot = open_snapshot_table(spark, root, table)
    return snapshot.note(snapshot.commits()[-1])["n_rows"]


def write_snapshot_if_nonempty(
    df: DataFrame, root: str, table: str, dump_seq: int, row_count: int | None = None
) -> bool:
    """Overwrite a snapshot unless ``df`` is empty, and return whether it was written.

    Pass ``row_count``, if known, to avoid running a Spark job for the emptiness check.
    """
    is_empty = df.isEmpty() if row_count is None else row_count == 0
    if not is_empty:
        write_snapshot(df, root, table, dump_seq)
    return not is_empty


def store_table(df: DataFrame, root: str, table: str) -> DataFrame:
    """Overwrite a table not sourced from a dump and read it back. Any dump can supersede it."""
    versioned_table = open_snapshot_table(df.sparkSession, root, table)
    if versioned_table.has_reached(_MIN_DUMP_SEQ):
        raise ValueError(f"{table} in {root} is kept up to date from dumps")
    write_snapshot(df, root, table, versioned_table.next_version(NO_DUMP_SEQ))
    return versioned_table.read()
