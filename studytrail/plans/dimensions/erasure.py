"""Write copies of the stored tables that exclude users marked as deleted in the source."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.operators.decoding import (
    Catalog,
    apply_schema,
    validate_table_lines,
    filter_valid_lines,
)
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import latest_per_key
from studytrail.operators.sieve import with_bloom_filter_flag
from studytrail.scratch import materialize
from studytrail.session import run_concurrently
from studytrail.sources import files
from studytrail.sources.catalog import read_catalog
from studytrail.sources.dumps import scan_table_lines
from studytrail.sources.snapshots import (
    scan_snapshot,
    open_snapshot_table,
    write_snapshot,
)
from studytrail.sources.versioned import NO_DUMP_SEQ

# Maps each table that contains personal data to its user id column.
USER_COLUMNS = {
    "user_dim": "id",
    "pseudonym_dim": "user_id",
    "enrollment_dim": "user_id",
    "requests": "user_id",
    "request_archive": "user_id",
}
DELETED_STATE = "deleted"
ERASED_USERS = "erased_users"
RECEIPT = "erasure_receipt"

_USER_KEY_COLUMN = "_user"


def find_deleted_users(
    spark: SparkSession, landing: str, catalog: Catalog
) -> DataFrame:
    """Return each ``id`` whose latest valid row in the user dumps is marked as deleted."""
    order_cols = ["dump_seq", "file_name", "place"]
    validated = validate_table_lines(
        scan_table_lines(spark, landing, "user_dim"), catalog, "user_dim"
    )
    users = apply_schema(
        filter_valid_lines(validated), catalog["user_dim"], keep=order_cols
    )
    states = drop_null_keys(users, ["id"]).select("id", "workflow_state", *order_cols)
    latest_states = latest_per_key(states, ["id"], order_cols)
    return latest_states.filter(F.col("workflow_state") == DELETED_STATE).select("id")


def exclude_users(df: DataFrame, user_col: str, users: DataFrame) -> DataFrame:
    """Drop the rows whose ``user_col``, cast to string, matches an ``id`` in ``users``.

    A Bloom filter rules out nearly all rows, which then bypass the anti join and its shuffle.
    """
    user_keys = users.select(F.col("id").alias(_USER_KEY_COLUMN))
    keyed = df.withColumn(_USER_KEY_COLUMN, F.col(user_col).cast("string"))
    flagged = with_bloom_filter_flag(keyed, user_keys, [_USER_KEY_COLUMN], "_suspect")
    false_positives = flagged.filter("_suspect").join(
        user_keys, _USER_KEY_COLUMN, "left_anti"
    )
    return (
        flagged.filter(~F.col("_suspect"))
        .unionByName(false_positives)
        .drop(_USER_KEY_COLUMN, "_suspect")
    )


def erase_deleted_users(
    spark: SparkSession, landing: str, catalog: str, tables: str, out: str
) -> DataFrame:
    """Rewrite the personal data tables without deleted users, and return an audit receipt.

    The output goes to the new folder ``out``, so no version there ever contains an erased row.
    Version numbers are preserved so that other jobs can resume from them. ``tables`` stays readable
    and still contains those rows: erasure is only complete once it is retired in favour of ``out``.

    The users to erase are persisted first. A rerun reuses them and writes only the missing tables.
    """
    erased_users_table = open_snapshot_table(spark, out, ERASED_USERS)
    if erased_users_table.version() is None:
        if set(files.list_names(spark, out)) - {ERASED_USERS}:
            raise ValueError(f"{out} must be a new folder")
        erased_users_table.replace(
            find_deleted_users(spark, landing, read_catalog(spark, catalog)), 0
        )
    users = erased_users_table.read()

    def erase_from_table(table: str) -> DataFrame:
        before = scan_snapshot(spark, tables, table)
        user_col = USER_COLUMNS[table]
        if open_snapshot_table(spark, out, table).version() is None:
            version = open_snapshot_table(spark, tables, table).version()
            version = NO_DUMP_SEQ if version is None else version
            write_snapshot(exclude_users(before, user_col, users), out, table, version)
        return materialize(
            _build_erasure_audit(table, before, scan_snapshot(spark, out, table), users)
        )

    audit_table = open_snapshot_table(spark, out, RECEIPT)
    if audit_table.version() is None:
        audit_table.replace(
            reduce(
                DataFrame.union, run_concurrently(spark, erase_from_table, USER_COLUMNS)
            ),
            0,
        )
    return audit_table.read()


def _build_erasure_audit(
    table: str, before: DataFrame, after: DataFrame, users: DataFrame
) -> DataFrame:
    """Return a table's expected erasure counts alongside the actual counts in the written output."""
    user_id = F.col(USER_COLUMNS[table]).cast("string").alias("id")
    combined = before.select(user_id, F.lit(True).alias("was")).union(
        after.select(user_id, F.lit(False))
    )
    user_counts = combined.groupBy("id").agg(
        F.count_if("was").alias("before"), F.count_if(~F.col("was")).alias("after")
    )
    flagged = user_counts.join(users.withColumn("is_erased", F.lit(True)), "id", "left")
    erased_row_count = F.when(F.col("is_erased"), F.col("before"))
    return flagged.agg(
        F.lit(table).alias("table_name"),
        F.zeroifnull(F.sum("before")).alias("rows_before"),
        F.zeroifnull(F.sum(erased_row_count)).alias("rows_erased"),
        F.count_if(erased_row_count > 0).alias("users_erased"),
        F.zeroifnull(F.sum("after")).alias("rows_after"),
        F.count_if(F.isnotnull("id") & (F.col("after") > 0)).alias("users_after"),
    )
