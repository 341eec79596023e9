"""Traversal of the account hierarchy, which may be deep or have multiple roots, orphans or cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.scratch import checkpoint


def build_ancestor_paths(accounts: DataFrame) -> DataFrame:
    """Return each ``account_id`` with its ancestor ``path``, starting at itself, and a ``status``.

    A path ends as ``rooted`` at a null parent, ``orphaned`` at a missing parent, or ``cyclic`` just
    before an already visited account. Each iteration extends every unresolved path by the full path
    of its next ancestor (pointer jumping), so a tree of depth d takes about log2(d) joins.
    """
    paths = accounts.select(
        F.col("id").alias("account_id"),
        F.array("id").alias("path"),
        F.col("parent_account_id").alias("next_id"),
        F.when(F.isnull("parent_account_id"), "rooted").alias("status"),
    )
    while not paths.filter(F.isnull("status")).isEmpty():
        paths = checkpoint(
            paths.filter(F.isnotnull("status")).unionByName(
                _extend_unresolved_paths(paths)
            )
        )
    return paths.drop("next_id")


def build_closure_table(accounts: DataFrame) -> DataFrame:
    """Return one row per ``account_id`` and ``ancestor_id``, including itself at ``distance`` 0."""
    ancestors = F.posexplode("path").alias("distance", "ancestor_id")
    return build_ancestor_paths(accounts).select("account_id", ancestors)


def _extend_unresolved_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        F.col("account_id").alias("next_id"),
        F.struct("path", "next_id", "status").alias("onward"),
    )
    extended_path = F.concat("path", "onward.path")
    deduped_path = F.array_distinct(extended_path)
    status = (
        F.when(F.isnull("onward"), "orphaned")
        .when(F.size(deduped_path) < F.size(extended_path), "cyclic")
        .otherwise(F.col("onward.status"))
    )
    return (
        paths.filter(F.isnull("status"))
        .join(next_paths, "next_id", "left")
        .select(
            "account_id",
            F.coalesce(deduped_path, "path").alias("path"),
            "onward.next_id",
            status.alias("status"),
        )
    )
