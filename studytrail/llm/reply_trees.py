"""Selects the highest-scoring root-to-leaf paths in reply trees.

Each message has a ``conv_id``, a ``message_id`` that is unique within the conversation, the
``parent_id`` it replies to, a ``role``, a ``text`` and a ``score``.

Paths are built by binary lifting. Each message starts as a path of length 1. A self-join extends
each path with the path ending at its parent, doubling its length, so a tree of depth ``d`` takes
``log2(d)`` joins. The joins carry only IDs and totals. Leaf paths are then ranked, and only the
selected ones are expanded into messages by following the same jumps from longest to shortest.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytrail.operators.ordering import top_per_group
from studytrail.scratch import materialize


def link_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into chains of replies.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and then text, treating null as empty.
    """
    tiebreakers = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), *tiebreakers
    )
    row_number = F.row_number().over(turn_window)
    return turns.select(
        "conv_id",
        row_number.alias("message_id"),
        F.nullif(row_number - 1, F.lit(0)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def select_best_paths(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the messages on each conversation's top ``n_branches`` paths.

    The output includes ``branch``, ``branch_score`` and a zero-based ``depth``. A path's score is
    the mean of its message scores, treating null and NaN as 0. Branch 1 is the best; ties go to the
    longer path, then to the lower leaf ID.

    A message with a null or missing parent is a root. Messages in or descended from a cycle have no
    root and are excluded. Rows with the same IDs are deduplicated, keeping the highest score. A null
    ``conv_id`` is a valid conversation, and a message with a null ID is a leaf. Other columns are
    ignored.
    """
    nodes = materialize(_build_nodes(messages))
    edges = nodes.select("node", "above", "score")
    levels = _build_binary_lifting_tables(_init_paths(edges))

    rooted_paths = levels[-1].filter(F.isnull("above"))
    parents = edges.select(F.col("above").alias("node")).distinct()
    leaves = rooted_paths.join(parents, "node", "left_anti").withColumns(
        {
            "conv_id": F.col("node.conv_id"),
            "branch_score": F.col("score") / F.col("length"),
        }
    )
    order_by = [
        F.desc("branch_score"),
        F.desc("length"),
        F.asc_nulls_last("node.message_id"),
    ]
    path_nodes = top_per_group(leaves, ["conv_id"], order_by, n_branches).select(
        F.col("place").alias("branch"),
        "branch_score",
        "node",
        (F.col("length") - 1).alias("depth"),
    )
    for level in reversed(range(len(levels) - 1)):
        path_nodes = _with_ancestors(path_nodes, levels[level], 1 << level)
    return path_nodes.join(nodes, "node").select(
        "node.conv_id",
        "branch",
        "branch_score",
        "depth",
        "node.message_id",
        "role",
        "text",
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    key_cols = ["conv_id", "message_id"]
    parent = (
        F.col("parent_id")
        .cast(messages.schema["message_id"].dataType)
        .alias("message_id")
    )
    normalized = messages.select(
        *key_cols,
        F.when(F.isnotnull("parent_id"), F.struct("conv_id", parent)).alias("above"),
        F.zeroifnull(F.nanvl(F.col("score").cast("double"), F.lit(0.0))).alias("score"),
        "role",
        "text",
    )
    order_by = [F.desc("score"), *map(F.asc_nulls_last, ("above", "role", "text"))]
    return (
        top_per_group(normalized, key_cols, order_by, 1)
        .withColumn("node", F.struct(*key_cols))
        .drop(*key_cols, "place")
    )


def _init_paths(edges: DataFrame) -> DataFrame:
    """Build the paths of length 1. Roots join to themselves to avoid skew on a null join key."""
    node_keys = edges.select(F.col("node").alias("found"))
    return edges.join(
        node_keys, F.coalesce("above", "node") == F.col("found"), "left"
    ).select(
        "node",
        F.when(F.isnotnull("found"), F.col("above")).alias("above"),
        F.lit(1).cast("bigint").alias("length"),
        "score",
    )


def _build_binary_lifting_tables(paths: DataFrame) -> list[DataFrame]:
    """Return, for each level ``r``, the path of up to ``2 ** r`` messages ending at each ``node``.

    ``above`` is the parent of the path's first message, or null once the path reaches a root. Both
    sides of the join are materialized so that Spark can split partitions skewed by a message with
    many replies.
    """
    levels, n_incomplete = [], None
    while True:
        paths = materialize(paths)
        levels.append(paths)
        incomplete_paths = paths.filter(F.isnotnull("above"))
        prev_n_incomplete = n_incomplete
        n_incomplete = incomplete_paths.count()
        # If the last join completed no paths, only cycles remain.
        if n_incomplete in (0, prev_n_incomplete):
            return levels
        lower = incomplete_paths.alias("lower")
        upper = paths.alias("upper")
        extended = lower.join(
            upper, F.col("lower.above") == F.col("upper.node")
        ).select(
            "lower.node",
            "upper.above",
            F.col("lower.length") + F.col("upper.length"),
            F.col("lower.score") + F.col("upper.score"),
        )
        paths = paths.filter(F.isnull("above")).union(extended)


def _with_ancestors(
    path_nodes: DataFrame, paths: DataFrame, distance: int
) -> DataFrame:
    """Add a row for each node's ancestor at ``distance``, using that distance's lifting table."""
    jumps = paths.select("node", "above").dropna()
    current = F.struct("node", "depth")
    ancestor = F.struct(
        F.col("above").alias("node"), (F.col("depth") - distance).alias("depth")
    )
    expanded = path_nodes.join(jumps, "node", "left").select(
        "branch", "branch_score", F.inline(F.array(current, ancestor))
    )
    return expanded.filter(F.isnotnull("node"))
