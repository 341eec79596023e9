"""Self-join for outputs that need every pair of members within a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.functions.ids import id_sort_key
from studytrail.operators.skew import with_group_stats

BLOCK_SIZE = 256


def blocked_self_join(
    members: DataFrame,
    group_keys: Sequence[str],
    member_key: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each group's row pairs as structs ``a`` and ``b``; ``a`` has the lower ``member_key``.

    Large groups are hashed into blocks of about ``block_size`` members, and each pair of blocks gets
    its own join key, so no single task holds a whole group or generates all of its pairs.
    """
    row_struct = F.struct(*(name for name in members.columns if name not in group_keys))
    members_with_size = with_group_stats(
        members,
        group_keys,
        [F.count("*").alias("_size")],
        spread_by=[member_key],
        refine=lambda groups: groups.filter(F.col("_size") > 1),
    )
    num_blocks = F.ceil(F.col("_size") / block_size)
    block_id = F.pmod(F.xxhash64(F.lit("block"), member_key), num_blocks)
    left = members_with_size.select(
        *group_keys,
        row_struct.alias("_first"),
        block_id.alias("_tile_row"),
        F.explode(F.sequence(block_id, num_blocks - 1)).alias("_tile_column"),
    )
    right = members_with_size.select(
        *group_keys,
        row_struct.alias("_second"),
        F.explode(F.sequence(F.lit(0), block_id)).alias("_tile_row"),
        block_id.alias("_tile_column"),
    )
    is_ordered = id_sort_key(f"_first.{member_key}") < id_sort_key(
        f"_second.{member_key}"
    )
    return (
        left.join(right, [*group_keys, "_tile_row", "_tile_column"])
        .filter(is_ordered | (F.col("_tile_row") != F.col("_tile_column")))
        .select(
            *group_keys,
            F.when(is_ordered, F.col("_first")).otherwise(F.col("_second")).alias("a"),
            F.when(is_ordered, F.col("_second")).otherwise(F.col("_first")).alias("b"),
        )
    )
