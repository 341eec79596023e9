"""Sorting, limiting and ranking over whole tables."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytrail.operators.skew import with_group_stats
from studytrail.scratch import checkpoint, materialize


def sort_by_group_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort in the order used by all exports: ascending, strings by code point, nulls last."""
    return df.orderBy(*_ascending(keys))


def first_n(df: DataFrame, n: int, order_by: str = "id") -> DataFrame:
    """Return the ``n`` rows with the lowest ``order_by`` values."""
    return sort_by_group_keys(df, [order_by]).limit(n)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based row number as ``place``.

    Spark applies the group limit within each partition before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate instead of a window so that hot keys are partially aggregated pre-shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def with_sort_rank(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add ``sort_rank``: 1 plus the number of rows that sort strictly earlier by ``keys``.

    An unpartitioned window would rank everything in one task. Instead, the distinct keys are range
    partitioned and ranked in parallel, offset by the row count of the preceding partitions.
    """
    sort_order = _ascending(keys)

    def rank_groups(groups: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so checkpoint to keep them identical across both uses.
        partitioned = checkpoint(
            groups.repartitionByRange(*sort_order).withColumn(
                "_range", F.spark_partition_id()
            )
        )
        row_counts = dict(partitioned.groupBy("_range").agg(F.sum("_ties")).collect())
        ordered_counts = (
            row_counts.get(i, 0) for i in range(max(row_counts, default=0))
        )
        first_rank = F.lit(list(accumulate(ordered_counts, initial=1)))[F.col("_range")]
        running_count = F.sum("_ties").over(
            Window.partitionBy("_range").orderBy(*sort_order)
        )
        return partitioned.withColumn(
            "sort_rank", first_rank + running_count - F.col("_ties")
        )

    ranked = with_group_stats(
        df, keys, [F.count("*").alias("_ties")], spread_by, rank_groups
    )
    return ranked.drop("_range", "_ties")


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``: the 0-based row number within each group, sorted by ``order_by``.

    Null keys form a group, nulls sort last, and ties get consecutive numbers. A window over
    ``keys`` would sort each group in one task. Instead, large groups are range partitioned and
    numbered in parallel, offset by the group's row count in the preceding partitions.
    """
    sort_order = _ascending([*keys, *order_by])
    numbered = materialize(
        df.repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        numbered.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            F.struct(*keys, "_range").alias("_piece"),
            (F.zeroifnull(F.sum("_rows").over(window)) - F.col("_first")).alias(
                "_shift"
            ),
        )
    )
    return numbered.join(offsets, F.struct(*keys, "_range") == F.col("_piece")).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("position")
    )


def _ascending(keys: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(key) for key in keys]
