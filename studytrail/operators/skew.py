"""Salted joins for skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
It can't when one side was just aggregated by the join key, and it never splits a skewed window.
These joins salt each key's rows and replicate the other side once per salt value present for that
key, so hot keys are spread across the cluster and rare keys add no overhead.

``spread_by`` lists columns that vary within a key. Salts are hashed from these columns instead of
generated randomly, so they are deterministic across task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrail.session import get_shuffle_partitions

_SALT_COLUMN = "_salt"


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    spread_by: Sequence[str],
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys``. Null keys form a group.

    ``refine`` may filter or add columns to the aggregated groups. Dropping a group drops its rows.
    """
    salted = _with_salt(df, spread_by)
    groups = salted.groupBy(*keys).agg(
        *agg_exprs, F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    if refine is not None:
        groups = refine(groups)
    aliases = {key: f"_group_{key}" for key in (*keys, _SALT_COLUMN)}
    replicated = groups.withColumn(
        _SALT_COLUMN, F.explode(_SALT_COLUMN)
    ).withColumnsRenamed(aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return salted.join(replicated, join_condition).drop(_SALT_COLUMN, *aliases.values())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df``, possibly skewed on ``keys``, to a lookup with few rows per key."""
    salted = _with_salt(df, spread_by)
    salts = salted.groupBy(*keys).agg(F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN))
    replicated = lookup.join(salts, list(keys)).withColumn(
        _SALT_COLUMN, F.explode(_SALT_COLUMN)
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    num_buckets = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(*spread_by), num_buckets).cast("int")
    )
