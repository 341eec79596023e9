"""Null key handling."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(reduce(operator.and_, (F.isnotnull(key) for key in keys)))
