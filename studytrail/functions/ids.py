"""Helpers for ids, which are numeric in exports but strings in tables loaded from dumps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_sort_key(id_col: Column | str) -> Column:
    """Return a struct that sorts ids numerically (9 before 10), with the original value in ``id``.

    Non-numeric ids sort last, in lexicographic order.
    """
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    number = id_col.try_cast("bigint")
    return F.struct(
        number.isNull().alias("is_text"), number.alias("number"), id_col.alias("id")
    )
