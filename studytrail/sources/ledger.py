"""Persistent deduplication state for jobs that accept arbitrarily late data.

The state grows with the log and can never expire, so it is stored in Parquet rather than in
executor state stores. Each batch reads only the date partitions it affects, and shuffles only the
stored rows that pass a Bloom filter built from the batch.
"""

from collections.abc import Collection, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studytrail.scratch import cached
from studytrail.sources.daily import (
    COMPACTION_INTERVAL,
    VERSION_COLUMN,
    DatePartitionedTable,
    KeyedTable,
)

_DUMP, _IS_FIRST = "dump_seq", "is_first"


class Ledger:
    """A deduplication log that records each distinct row once per source dump.

    Rows with equal ``dedup_keys``, which must be non-null, are duplicates and must have the same
    ``date_col`` value. ``implied`` lists columns that are functionally dependent on those keys.
    Include any such string columns: grouping by a string is fast, but aggregating one makes Spark
    fall back to sort-based aggregation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dedup_keys: Sequence[str],
        date_col: Column,
        compact_every: int = COMPACTION_INTERVAL,
        implied: Sequence[str] = (),
    ):
        log_schema = f"{schema}, {_DUMP} int, {_IS_FIRST} boolean"
        self.log = DatePartitionedTable(
            spark, path, log_schema, date_col, compact_every
        )
        self._schema = StructType.fromDDL(schema)
        self._identity = list(dedup_keys)
        self._grouping = [*dedup_keys, *implied]

    def record(
        self, df: DataFrame, dump_seq: int | None = None, is_cached: bool = False
    ) -> int:
        """Append the rows of ``df`` not yet recorded for their dump, and return the new version.

        The ``dump_seq`` argument applies only if ``df`` has no such column. Set ``is_cached`` if
        ``df`` is already backed by a cache, to avoid caching it again.
        """
        version = self.log.next_version()
        has_dump_col = _DUMP in df.columns
        dump_col = (F.col(_DUMP) if has_dump_col else F.lit(dump_seq)).cast("int")
        typed_cols = (F.col(field.name).cast(field.dataType) for field in self._schema)
        df = df.select(*typed_cols, dump_col.alias(_DUMP))
        # The first batch has no state to deduplicate against, so it is read once and not cached.
        with cached(df) if version and not is_cached else nullcontext():
            existing_df = self.log.candidates(df, self._identity)
            combined_df = existing_df.unionByName(df, allowMissingColumns=True)
            new_df = (
                self._unrecorded(combined_df)
                if has_dump_col
                else self._unrecorded_of(dump_col, combined_df)
            )
            self.log.append(new_df, version)
        return version

    def unreflected(
        self, target: KeyedTable, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows first recorded after the current version of ``target``.

        Commit the update to ``target`` under the ledger's version. If a run fails between the two
        writes, the next run then catches up regardless of its input. ``days`` restricts the read
        to the given partitions.
        """
        pending_df = self.log.read(days, after=target.log.version())
        return pending_df.filter(_IS_FIRST).select(*self._schema.names)

    def rows(self, days: set[str]) -> DataFrame:
        """Read the given partitions. Each row appears once per source dump."""
        return self.log.read(days).select(*self._schema.names)

    def withdraw(self, dump_seq: int) -> None:
        """Delete a dump's rows, rewriting only the affected partitions, if any."""
        is_from_dump = F.col(_DUMP).eqNullSafe(dump_seq)
        if days := self.log.days_of(self.log.read().filter(is_from_dump)):
            self.log.rewrite(days, ~is_from_dump, self.log.next_version())

    def _unrecorded(self, combined_df: DataFrame) -> DataFrame:
        """Return distinct new (row, dump) pairs in one shuffle, flagging first-seen rows."""
        dump_struct = F.struct(_DUMP)
        grouped_df = self._per_row(
            combined_df,
            F.collect_set(dump_struct).alias("dumps"),
            F.collect_set(F.when(F.isnotnull(VERSION_COLUMN), dump_struct)).alias(
                "recorded"
            ),
        )
        return grouped_df.select(
            "*", F.posexplode(F.array_except("dumps", "recorded"))
        ).select(
            *self._schema.names,
            f"col.{_DUMP}",
            (F.size("recorded") + F.col("pos") == 0).alias(_IS_FIRST),
        )

    def _unrecorded_of(self, dump_col: Column, combined_df: DataFrame) -> DataFrame:
        """Like ``_unrecorded`` for one dump, using two flags instead of sets to avoid a sort."""
        is_recorded = F.isnotnull(VERSION_COLUMN)
        grouped_df = self._per_row(
            combined_df,
            F.bool_or(is_recorded & F.col(_DUMP).eqNullSafe(dump_col)).alias(
                "recorded"
            ),
            F.bool_and(~is_recorded).alias(_IS_FIRST),
        )
        new_df = grouped_df.filter(~F.col("recorded"))
        return new_df.select(*self._schema.names, dump_col.alias(_DUMP), _IS_FIRST)

    def _per_row(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        value_cols = [name for name in self._schema.names if name not in self._grouping]
        value_aggregates = (F.any_value(name).alias(name) for name in value_cols)
        return df.groupBy(*self._grouping).agg(*value_aggregates, *aggregates)
