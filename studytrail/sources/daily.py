"""Versioned, date-partitioned tables whose update cost scales with the partitions affected.

Each commit has one subdirectory per date, plus one for rows without a valid date. Its manifest (the
commit note) maps every partition of the table to the versions that contain its rows. This lets
readers prune partitions, and lets a fragmented partition be compacted without touching any other.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studytrail.operators.sieve import apply_bloom_filter
from studytrail.scratch import checkpoint
from studytrail.session import session_settings
from studytrail.sources import files
from studytrail.sources.versioned import ADDED, CommitLog

# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"

# Commit kind for writes that overwrite entire partitions.
REWRITTEN = "rewritten"

# A partition is compacted once it spans this many versions.
COMPACTION_INTERVAL = 16

VERSION_COLUMN = "_version"

_PARTITION_COLUMN = "stored_day"
_UNDATED_PARTITION = "undated"

# Dates are compared and shuffled as ordinals. The undated partition has ordinal 0.
_UNIX_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()
_NUM_ORDINALS = date.max.toordinal() + 1

# Late-arriving rows create many small partitions. Listing them isn't worth a Spark job, but writing
# them benefits from parallelism. Tasks with few partitions use concurrent writers to avoid a sort.
_MANY_PARTITIONS_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "500",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


class DatePartitionedTable(CommitLog):
    """A table partitioned by ``date_col``, with each row's commit version in ``VERSION_COLUMN``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_col: Column,
        compact_every: int,
    ):
        super().__init__(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, {VERSION_COLUMN} bigint")
        # Clamping references ``date_col`` only once. Spark reparses it for each use in a condition.
        ordinal = F.unix_date(date_col).cast("bigint") + _UNIX_EPOCH_ORDINAL
        self._ordinal = (
            F.least(F.greatest(ordinal, F.lit(0)), F.lit(_NUM_ORDINALS)) % _NUM_ORDINALS
        )
        self._compact_every = compact_every

    def pieces(self) -> dict[str, list[int]]:
        """Return the manifest, which maps each partition to the versions containing its rows."""
        commits = self.commits()
        return self.note(commits[-1]) if commits else {}

    def days_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``. The calendar bounds the result size."""
        ordinals = df.select(self._ordinal.alias(_PARTITION_COLUMN)).distinct()
        return {
            day
            for (day,) in ordinals.select(
                _ordinal_to_partition_value(F.col(_PARTITION_COLUMN))
            ).collect()
        }

    def days_from(self, start_date: str) -> set[str]:
        """Return the existing partitions on or after ``start_date``, including the undated one."""
        return {day for day in self.pieces() if day >= start_date}

    def read(
        self, days: Collection[str] | None = None, after: int | None = None
    ) -> DataFrame:
        """Read ``days`` (all by default), optionally only rows newer than version ``after``."""
        commit_dirs = {commit.version: commit.name for commit in self.commits()}
        paths = [
            f"{self.path}/{commit_dirs[version]}/{_PARTITION_COLUMN}={day}"
            for day, versions in self.pieces().items()
            if days is None or day in days
            for version in versions
            if after is None or version > after
        ]
        if not paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        with session_settings(self.spark, _MANY_PARTITIONS_CONF):
            df = self.spark.read.schema(self._schema).parquet(*paths)
        return df if after is None else df.filter(F.col(VERSION_COLUMN) > after)

    def candidates(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows matching ``lookup_df`` on date and ``keys``, plus a few false positives.

        The Bloom filter is built only from lookup rows whose partition already exists, which keeps
        the false positive rate low.
        """
        existing_days = self.pieces().keys()
        days = sorted(existing_days and existing_days & self.days_of(lookup_df))
        return apply_bloom_filter(
            self.read(days), lookup_df.filter(self._falls_on(days)), keys
        )

    def append(
        self,
        df: DataFrame,
        version: int,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        kind: str = ADDED,
    ) -> None:
        """Append ``df``, applying ``compact`` to rewrite any partitions due for compaction."""
        df = df.withColumn(VERSION_COLUMN, F.lit(version)).to(self._schema)
        days_to_compact = [
            day
            for day, versions in self.pieces().items()
            if len(versions) >= self._compact_every
        ]
        if days_to_compact:
            needs_compaction = self._falls_on(days_to_compact)
            compacted_df = compact(
                self.read(days_to_compact).unionByName(df.filter(needs_compaction))
            )
            df = df.filter(~needs_compaction).unionByName(compacted_df)
        self._write(df, version, kind, replacing=days_to_compact)

    def rewrite(self, days: Collection[str], predicate: Column, version: int) -> None:
        """Overwrite the given partitions, keeping only the rows that satisfy ``predicate``."""
        self._write(
            self.read(days).filter(predicate), version, REWRITTEN, replacing=days
        )

    def days_changed_by(self, version: int) -> set[str]:
        """Return the partitions that a commit appended to, rewrote or emptied."""
        manifests = [self.note(commit) for commit in self.commits(through=version)[-2:]]
        previous, current = [{}, *manifests][-2:]
        return {
            day for day in previous | current if previous.get(day) != current.get(day)
        }

    def needed_folders(self) -> set[str]:
        """Return the commit directories with live data, plus the last two for their manifests."""
        live_versions = {
            version for versions in self.pieces().values() for version in versions
        }
        commits = self.commits()
        return {
            commit.name
            for commit in commits
            if commit.version in live_versions or commit in commits[-2:]
        }

    def _falls_on(self, days: Collection[str]) -> Column:
        ordinals = [
            0 if day == _UNDATED_PARTITION else date.fromisoformat(day).toordinal()
            for day in days
        ]
        return self._ordinal.isin(ordinals)

    def _write(
        self, df: DataFrame, version: int, kind: str, replacing: Collection[str]
    ) -> None:
        if self.has_reached(version):
            raise ValueError(f"{self.path} already has version {self.version()}")
        manifest = {
            day: versions
            for day, versions in self.pieces().items()
            if day not in replacing
        }
        pending = self.begin(version, kind)
        commit_dir = f"{self.path}/{pending.name}"
        # Rebalancing writes few files per date and still splits a skewed date across many tasks.
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._ordinal).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df = partitioned_df.withColumn(
            _PARTITION_COLUMN, _ordinal_to_partition_value(F.col(_PARTITION_COLUMN))
        )
        with session_settings(df.sparkSession, _MANY_PARTITIONS_CONF):
            partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(commit_dir)
        for name in files.list_names(self.spark, commit_dir):
            if name.startswith(f"{_PARTITION_COLUMN}="):
                manifest.setdefault(name.partition("=")[2], []).append(version)
        self.add_note(pending, manifest)
        self.commit(pending)


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    Reads return the latest row per key. ``date_col`` must yield the same date for all rows of a
    key; if it is omitted, the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        date_col: Column | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema)
        self._values = [name for name in self._schema.names if name not in keys]
        date_col = F.lit(None).cast("date") if date_col is None else date_col
        self.log = DatePartitionedTable(
            spark, path, f"{schema}, {DELETED_COLUMN} boolean", date_col, compact_every
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current row for each key, optionally only from the given partitions.

        Partitions stored in a single version are already unique by key, so they skip the shuffle.
        """
        manifest = self.log.pieces()
        selected_days = manifest.keys() if days is None else manifest.keys() & days
        single_version_days = {day for day in selected_days if len(manifest[day]) == 1}
        merged_df = self._newest(self.log.read(selected_days - single_version_days))
        return self._present(self.log.read(single_version_days).unionByName(merged_df))

    def read_in_ranges(self) -> DataFrame:
        """Read the current rows, range-partitioned so sorting by key needs no extra shuffle."""
        partitioned_df = self.log.read().repartitionByRange(
            *map(F.asc_nulls_last, self.keys)
        )
        return self._present(self._newest(partitioned_df))

    def lookup(
        self, lookup_df: DataFrame, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current rows matching ``lookup_df``, which has some or all key columns.

        Pass ``days`` if the partitions can't be derived from the columns of ``lookup_df``.
        """
        if days is None:
            candidates_df = self.log.candidates(lookup_df, lookup_df.columns)
        else:
            candidates_df = apply_bloom_filter(
                self.log.read(days), lookup_df, lookup_df.columns
            )
        return self._present(
            self._newest(candidates_df.join(lookup_df, lookup_df.columns, "left_semi"))
        )

    def upsert(self, changes: DataFrame, version: int, kind: str = ADDED) -> None:
        """Upsert ``changes``, which must have at most one row per key."""
        changes = changes.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema),
            (
                F.col(DELETED_COLUMN)
                if DELETED_COLUMN in changes.columns
                else F.lit(False)
            ).alias(DELETED_COLUMN),
        )
        self.log.append(changes, version, self._newest, kind)

    def plus(self, increments: DataFrame) -> DataFrame:
        """Return the stored counts plus the summed increments for each key in ``increments``."""
        increments = checkpoint(increments)
        is_increment = F.isnull(VERSION_COLUMN)

        def compute_total(name: str) -> Column:
            stored_count = F.max_by(
                F.when(~F.col(DELETED_COLUMN), F.col(name)), VERSION_COLUMN
            )
            return (
                F.zeroifnull(stored_count) + F.sum(F.when(is_increment, F.col(name)))
            ).alias(name)

        count_cols = [name for name in increments.columns if name not in self.keys]
        return (
            self.log.candidates(increments, self.keys)
            .unionByName(increments, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(*map(compute_total, count_cols))
            .filter(F.isnotnull(count_cols[0]))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, VERSION_COLUMN).alias(name)
            for name in (*self._values, DELETED_COLUMN, VERSION_COLUMN)
        ]
        return df.groupBy(*self.keys).agg(*latest_values).filter(~F.col(DELETED_COLUMN))

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(DELETED_COLUMN)).select(*self._schema.names)


def _ordinal_to_partition_value(ordinal: Column) -> Column:
    day = F.date_from_unix_date((ordinal - _UNIX_EPOCH_ORDINAL).cast("int"))
    return F.when(ordinal > 0, day.cast("string")).otherwise(_UNDATED_PARTITION)
