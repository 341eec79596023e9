"""Size-balanced sharding using a fixed set of virtual slots.

A document's text always hashes to the same one of a few thousand slots, so identical texts are
co-located. A small persisted map assigns each slot to a shard. Rebalancing sums the bytes per slot
and writes a new version of the map with a few slots reassigned; only their documents change shards.

A group of identical texts that is larger than a shard can't be co-located. The map lists such
groups, and their documents hash to slots by id.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.llm.documents import DOCUMENT_KEY_COLUMN, document_key
from studytrail.operators.ordering import with_position
from studytrail.scratch import materialize
from studytrail.sources.sinks import publish
from studytrail.sources.versioned import VersionedTable

N_SLOTS = 4096

# Shards that differ by less than this fraction of the mean shard size are not rebalanced.
BALANCE_TOLERANCE = 0.002

_MAP_SCHEMA = (
    "version bigint, n_shards int, shard_of_slot array<int>, split_groups array<bigint>"
)


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments, plus the text hashes of groups that are split across slots."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    split_groups: list[int]

    def slot(self, doc_key: Column) -> Column:
        """Return the virtual slot for a document key."""
        text_hash = doc_key["text_hash"]
        key = F.when(text_hash.isin(self.split_groups), F.xxhash64(doc_key)).otherwise(
            text_hash
        )
        return F.pmod(key, F.lit(len(self.shard_of_slot))).cast("int")


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one for the record terminator."""
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + 1


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Load a version of the slot map (the latest by default), or None if it doesn't exist."""
    table = VersionedTable(spark, path, _MAP_SCHEMA)
    commits = [
        commit for commit in table.commits() if version in (None, commit.version)
    ]
    return SlotMap(*table.scan(commits[-1:]).first()) if commits else None


def rebalance(
    docs: DataFrame, path: str, n_shards: int, n_slots: int = N_SLOTS
) -> SlotMap:
    """Write and return the next version of the slot map at ``path``, balanced for ``docs``.

    ``n_shards`` may change between versions; ``n_slots`` applies only to the first. Sizes include
    duplicate rows. If ``docs`` is empty, only the slots of removed shards are reassigned.
    """
    spark = docs.sparkSession
    previous = load_slot_map(spark, path)
    if not 1 <= n_shards <= (len(previous.shard_of_slot) if previous else n_slots):
        raise ValueError("n_shards must be at least 1 and at most the number of slots")
    previous = previous or SlotMap(
        0, n_shards, [slot % n_shards for slot in range(n_slots)], []
    )

    sizes = materialize(docs.select(document_key(), record_size().alias("size")))
    target_bytes = sizes.agg(F.zeroifnull(F.sum("size"))).first()[0] / n_shards
    groups = sizes.groupBy(f"{DOCUMENT_KEY_COLUMN}.text_hash").agg(
        F.sum("size").alias("size")
    )
    # Safe to collect: fewer than ``n_shards`` groups can exceed the target shard size.
    oversized = {
        group for group, _ in groups.filter(F.col("size") > target_bytes).collect()
    }
    draft = replace(
        previous, split_groups=sorted(oversized.union(previous.split_groups))
    )

    slot_bytes = np.zeros(len(draft.shard_of_slot), np.int64)
    for slot, size in (
        sizes.groupBy(draft.slot(F.col(DOCUMENT_KEY_COLUMN))).sum("size").collect()
    ):
        slot_bytes[slot] = size
    assignments = balance_slots(np.array(draft.shard_of_slot), slot_bytes, n_shards)
    new_map = SlotMap(
        previous.version + 1, n_shards, assignments.tolist(), draft.split_groups
    )
    map_df = spark.createDataFrame([vars(new_map)], _MAP_SCHEMA).coalesce(1)
    VersionedTable(spark, path, _MAP_SCHEMA).append(map_df, new_map.version)
    return new_map


def balance_slots(
    assignments: np.ndarray, slot_bytes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Greedily move a few slots to the least-loaded shard and return the new assignments."""
    orphaned = assignments >= n_shards
    assignments = np.where(
        orphaned, np.arange(len(assignments)) % n_shards, assignments
    )
    loads = np.bincount(assignments[~orphaned], slot_bytes[~orphaned], n_shards)
    for slot in sorted(
        np.flatnonzero(orphaned & (slot_bytes > 0)), key=lambda i: -slot_bytes[i]
    ):
        assignments[slot] = loads.argmin()
        loads[assignments[slot]] += slot_bytes[slot]

    while True:
        least_loaded = loads.argmin()
        gaps = loads[assignments] - loads[least_loaded]
        # Proportional to how much moving each slot would reduce the sum of squared loads.
        gains = (
            slot_bytes * (gaps - slot_bytes) * (gaps > BALANCE_TOLERANCE * loads.mean())
        )
        slot = gains.argmax()
        if gains[slot] <= 0:
            return assignments
        loads[assignments[slot]] -= slot_bytes[slot]
        loads[least_loaded] += slot_bytes[slot]
        assignments[slot] = least_loaded


def with_shard(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle. Null texts form one group."""
    slot = slot_map.slot(document_key())
    # Use a single JSON literal; an array of literals would add thousands of nodes to the plan.
    shards = F.from_json(F.lit(str(slot_map.shard_of_slot)), "array<int>")
    return docs.withColumns({"virtual_slot": slot, "shard": shards[slot]})


def shard_manifest(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, slot, shard and ``position``.

    Positions are zero-based within each shard, ordered by document key. A null text has the
    checksum of an empty string.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    entries = with_shard(docs, slot_map).select(
        document_key(),
        record_size().alias("size"),
        checksum.alias("text_crc32"),
        "virtual_slot",
        "shard",
    )
    numbered = with_position(materialize(entries), ["shard"], [DOCUMENT_KEY_COLUMN])
    return numbered.select(f"{DOCUMENT_KEY_COLUMN}.doc_id", *numbered.columns[1:])


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Publish one Parquet partition ``shard=<n>`` per shard, with part files in manifest order."""
    sort_keys = (F.col("shard"), document_key())
    partitioned = with_shard(docs, slot_map).repartitionByRange(*sort_keys)
    writer = partitioned.sortWithinPartitions(*sort_keys).write.partitionBy("shard")
    publish(docs.sparkSession, path, writer.parquet)
