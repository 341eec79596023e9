"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

The top levels of a tree (Yianilos, 1993) are fitted on a bounded sample and partition the distinct
fingerprints into shards. Each fingerprint has one primary shard and is replicated, flagged as
``visitor``, to shards whose boundary is nearby. Each task builds the rest of the tree over its
shard's primary points and queries it with both primary points and replicas. The sample affects
only shard balance; the pairs are exact.

The triangle inequality prunes little at 3 of 64 bits, since almost all distances are near 32. But
two fingerprints within 3 bits are within 1 bit in one of their halves, so each half has its own
tree, searched at half the distance. Work then scales as n^1.35 rather than n^1.63.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    bounded_sample,
    document_key,
    with_document_key,
    deduplicate_by_key,
    with_text_results,
)
from studytrail.llm.vantage_tree import VantageTree, candidates
from studytrail.operators.components import connected_components
from studytrail.operators.skew import salted_join, with_group_stats
from studytrail.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 250_000

# Sample size for fitting the top levels of each tree: fingerprints per shard, and the overall cap.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 4_000_000

_SEED = 42
_HALF_MASKS = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
_HASH_BATCH_SIZE = 65_535
_EDGE_BATCH_SIZE = 1_000_000
_EDGE_SCHEMA = "one bigint, other bigint"

Edges = tuple[np.ndarray, np.ndarray]


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the text's shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
        encoded = texts.fill_null("").cast(pa.large_binary())
        bits = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in encoded
        )
        return pa.StructArray.from_arrays(
            [np.frombuffer(bits, np.int64)], ["fingerprint"]
        )

    return with_text_results(docs, compute_fingerprints, "fingerprint bigint")


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the unique pairs of distinct fingerprints within Hamming distance ``max_distance``."""
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    pairs = _search_shards(distinct, max_distance, shard_size, _concat_edges)
    return pairs.withColumn(
        "distance", F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, so all
    blank texts share a component. A component's id is its minimum ``doc_id``, which is null only if
    all its ids are null. Duplicate rows are preserved and count towards the size.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    members = _cluster_fingerprints(fingerprints, max_distance, shard_size)
    aggregates = [F.min("first").alias("leader"), F.sum("n").alias("component_size")]
    component_stats = with_group_stats(
        members, ["component"], aggregates, ["fingerprint"]
    )
    return salted_join(
        fingerprints, component_stats, ["fingerprint"], [DOCUMENT_KEY_COLUMN]
    ).select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest document key."""
    members = _cluster_fingerprints(
        _materialize_fingerprints(docs, shingle_words), max_distance, shard_size
    )
    canonical_keys = members.groupBy("component").agg(
        F.min("first").alias(DOCUMENT_KEY_COLUMN)
    )
    # Deduplicate before the shuffle so that a heavily duplicated row can't overload one task.
    return (
        deduplicate_by_key(with_document_key(docs))
        .join(canonical_keys, DOCUMENT_KEY_COLUMN)
        .select("row.*")
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    return materialize(fingerprints.select(document_key(), "fingerprint"))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the ``first`` document key, row count ``n`` and ``component`` per fingerprint."""
    # Collapse identical fingerprints into a single point for the remaining steps.
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(DOCUMENT_KEY_COLUMN).alias("first"), F.count("*").alias("n")
        )
    )
    edges = materialize(
        _search_shards(
            points.select("fingerprint"),
            max_distance,
            shard_size,
            _build_spanning_forest,
        )
    )
    components = connected_components(_contract_edges(edges)).withColumnRenamed(
        "node", "fingerprint"
    )
    return points.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _search_shards(
    points: DataFrame,
    max_distance: int,
    shard_size: int,
    reduce_edges: Callable[[Iterable[Edges]], Edges],
) -> DataFrame:
    """Find near-duplicate pairs among distinct ``points`` and apply ``reduce_edges`` per shard."""
    sc = points.sparkSession.sparkContext
    depth = math.ceil(
        math.log2(max(points.count() / shard_size, sc.defaultParallelism))
    )
    sample = bounded_sample(
        points, min(SAMPLE_PER_SHARD << depth, MAX_SAMPLE)
    ).toArrow()
    trees = [
        VantageTree.fit(_to_uint64(sample["fingerprint"]), mask, depth)
        for mask in _HALF_MASKS
    ]

    def search_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            _edges_to_record_batch(
                reduce_edges(_find_pairs_in_shard(shard, max_distance))
            )
        )

    route = partial(
        _route_to_shards, sc.broadcast(list(map(vars, trees))), max_distance // 2
    )
    routed = points.mapInArrow(
        route, "half bigint, shard bigint, visitor boolean, point bigint"
    )
    return routed.groupBy("half", "shard").applyInArrow(search_shard, _EDGE_SCHEMA)


def _route_to_shards(
    shared: Broadcast, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trees = [VantageTree(**arrays) for arrays in shared.value]
    for batch in batches:
        points = _to_uint64(batch["fingerprint"])
        for half, tree in enumerate(trees):
            indices, shards = tree.leaves_near(points, reach)
            primary_shards = tree.leaf_of(points)[indices]
            routes = {
                "half": np.full(len(indices), half),
                "shard": shards,
                "visitor": shards != primary_shards,
                "point": points[indices].view(np.int64),
            }
            # Both points of a matching pair route to each other's shard, so one direction suffices.
            yield pa.record_batch(routes).filter(shards <= primary_shards)


def _find_pairs_in_shard(shard: pa.Table, max_distance: int) -> Iterator[Edges]:
    half = shard["half"][0].as_py()
    search_radius = max_distance // 2
    points = _to_uint64(shard["point"])
    primary_points = np.sort(points[~shard["visitor"].to_numpy()])
    for query, candidate in candidates(
        primary_points, points, _HALF_MASKS[half], search_radius
    ):
        is_match = np.bitwise_count(query ^ candidate) <= max_distance
        query = query[is_match]
        candidate = candidate[is_match]
        # Deduplicate pairs: two primary points match in both directions, and each pair is emitted
        # only by the first tree guaranteed to find it.
        is_replica = (
            primary_points[np.searchsorted(primary_points, query, "right") - 1] != query
        )
        owning_half = (
            np.bitwise_count((query ^ candidate) & np.uint64(_HALF_MASKS[0]))
            > search_radius
        )
        should_emit = (is_replica | (query < candidate)) & (owning_half == half)
        yield query[should_emit].view(np.int64), candidate[should_emit].view(np.int64)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges within bounded range partitions to reduce iterations over the whole graph.

    Similar fingerprints usually share their leading bits, so most of a component is co-located.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = (
            (batch["one"].to_numpy(), batch["other"].to_numpy()) for batch in batches
        )
        yield _edges_to_record_batch(_build_spanning_forest(endpoints))

    partitioned = edges.repartitionByRange(
        edges.count() // _EDGE_BATCH_SIZE + 1, "one", "other"
    )
    return partitioned.mapInArrow(contract, _EDGE_SCHEMA)


def _build_spanning_forest(blocks: Iterable[Edges]) -> Edges:
    """Reduce edges to a spanning forest so that a dense cluster doesn't emit all of its pairs."""
    buffer, n_pending = [], 0
    for block in blocks:
        buffer.append(block)
        n_pending += len(block[0])
        if n_pending > _EDGE_BATCH_SIZE:
            buffer = [_to_star_edges(_concat_edges(buffer))]
            n_pending = 0
    return _to_star_edges(_concat_edges(buffer))


def _to_star_edges(edges: Edges) -> Edges:
    """Return edges from the minimum point of each connected component to all its other points."""
    points, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(points))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = points[roots] != points
    return points[roots[is_non_root]], points[is_non_root]


def _concat_edges(blocks: Iterable[Edges]) -> Edges:
    empty = np.empty(0, np.int64)
    src_arrays, dst_arrays = zip((empty, empty), *blocks)
    return np.concatenate(src_arrays), np.concatenate(dst_arrays)


def _edges_to_record_batch(edges: Edges) -> pa.RecordBatch:
    return pa.record_batch(list(edges), names=["one", "other"])


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
