"""Interleaves sources in proportion to target weights using Pfair scheduling.

Each source's documents are shuffled and split into blocks, and the mix is a sequence of slots that
hold one block each. A block's release time and deadline are derived from its source's weight, and
slots are assigned earliest deadline first (see ``pfair``). In any prefix of the mix, each source is
less than one block from its target share. Documents are assigned to slots by a join on their block.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    with_document_key,
    deduplicate_by_key,
)
from studytrail.llm.pfair import Pfair
from studytrail.operators.ordering import with_position
from studytrail.scratch import materialize

BLOCK_DOCS = 4

# Limits the size of the weights and the broadcast source table. Exceeding it raises an error.
MAX_SOURCES = 1 << 17

Weights = Mapping[str | None, float]


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0, block_docs: int = BLOCK_DOCS
) -> dict[str | None, int]:
    """Return weights, in blocks, that downsample only the sources larger than the mean.

    A source that is ``r > 1`` times the mean size gets ``r ** (1 / temperature)`` times the mean.
    """
    block_counts = {
        name: math.ceil(size / block_docs)
        for name, size in _count_by_source(_distinct_document_sources(docs)).items()
    }
    mean = sum(block_counts.values()) / max(len(block_counts), 1)
    return {
        source: min(n_blocks, math.ceil(mean * (n_blocks / mean) ** (1 / temperature)))
        for source, n_blocks in block_counts.items()
    }


def schedule_mix(
    docs: DataFrame,
    weights: Weights,
    n_slots: int | None = None,
    block_docs: int = BLOCK_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document occurrence in the mix, with its ``document`` key and ``source``.

    The other columns are the source's ``share``, the ``epoch``, the ``block`` with its ``release``,
    ``deadline`` and ``slot``, and the sort key ``position``. By default the mix ends as soon as any
    source is exhausted, so no document repeats and a source's last block may be partial. If
    ``n_slots`` is set, the mix has that many slots and an exhausted source starts its next epoch.

    Null is a valid source. Sources with a missing or zero weight are excluded, and weights for
    sources without documents are ignored. All other weights are applied exactly, however small.
    Duplicate rows within a source count as one document. Deadline ties are broken by source name.
    """
    spark = docs.sparkSession
    doc_sources = materialize(_distinct_document_sources(docs))
    doc_counts = _count_by_source(doc_sources)
    int_weights = _to_integer_weights(
        {name: weight for name, weight in weights.items() if name in doc_counts}
    )
    pfair = Pfair(list(int_weights.values()))
    sources = F.broadcast(
        spark.createDataFrame(_build_source_table(int_weights, doc_counts))
    )
    size = F.col("size")
    block = F.col("block")
    doc_index = F.col("number")

    if n_slots is None or not int_weights:
        # A source is exhausted no later than the deadline of its first empty block.
        first_empty_blocks = enumerate(
            math.ceil(doc_counts[name] / block_docs) for name in int_weights
        )
        blocks = pfair.blocks(
            spark,
            min(
                (pfair.deadline(*block_key) for block_key in first_empty_blocks),
                default=0,
            ),
        )
        empty_blocks = blocks.join(sources, "source_no").filter(
            block * block_docs >= size
        )
        blocks = blocks.filter(
            F.col("slot") < empty_blocks.agg(F.min("slot")).first()[0]
        )
        last_epoch = F.lit(0).cast("bigint")
    else:
        blocks = pfair.blocks(spark, n_slots)
        last_epoch = F.floor((F.col("share") * n_slots + 1) * block_docs / size)

    shuffled = doc_sources.withColumn(
        "draw", F.xxhash64(F.lit(seed), DOCUMENT_KEY_COLUMN)
    )
    return (
        with_position(shuffled, ["source"], ["draw", DOCUMENT_KEY_COLUMN])
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("number", F.col("epoch") * size + F.col("position"))
        .withColumn("block", F.call_function("div", doc_index, F.lit(block_docs)))
        .join(blocks, ["source_no", "block"])
        .withColumn("position", F.col("slot") * block_docs + doc_index % block_docs)
        .select(
            DOCUMENT_KEY_COLUMN,
            "source",
            "share",
            "epoch",
            "block",
            "release",
            "deadline",
            "slot",
            "position",
        )
    )


def interleave(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the scheduled documents in schedule order, with all columns unchanged."""
    positions = schedule.select(
        F.struct(DOCUMENT_KEY_COLUMN, "source").alias("member"), "position"
    )
    join_key = F.struct(DOCUMENT_KEY_COLUMN, "row.source").cast(
        positions.schema["member"].dataType
    )
    keyed_docs = with_document_key(docs).select(join_key.alias("member"), "row")
    return (
        deduplicate_by_key(keyed_docs, "member")
        .join(positions, "member")
        .orderBy("position")
        .select("row.*")
    )


def _distinct_document_sources(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), "source").distinct()


def _count_by_source(doc_sources: DataFrame) -> dict[str | None, int]:
    doc_counts = doc_sources.groupBy("source").count().take(MAX_SOURCES + 1)
    if len(doc_counts) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources can't be mixed; group them first"
        )
    return dict(doc_counts)


def _to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Scale the positive weights to integers with exactly the same ratios, sorted by source name."""
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    sorted_names = sorted(weights, key=lambda name: (name is None, name))
    exact_weights = {
        name: Fraction(str(weights[name])) for name in sorted_names if weights[name]
    }
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    return {name: int(weight * scale) for name, weight in exact_weights.items()}


def _build_source_table(
    weights: Weights, doc_counts: Mapping[str | None, int]
) -> pa.Table:
    total = sum(weights.values())
    return pa.table(
        {
            "source_no": pa.array(range(len(weights)), pa.int32()),
            "name": pa.array(list(weights), pa.string()),
            "share": pa.array(
                [weight / total for weight in weights.values()], pa.float64()
            ),
            "size": pa.array([doc_counts[name] for name in weights], pa.int64()),
        }
    )
