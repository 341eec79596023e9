"""Pipeline that builds a sharded training corpus from a table of raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
output is materialized as Parquet before the next stage starts. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from studytrail.llm import decontamination, language_id, mixing, sharding, simhash
from studytrail.llm.queries import N_SHARDS, is_held_out
from studytrail.scratch import materialize, new_scratch_path
from studytrail.sources.snapshots import scan_snapshot


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language can't be identified confidently.

    The model is trained on the input's ``lang`` labels. Without any labels, all rows are dropped.
    """
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    return language_id.filter_by_language(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Rows with null or empty text are kept."""
    matches = decontamination.find_contamination(
        docs, scan_snapshot(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to their temperature weights and interleave all sources.

    Sampling is without replacement. Documents with no source are treated as a single source.
    """
    return mixing.interleave(
        docs, mixing.schedule_mix(docs, mixing.compute_temperature_weights(docs))
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns, balancing the 16 shards by size in bytes."""
    slot_map = sharding.rebalance(docs, new_scratch_path(spark, "slot-map"), N_SHARDS)
    return sharding.with_shard(docs, slot_map)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; return the materialized result."""
    docs = scan_snapshot(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
