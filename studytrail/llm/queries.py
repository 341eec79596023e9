"""Queries that run the operators with production settings on the tables in a data directory.

The input tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.llm import (
    chat,
    decontamination,
    importance,
    language_id,
    line_dedup,
    mixing,
    quality_rules,
    reply_trees,
    sharding,
    simhash,
    warc,
)
from studytrail.llm.documents import DOCUMENT_KEY_COLUMN, bounded_sample
from studytrail.scratch import new_scratch_path
from studytrail.sources.snapshots import scan_snapshot, scan_snapshots

N_SHARDS = 16
MAX_TARGET_DOCUMENTS = 200_000


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID among its near duplicates."""
    clusters = simhash.cluster_near_duplicates(
        scan_snapshot(spark, data_dir, "documents")
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, with the byte spans of its loss mask."""
    turns = scan_snapshot(spark, data_dir, "conversations")
    return chat.format_conversations(reply_trees.link_turns(turns))


def archived_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and describe each record."""
    out = out or new_scratch_path(spark, "warc")
    warc.write_archive(scan_snapshot(spark, data_dir, "pages"), out)
    return warc.describe_archive(spark, out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, and how many."""
    docs, items = scan_snapshots(spark, data_dir, "documents", "benchmark")
    annotated = decontamination.with_contamination(
        docs, decontamination.find_contamination(docs, items)
    )
    return annotated.select("doc_id", "contaminated", "n_items", "containment")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and assess quality with the fixed rules and a trained model."""
    docs, labels = scan_snapshots(spark, data_dir, "documents", "labels")
    model = quality_rules.fit_quality_model(docs, labels)
    return quality_rules.with_quality_assessment(
        docs.select("doc_id", "text"), model
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def is_held_out() -> Column:
    """Return whether a document is in the language model's 25% holdout set."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    docs = scan_snapshot(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    predictions = language_id.with_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the line spans that occur earlier in the corpus."""
    docs = scan_snapshot(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_duplicate_spans(docs).select(
        "doc_id", "text", F.size("removed_lines").alias("n_removed_lines")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave the sources, downsampling the largest, and return each document's position."""
    docs = scan_snapshot(spark, data_dir, "documents")
    schedule = mixing.schedule_mix(docs, mixing.compute_temperature_weights(docs))
    return schedule.select(f"{DOCUMENT_KEY_COLUMN}.doc_id", "*").drop(
        DOCUMENT_KEY_COLUMN
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a slot map for 16 shards balanced by byte size and return each document's assignment.

    ``slot`` is the document's position within its shard, and ``law`` is the balancing metric.
    ``grown_shard`` is null because the mapping after adding a shard depends on sizes, not on a key.
    """
    docs = scan_snapshot(spark, data_dir, "documents")
    slot_map = sharding.rebalance(
        docs, out or new_scratch_path(spark, "slot-map"), N_SHARDS
    )
    return sharding.shard_manifest(docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def importance_sample(
    spark: SparkSession, data_dir: str, max_target_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Sample the documents most similar to those labelled as high quality.

    The target model is fitted on at most ``max_target_documents`` high-quality documents. The
    fraction of the corpus marked ``kept`` equals the positive label rate, or 1 without labels. This
    is not a toxicity filter: a few toxic words barely affect a document's weight.
    """
    docs, labels = scan_snapshots(spark, data_dir, "documents", "labels")
    is_positive = F.col("quality") == 1
    target_ids = bounded_sample(
        labels.filter(is_positive).select("doc_id").distinct(), max_target_documents
    )
    target = docs.join(F.broadcast(target_ids), "doc_id", "left_semi")
    positive_rate = labels.agg(
        F.coalesce(F.avg(is_positive.cast("int")), F.lit(1.0))
    ).first()[0]
    ranked = importance.rank_by_gumbel_key(
        docs, importance.fit_log_ratios(docs, target)
    )
    return ranked.withColumn(
        "kept", F.col("draw") < round(positive_rate * docs.count())
    )
