"""Tests that text is not shuffled unnecessarily and duplicate rows cause no partition skew."""

import pytest
from pyspark.sql import functions as F

from studytrail.llm.decontamination import drop_contaminated, find_contamination
from studytrail.llm.documents import document_key
from studytrail.llm.line_dedup import remove_duplicate_spans
from studytrail.llm.simhash import drop_near_duplicates
from studytrail.scratch import materialize
from studytrail.session import session_settings
from tests.comparison import assert_same_rows
from tests.test_scaling import largest_partition_share

pytestmark = pytest.mark.usefixtures("many_partitions")

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def make_hex_documents(spark, n_rows, doc_id_expr="id"):
    """Build synthetic documents of eight hexadecimal words derived from their ``doc_id``."""
    text = F.regexp_replace(
        F.sha2(F.col("doc_id").cast("string"), 256), "(.{8})", "$1 "
    )
    ids_df = spark.range(n_rows, numPartitions=8).selectExpr(
        f"{doc_id_expr} AS doc_id", "id AS fetch"
    )
    fetch_hash = F.sha2(F.col("fetch").cast("string"), 512)
    return materialize(ids_df.withColumns({"text": text, "fetch": fetch_hash}))


def make_skewed_documents(spark):
    return make_hex_documents(spark, 3000, "if(id % 3 = 0, -1, id)")


def count_shuffled_documents(df):
    """Count the full document rows written to shuffles by the last execution of ``df``."""

    def count_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        children = node.children()
        child_records = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and "row" in list(node.schema().fieldNames()):
            return child_records + node.metrics().apply("shuffleRecordsWritten").value()
        return child_records

    return count_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_clean_documents_bypass_contamination_join(spark):
    docs_df = make_hex_documents(spark, 3000)
    clean_df = drop_contaminated(
        docs_df, docs_df.filter("doc_id < 100").select(document_key())
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(100, 3000))
    assert 100 <= count_shuffled_documents(clean_df) < 110


def test_saturated_bloom_filter_keeps_all_clean_documents(spark, monkeypatch):
    monkeypatch.setattr("studytrail.operators.sieve._WORD_BITS", 1)
    docs_df = make_hex_documents(spark, 600)
    benchmark_df = docs_df.filter("doc_id < 40").selectExpr("doc_id AS item_id", "text")
    assert_same_rows(
        drop_contaminated(docs_df, find_contamination(docs_df, benchmark_df)),
        docs_df.filter("doc_id >= 40"),
    )


def test_mixed_length_items_need_one_search_scan_and_one_verification_scan(spark):
    docs_df = make_hex_documents(spark, 200)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    suffix_expr = "substring_index(trim(text), ' ', -int(doc_id)) AS text"
    benchmark_df = docs_df.filter("doc_id IN (3, 4, 5, 6)").selectExpr(
        "doc_id AS item_id", suffix_expr
    )
    matches_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df
    )
    assert_same_rows(
        matches_df.select("document.doc_id", "item_id"), [(n, n) for n in (3, 4, 5, 6)]
    )
    assert rows_scanned.value == 2 * 200


def test_near_dedup_drops_duplicates_before_single_shuffle(spark):
    deduplicated_df = drop_near_duplicates(make_skewed_documents(spark))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -1,
        *(n for n in range(3000) if n % 3),
    ]
    assert 2000 < count_shuffled_documents(deduplicated_df) <= 2000 + 8


def test_line_dedup_shuffles_only_modified_documents_and_splits_skewed_partitions(
    spark,
):
    docs_df = make_skewed_documents(spark)
    is_duplicate = F.col("doc_id") <= 50
    originals_df = docs_df.filter(is_duplicate).selectExpr(
        "doc_id - 99 AS doc_id", "'' AS fetch", "text"
    )
    originals_df = materialize(originals_df.distinct())
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        result_df = remove_duplicate_spans(
            docs_df.union(originals_df), min_lines=1
        ).drop("removed_lines")
        cleaned_df = docs_df.withColumn(
            "text", F.when(is_duplicate, "").otherwise(F.col("text"))
        )
        assert_same_rows(result_df, cleaned_df.union(originals_df))
        assert 1034 <= count_shuffled_documents(result_df) < 1050
        # Checkpoint to prevent column pruning, so the rows keep their actual size.
        assert largest_partition_share(result_df.checkpoint()) < 0.3
