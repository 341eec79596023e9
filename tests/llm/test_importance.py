"""Tests for importance weights against a reference, and for the resampling distribution."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from studytrail.llm import queries
from studytrail.llm.importance import (
    rank_by_gumbel_key,
    fit_log_ratios,
    resample,
    with_log_weight,
)
from studytrail.sources.snapshots import scan_snapshots
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    check_and_drop_extra_columns,
)


def test_log_weights_match_reference_log_likelihood_ratios(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
        return [*tokens, *zip(tokens, tokens[1:])]

    texts = ["Good words, good.", "buy now!!! buy", "good Ünë", "", None]
    n_buckets = 1_000_003
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    target_counts = Counter(extract_ngrams(texts[0]))

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[ngram] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    docs = make_documents(spark, dict(enumerate(texts)))
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id = 0"), n_buckets)
    actual = [
        row.log_weight
        for row in with_log_weight(docs.coalesce(1), log_ratios).collect()
    ]
    assert actual == pytest.approx(
        [sum(map(log_ratio, extract_ngrams(text))) for text in texts]
    )


@pytest.mark.usefixtures("many_partitions")
def test_sampling_depends_on_weights_and_seed_but_not_partitioning(spark):
    docs = make_documents(spark, {n: "word" if n % 2 else "" for n in range(20_000)})
    log_ratios = np.log([3.0])
    ranked = rank_by_gumbel_key(docs, log_ratios).orderBy("draw").collect()
    assert [row.draw for row in ranked] == list(range(20_000))
    assert all(
        prev.gumbel_key >= curr.gumbel_key for prev, curr in zip(ranked, ranked[1:])
    )
    assert np.mean([row.doc_id % 2 for row in ranked[:1000]]) == pytest.approx(
        0.745, abs=0.04
    )
    top_ids = {row.doc_id for row in ranked[:50]}
    for seed in (0, 1):
        sampled_rows = resample(docs.repartition(3), log_ratios, 50, seed).collect()
        assert ({row.doc_id for row in sampled_rows} == top_ids) == (seed == 0)


def test_selects_high_quality_documents_in_held_out_set(spark, large_dir, tmp_path):
    docs, labels = scan_snapshots(spark, large_dir, "documents", "labels")
    is_held_out = F.xxhash64("doc_id") % 3 == 0
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    labels.filter(~is_held_out).write.parquet(f"{tmp_path}/labels.parquet")
    held_out_df = queries.importance_sample(spark, str(tmp_path)).join(
        labels.filter(is_held_out), "doc_id"
    )
    selection_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.1


def test_sample_size_above_row_count_returns_all_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id = 5"))
    assert_same_rows(
        check_and_drop_extra_columns(resample(docs, log_ratios, 99)), EDGE_CASE_ROWS
    )


def test_empty_target_gives_unit_weights_and_empty_corpus_gives_no_rows(spark):
    empty_df = make_empty_documents(spark)
    assert np.allclose(fit_log_ratios(make_edge_case_documents(spark), empty_df), 0)
    assert resample(empty_df, fit_log_ratios(empty_df, empty_df), 5).collect() == []
