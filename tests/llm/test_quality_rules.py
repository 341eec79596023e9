"""Tests for document statistics against a reference, and for boosted trees on held-out data."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from studytrail.llm import queries
from studytrail.llm.boosting import fit_forest
from studytrail.llm.quality_rules import fit_quality_model, with_quality_assessment
from studytrail.sources.snapshots import scan_snapshots
from tests.comparison import assert_same_rows, fetch_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    check_and_drop_extra_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_base(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_reference_on_sample_data(spark, sample_dir):
    texts = fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    assessments = queries.quality_verdicts(spark, sample_dir).collect()
    assert not any(row.kept and row.base_failed for row in assessments)
    assert_same_rows(
        [row[:7] for row in assessments], [(n, *plain_base(text)) for n, text in texts]
    )


def test_base_rules_apply_exact_thresholds_without_labels(spark):
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        None,
        "",
        make_random_text(1, 9),
        make_random_text(1, 10),
        "x " * 6,
        "🙂 é <b>\x0c\n\n \n \na\na\na ",
    ]
    texts += [
        repeat_template.format(make_random_text(2, 40)),
        repeat_template.format(make_random_text(2, 39)),
    ]
    docs_df = make_documents(spark, dict(enumerate(texts)))
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assessments = (
        with_quality_assessment(docs_df, model).select(*BASE_COLUMNS, "kept").collect()
    )
    assert [row[:-1] for row in assessments] == list(map(plain_base, texts))
    assert [i for i, row in enumerate(assessments) if row.kept] == [3, 6]


def test_model_predicts_held_out_labels(spark, large_dir):
    docs_df, labels_df = scan_snapshots(spark, large_dir, "documents", "labels")
    is_held_out = F.xxhash64("doc_id") % 3 == 0
    model = fit_quality_model(
        docs_df, labels_df.filter(~is_held_out), max_training_rows=1500
    )
    scored_df = with_quality_assessment(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), model
    )
    acceptance_rate = F.avg((F.col("quality_score") >= 0.5).cast("int"))
    rate_by_label = dict(scored_df.groupBy("quality").agg(acceptance_rate).collect())
    assert rate_by_label[1] > 0.98 and rate_by_label[0] < 0.05


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    increasing, decreasing, non_monotonic = features.T
    oscillation = (
        np.sin(15 * increasing) / 2
        + np.sin(12 * decreasing) / 2
        + np.cos(9 * non_monotonic)
    )
    labels = (increasing - decreasing + oscillation > 0).astype(int)

    def compute_deltas(forest, feature_index):
        grid = np.repeat(features[:200], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-0.1, 1.1, 50), 200)
        return np.diff(forest.probabilities(grid).reshape(200, 50))

    constrained, unconstrained = (
        fit_forest(features, labels, constraints)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_deltas(unconstrained, 0).min() < -0.05
        and compute_deltas(constrained, 2).min() < -0.05
    )
    assert ((unconstrained.probabilities(features) > 0.5) == labels).mean() > 0.95
    assert ((constrained.probabilities(features) > 0.5) == labels).mean() > 0.8


def test_assessment_handles_edge_case_rows_and_labels(spark):
    labels = [(5, 1), (5, 1), (5, 0), (6, 1), (None, 0), (2, None), (404, 0)]
    model = fit_quality_model(
        make_edge_case_documents(spark), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored_df = with_quality_assessment(make_edge_case_documents(spark), model)
    assert_same_rows(
        check_and_drop_extra_columns(scored_df, ("kept", "n_words")), EDGE_CASE_ROWS
    )
    assert_same_rows(
        scored_df.filter("kept").select("doc_id"), zip([None, None, 5, 5, 5, 6])
    )
    assert with_quality_assessment(make_empty_documents(spark), model).collect() == []
