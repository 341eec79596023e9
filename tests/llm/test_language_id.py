"""Tests for language identification: held-out accuracy, a naive Bayes reference and edge cases."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from studytrail.llm import queries
from studytrail.llm.language_id import (
    fit_language_model,
    filter_by_language,
    with_language,
)
from tests.comparison import assert_same_rows, fetch_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    check_and_drop_extra_columns,
)

EXAMPLES = [
    ("ab", "abba baab"),
    ("ab", "Aba, ac"),
    ("cd", "cd dca"),
    ("none", "1 2"),
    (None, "x"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        spark.createDataFrame(EXAMPLES, "lang string, text string")
    )


def collect_predictions(spark, model, texts):
    rows = with_language(make_documents(spark, dict(enumerate(texts))), model).collect()
    return [(row.lang_pred, row.score) for row in rows]


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    true_labels = dict(fetch_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, make_random_text(n, 9, "ab" if n % 2 else "cd"), "ab" if n % 2 else "cd")
        for n in range(40)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    corrupted_label = F.when(queries.is_held_out(), "wrong").otherwise(F.col("lang"))
    docs.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = queries.predicted_languages(spark, str(tmp_path)).select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(predictions_df, docs.select("doc_id", "lang"))


def test_scores_match_reference_naive_bayes(spark, model):
    def extract_ngrams(text):
        padded = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + "  "
        starts = [i for i in range(len(padded) - 2) if padded[i : i + 2].strip()]
        return [padded[i : i + n] for i in starts for n in (1, 2, 3)]

    def likelihood(text, lang):
        lang_examples = [example for label, example in EXAMPLES if label == lang]
        counts = Counter(
            ngram for example in lang_examples for ngram in extract_ngrams(example)
        )
        total = counts.total() + 0.1 * 2**16
        probabilities = (
            (counts[ngram] + 0.1) / total for ngram in extract_ngrams(text)
        )
        return len(lang_examples) * math.prod(probabilities) ** (1 / 3)

    texts = ["a", "C", "ca b", "dd-a", "é"]
    for text, (lang, score) in zip(texts, collect_predictions(spark, model, texts)):
        likelihoods = {name: likelihood(text, name) for name in ("ab", "cd")}
        assert lang == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[lang] / sum(likelihoods.values()), rel=1e-5
        )


def test_scores_full_text_and_returns_undetermined_without_letters(spark, model):
    texts = ["abba " * 20_000 + "cd dca " * 90_000, None, "", "12 + 3 ½ 🙂\0"]
    assert model.languages == ["ab", "cd"]
    assert collect_predictions(spark, model, texts) == [
        ("cd", 1.0),
        *[("und", 0.0)] * 3,
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        spark.createDataFrame([("y", "a"), ("x", "a")], ["lang", "text"])
    )
    assert collect_predictions(spark, tied_model, ["a"]) == [("x", 0.5)]


def test_filter_keeps_requested_languages_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    fitted_model = fit_language_model(docs)
    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    assert_same_rows(
        check_and_drop_extra_columns(filter_by_language(docs, fitted_model)),
        rows_with_letters,
    )
    assert_same_rows(
        filter_by_language(docs, fitted_model, ["ja"]).select("doc_id"), [(7,)]
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_empty_documents(spark))
    assert collect_predictions(spark, empty_model, ["abba"]) == [("und", 0.0)]
    assert filter_by_language(make_empty_documents(spark), empty_model).collect() == []


def test_fit_rejects_too_many_languages(spark):
    examples = spark.range(300).select(
        F.col("id").cast("string").alias("lang"), F.lit("a")
    )
    with pytest.raises(ValueError, match="more than 256"):
        fit_language_model(examples.toDF("lang", "text"))
