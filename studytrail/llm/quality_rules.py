"""Quality filtering with two fixed rules and boosted trees trained on document statistics.

Words are separated by ASCII whitespace and lines by line feeds. Statistics are computed over the
full text, and null text is treated as empty.
"""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.llm.boosting import Forest, fit_forest
from studytrail.llm.documents import bounded_sample, iter_texts, with_text_results

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_TRAINING_ROWS = 30_000

_REPEAT_WINDOW = 5
_SYMBOLS = "#*$%&|<>"


class TextStatistics(NamedTuple):
    """Counts for a single text, or one array per field for a batch of texts."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


# Model features as (numerator, denominator, monotonic constraint). With -1, a higher value can
# never raise the score; with 1, it can never lower it.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_punctuation", "word_chars", 0),
    ("n_digits", "word_chars", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in TextStatistics._fields)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a column for each ``TextStatistics`` field.

    Blank lines are ignored, and ``n_dup_lines`` counts lines identical to an earlier line.
    ``n_repeat_words`` counts the words in 5-grams that occur more than once in the text, including
    the first occurrence.
    """

    def compute_statistics(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            _compute_batch_statistics(texts), TextStatistics._fields
        )

    return with_text_results(docs, compute_statistics, _STATISTICS_SCHEMA)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> Forest:
    """Fit a classifier for ``labels.quality`` (0 or 1) on at most ``max_training_rows`` documents.

    Null and unmatched labels are dropped, duplicate labels count once, and conflicting labels are
    both used. Without labels, the model defers entirely to the fixed rules.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("quality") > 0).cast("int").alias("good")
    )
    sampled_labels = bounded_sample(
        binary_labels.dropna().distinct(), max_training_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = with_text_statistics(labelled_docs).drop("text").distinct()
    table = examples.orderBy(*examples.columns).limit(max_training_rows).toArrow()
    statistics = TextStatistics(
        *(table[name].to_numpy() for name in TextStatistics._fields)
    )
    constraints = [constraint for *_, constraint in FEATURES]
    return fit_forest(
        _build_feature_matrix(statistics), table["good"].to_numpy(), constraints
    )


def with_quality_assessment(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add the statistics, the model's ``quality_score``, ``base_failed`` and ``kept`` to each row.

    A text fails the fixed rules if it has fewer than 10 words or over 20% of its words are in
    repeated 5-grams. Otherwise it is kept if its score is at least ``min_score``.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        statistics = _compute_batch_statistics(texts)
        scores = model.probabilities(_build_feature_matrix(statistics))
        names = [*TextStatistics._fields, "quality_score"]
        return pa.StructArray.from_arrays([*statistics, scores], names)

    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = with_text_results(
        docs, score_batch, f"{_STATISTICS_SCHEMA}, quality_score double"
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("quality_score") >= min_score)}
    )


def _build_feature_matrix(statistics: TextStatistics) -> np.ndarray:
    counts = statistics._asdict()
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.column_stack(ratios)


def _compute_batch_statistics(texts: pa.Array) -> TextStatistics:
    rows = list(map(_compute_text_statistics, iter_texts(texts)))
    return TextStatistics(
        *np.array(rows, np.int64).reshape(-1, len(TextStatistics._fields)).T
    )


def _compute_text_statistics(text: str) -> TextStatistics:
    encoded = text.encode()

    def count_chars(characters: str) -> int:
        return len(encoded) - len(encoded.translate(None, characters.encode()))

    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - count_chars(string.whitespace),
        n_symbols=count_chars(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeat_words(words),
        n_lines=len(lines),
        n_distinct_words=len(set(words)),
        n_capitals=count_chars(string.ascii_uppercase),
        n_digits=count_chars(string.digits),
        n_punctuation=count_chars(string.punctuation),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    shifted = [words[start:] for start in range(_REPEAT_WINDOW)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, zip(*shifted)), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW, bool)))
