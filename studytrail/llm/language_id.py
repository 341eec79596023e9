"""Language identification by multinomial naive Bayes over hashed character n-grams.

Features are character n-grams of length one to three from the lowercased text, with non-letters
replaced by spaces. Texts are not truncated for training or prediction.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.llm.documents import iter_texts, with_text_results
from studytrail.llm.hashed_counts import count_features

UNDETERMINED = "und"
MIN_SCORE = 0.5

# Together these limit the broadcast matrix to 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

_LONGEST_NGRAM = 3
_CHAR_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram bucket log probabilities for each language."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its posterior probability for each text."""
        # The last column is the undetermined class, used when there are no n-grams or no languages.
        scores = np.zeros((len(texts), len(self.languages) + 1))
        has_ngrams = np.zeros(len(texts), bool)
        for rows, buckets in _hash_ngrams(texts):
            packed_keys, counts = np.unique(
                rows << _BUCKET_BITS | buckets, return_counts=True
            )
            rows, buckets = np.divmod(packed_keys, 1 << _BUCKET_BITS)
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            has_ngrams[rows[starts]] = True
            for lang_idx, weights in enumerate(self.log_probabilities):
                scores[rows[starts], lang_idx] += np.add.reduceat(
                    counts * weights[buckets], starts
                )

        classifiable = has_ngrams & bool(self.languages)
        # Correct for overcounting: each character contributes evidence once per n-gram length.
        scores[:, :-1] = scores[:, :-1] / _LONGEST_NGRAM + self.log_priors
        scores[classifiable, -1] = scores[~classifiable, :-1] = -np.inf
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, posterior * classifiable], ["lang_pred", "score"]
        )


def fit_language_model(examples: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on all rows with non-null ``lang`` and ``text``, including duplicates.

    Languages whose texts contain no letters are excluded. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    examples = examples.select("lang", "text").dropna()
    lang_counts = (
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    languages = [lang for lang, _ in lang_counts]
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    labelled = examples.select(label.alias("label"), "text")
    ngram_counts = count_features(
        labelled, _hash_ngrams, len(languages), 1 << _BUCKET_BITS
    )

    nonempty_indices = ngram_counts.any(axis=1).nonzero()[0]
    smoothed = ngram_counts[nonempty_indices] + smoothing
    doc_counts = np.array(
        [lang_counts[index]["count"] for index in nonempty_indices], float
    )
    return LanguageModel(
        [languages[index] for index in nonempty_indices],
        np.log(doc_counts / doc_counts.sum()),
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on each row's text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.StructArray:
        return LanguageModel(**broadcast_model.value).predict(texts)

    return with_text_results(docs, predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows, unchanged, classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    predictions = with_language(docs.select(F.struct("*").alias("own"), "text"), model)
    is_accepted = F.col("lang_pred").isin(sorted(allowed)) & (
        F.col("score") >= min_score
    )
    return predictions.filter(is_accepted).select("own.*")


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and n-gram buckets.

    Short texts are batched together. Long texts are split into overlapping chunks to preserve
    n-grams at the boundaries.
    """
    overlap = _LONGEST_NGRAM - 1
    rows, chunks, n_buffered = [], [], 0
    for row, text in enumerate(iter_texts(texts)):
        padded = f" {text.lower()}{' ' * overlap}"
        for start in range(0, len(padded) - overlap, _CHAR_BATCH_SIZE):
            rows.append(row)
            chunks.append(padded[start : start + _CHAR_BATCH_SIZE + overlap])
            n_buffered += len(chunks[-1])
            if n_buffered >= _CHAR_BATCH_SIZE:
                yield _hash_chunks(rows, chunks)
                rows, chunks, n_buffered = [], [], 0
    if chunks:
        yield _hash_chunks(rows, chunks)


def _hash_chunks(rows: list[int], chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(chunk) for chunk in chunks])
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, ord(" "))
    # An n-gram starts at or just before a letter, but not in the overlap with the next chunk.
    is_start = is_letter | np.roll(is_letter, -1)
    is_start[lengths.cumsum()[:, None] - np.arange(1, _LONGEST_NGRAM)] = False
    starts = is_start.nonzero()[0]

    hashes = np.zeros(len(starts), np.uint32)
    buckets = []
    for offset in range(_LONGEST_NGRAM):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[starts + offset]
        ) * _HASH_MULTIPLIER
        buckets.append(hashes >> (32 - _BUCKET_BITS))
    return np.tile(np.repeat(rows, lengths)[starts], _LONGEST_NGRAM), np.concatenate(
        buckets
    )
