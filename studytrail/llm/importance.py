"""Quality-based data selection by importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed word unigrams and bigrams, one on the target corpus and
one on the raw corpus. A document's importance weight is the ratio of its probabilities under the
two models. Adding Gumbel noise to the log weights and taking the top ``k`` samples documents
without replacement in proportion to their weights (the Gumbel top-k trick).
"""

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    join_document_results,
    document_key,
    iter_texts,
    with_text_results,
)
from studytrail.llm.hashed_counts import count_features
from studytrail.operators.ordering import with_position
from studytrail.scratch import materialize

N_BUCKETS = 10_000

# A token is a run of word characters or of punctuation. Non-ASCII bytes count as word characters.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKEN_BATCH_SIZE = 1 << 16
_UNIFORM_STEPS = 1 << 52


def fit_log_ratios(
    raw: DataFrame,
    target: DataFrame,
    n_buckets: int = N_BUCKETS,
    smoothing: float = 1.0,
) -> np.ndarray:
    """Return the log ratio of ``target`` to ``raw`` probability for each hash bucket.

    All rows of both inputs are used. The target model is smoothed towards the raw model by
    ``smoothing`` n-grams per bucket, so an empty target gives ratios of 1 and uniform sampling.
    """
    examples = raw.select(F.lit(0).alias("label"), "text").union(
        target.select(F.lit(1), "text")
    )
    raw_counts, target_counts = count_features(
        examples, partial(_hash_ngrams, n_buckets), 2, n_buckets
    )
    raw_probs = (raw_counts + smoothing) / (raw_counts + smoothing).sum()
    smoothed = target_counts + smoothing * n_buckets * raw_probs
    return np.log(smoothed / smoothed.sum() / raw_probs)


def with_log_weight(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the sum of the log ratios of a text's n-grams, or 0 if it has none."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> pa.StructArray:
        weights = np.zeros(len(texts))
        for rows, buckets in _hash_ngrams(len(broadcast_ratios.value), texts):
            weights += np.bincount(rows, broadcast_ratios.value[buckets], len(texts))
        return pa.StructArray.from_arrays([weights], ["log_weight"])

    return with_text_results(docs, compute_log_weights, "log_weight double")


def rank_by_gumbel_key(
    docs: DataFrame, log_ratios: np.ndarray, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, ``gumbel_key`` and zero-based rank ``draw``.

    Rows with ``draw < k`` form the sample of size ``k``. The noise is derived from the seed and the
    document key, so task retries are deterministic and duplicate rows get consecutive ranks.
    """
    ranked = _compute_gumbel_ranks(docs, log_ratios, seed)
    return ranked.select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id", "log_weight", "gumbel_key", "draw"
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return the documents ranked in the top ``k``, or all if there are fewer, with ``log_weight``.

    All duplicate rows of a sampled document are retained.
    """
    sampled = _compute_gumbel_ranks(docs, log_ratios, seed).filter(F.col("draw") < k)
    return join_document_results(
        docs, sampled.select(DOCUMENT_KEY_COLUMN, "log_weight").distinct(), "inner"
    )


def _compute_gumbel_ranks(
    docs: DataFrame, log_ratios: np.ndarray, seed: int
) -> DataFrame:
    weighted = with_log_weight(docs.select("doc_id", "text"), log_ratios)
    uniform_int = F.pmod(
        F.xxhash64(F.lit(seed), DOCUMENT_KEY_COLUMN), F.lit(_UNIFORM_STEPS)
    )
    noise = -F.log(-F.log((uniform_int + 0.5) / _UNIFORM_STEPS))
    sort_keys = materialize(weighted.select(document_key(), "log_weight")).withColumn(
        "lateness", -(F.col("log_weight") + noise)
    )
    return with_position(sort_keys, [], ["lateness", DOCUMENT_KEY_COLUMN]).select(
        DOCUMENT_KEY_COLUMN,
        "log_weight",
        (-F.col("lateness")).alias("gumbel_key"),
        F.col("position").alias("draw"),
    )


def _hash_ngrams(
    n_buckets: int, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batch_start, n_buffered, token_hashes = 0, 0, []
    for row, text in enumerate(iter_texts(texts), start=1):
        tokens = _TOKEN_PATTERN.findall(text.lower().encode())
        token_hashes.append(
            np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
        )
        n_buffered += len(tokens)
        if n_buffered >= _TOKEN_BATCH_SIZE or row == len(texts):
            rows = np.repeat(
                np.arange(batch_start, row), [len(hashes) for hashes in token_hashes]
            )
            unigrams = np.concatenate(token_hashes)
            same_row = rows[:-1] == rows[1:]
            bigrams = (unigrams[:-1] << np.uint64(32) | unigrams[1:])[same_row]
            ngram_hashes = np.concatenate(
                [unigrams, bigrams]
            ) * _HASH_MULTIPLIER >> np.uint64(32)
            yield np.concatenate([rows, rows[1:][same_row]]), ngram_hashes.view(
                np.int64
            ) % n_buckets
            batch_start, n_buffered, token_hashes = row, 0, []
