"""Per-class counts of hashed text features, used to train the n-gram models."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Yields (text indices, hash buckets) for the features of a batch of texts, in size-bounded chunks.
FeatureExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


def count_features(
    examples: DataFrame,
    extract_features: FeatureExtractor,
    n_labels: int,
    n_buckets: int,
) -> np.ndarray:
    """Count the features in ``text`` by zero-based ``label`` and hash bucket.

    Counts are pre-aggregated per partition. The result has fixed shape ``(n_labels, n_buckets)``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_labels * n_buckets, np.int64)
        for batch in batches:
            label_offsets = batch["label"].to_numpy().astype(np.int64) * n_buckets
            for row_indices, buckets in extract_features(batch["text"]):
                np.add.at(counts, label_offsets[row_indices] + buckets, 1)
        nonzero_indices = counts.nonzero()[0]
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    partial_counts = examples.select("label", "text").mapInArrow(
        count_partition, "cell bigint, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_labels * n_buckets, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(n_labels, n_buckets)
