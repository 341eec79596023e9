"""Shared helpers for document operators.

A document table has an integer ``doc_id`` and a ``text`` column. All operators follow these rules:

- Extra columns pass through unchanged, unless a result column of the same name replaces them.
- Documents are keyed by id and text together, so ids may be null or non-unique. Rows with the same
  id and text are duplicates of one document.
- Documents are ordered by id, with nulls last.
- Empty input produces an empty result with the usual schema.

Operators work on narrow rows containing the key and a few numeric columns, then join their results
back to the text once, at the end. Text is never truncated, so task memory scales with the longest
document.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studytrail.operators.ordering import top_per_group
from studytrail.operators.sieve import with_bloom_filter_flag
from studytrail.scratch import materialize

DOCUMENT_KEY_COLUMN = "document"

_BATCH_BYTES = 8 * 1024 * 1024
_ROW_BYTES = 1024


def document_key() -> Column:
    """Return a struct key that identifies a document and sorts by id, with nulls last."""
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Match the key's stored type exactly so the next step can reuse a join's partitioning.
    return key.cast(
        "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
    ).alias(DOCUMENT_KEY_COLUMN)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key and nest the input columns under ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def deduplicate_by_key(
    keyed_docs: DataFrame, key: str = DOCUMENT_KEY_COLUMN
) -> DataFrame:
    """Keep one row per key, chosen deterministically by content hash."""
    content_hash = F.xxhash64(F.col("row").cast("string"))
    return top_per_group(keyed_docs, [key], [content_hash], 1).select(key, "row")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the columns of ``results`` to ``docs`` on the document key.

    Only rows that pass a Bloom filter of the result keys are shuffled; a left join reads the rest
    in a second scan. Results are materialized first so Spark can split skewed partitions caused by
    heavily duplicated documents. They aren't broadcast because array columns are much larger in
    memory than on disk.
    """
    result_cols = [name for name in results.columns if name != DOCUMENT_KEY_COLUMN]
    results = materialize(results)
    flagged = with_bloom_filter_flag(
        with_document_key(docs.drop(*result_cols)),
        results,
        [DOCUMENT_KEY_COLUMN],
        "_passes",
    )
    joined = flagged.where("_passes").join(
        results.hint("merge"), DOCUMENT_KEY_COLUMN, how
    )
    if how == "left":
        joined = joined.unionByName(
            flagged.where("NOT _passes"), allowMissingColumns=True
        )
    return joined.select("row.*", *result_cols)


def with_text_results(
    docs: DataFrame, batch_fn: Callable[[pa.Array], pa.StructArray], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of text and add the columns defined by the DDL ``schema``.

    Only the text column is sent to Python workers, and no shuffle is needed.
    """
    result_schema = StructType.fromDDL(schema)

    def text_results(texts: pa.Array) -> pa.Array:
        return batch_fn(texts)

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for a filter on its output.
    text_udf = F.arrow_udf(text_results, result_schema).asNondeterministic()
    input_row = F.struct("*").alias("row")
    results = docs.drop(*result_schema.names).select(
        input_row, text_udf("text").alias("results")
    )
    return results.select("row.*", "results.*")


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    bulky: str | None = None,
) -> DataFrame:
    """Stream each partition through ``partition_fn`` as dicts, emitting size-bounded batches.

    ``bulky`` names the output column whose length is included in the batch size estimate.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in partition_fn(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        ):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + len(row.get(bulky) or b"")
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text in a batch, treating null as empty and replacing invalid UTF-8 bytes."""
    for raw in texts.fill_null("").cast(pa.large_binary()):
        yield raw.as_py().decode(errors="replace")


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows of deduplicated input by row hash, independent of partitioning."""
    sample_key = F.pmod(F.xxhash64(*df.columns), F.lit(max(df.count(), 1)))
    return (
        df.where(sample_key < 2 * size + 100)
        .orderBy(sample_key, *df.columns)
        .limit(size)
    )
