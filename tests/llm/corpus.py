"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "document row results own member place position count _salt _range hash words lines label "
    "fingerprint component first n size slot shard score kept n_words removed_lines draw a.b"
).split()


def make_random_text(seed: int, n_words: int = 60, alphabet: str = "etaoinshr") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, texts: dict | list) -> DataFrame:
    """Build a DataFrame from an id-to-text dict, or from (id, text) pairs to allow duplicates."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame(rows, "doc_id bigint, text string")


LONG_TEXT = "\n".join(make_random_text(1000 + line, 100) for line in range(400))

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \n\t", "en", None),
    (None, make_random_text(1), "en", "web"),
    (None, make_random_text(2), None, "web"),
    (5, make_random_text(3), "en", "books"),
    (5, make_random_text(3), "en", "books"),
    (5, make_random_text(4), "en", "books"),
    (6, LONG_TEXT, "en", "web"),
    (7, "🙂 日本語 \0 İß", "ja", "web"),
    (-(2**63), "12 + 34", "en", ""),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and long texts, duplicates and conflicting column names."""
    extra_columns = [F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA)
        .select("*", *extra_columns)
        .coalesce(2)
    )


def make_empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA).coalesce(1)


def check_and_drop_extra_columns(
    df: DataFrame, overwritten: tuple[str, ...] = ()
) -> list[tuple]:
    """Assert the extra columns, except ``overwritten``, are unchanged; return the base columns."""
    rows = df.collect()
    for row in rows:
        assert {
            row[name] for name in CONFLICTING_COLUMN_NAMES if name not in overwritten
        } == {"own"}
    return [(row["doc_id"], row["text"], row["lang"], row["source"]) for row in rows]
