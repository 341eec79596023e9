"""Detects benchmark contamination with MinHash containment search, using only Spark built-ins.

A document contains an item if it includes at least a given fraction of the item's distinct word
shingles. Jaccard similarity is unsuitable because it is near zero for a short item in a long
document. The search has three steps:

1. Bucket items by size, in powers of two. An item's MinHash signature is its ``k`` smallest shingle
   hashes. Each bucket derives ``k`` and its required number of matches from the maximum number of
   missing shingles allowed for its largest item, so there are no false negatives.
2. Build each document's signature from its shingle hashes up to the maximum hash in any item
   signature. Documents that match enough of an item's signature become candidates.
3. Verify candidates by counting exact string matches of the item's shingles. A fixed-size Bloom
   filter selects candidates at scan time to avoid shuffling the other documents.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrail.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    join_document_results,
    document_key,
    with_document_key,
)
from studytrail.operators.ordering import with_position
from studytrail.operators.sieve import apply_bloom_filter, with_bloom_filter_flag
from studytrail.operators.skew import salted_join, with_group_stats
from studytrail.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MIN_ITEM_WORDS = 3

# Broadcast up to this many hashes (16 MB of keys); use a shuffle join for larger sets.
MAX_BROADCAST_HASHES = 2_000_000

# Signature matches required in the worst case, where every allowed miss falls in the signature.
_MIN_SIGNATURE_MATCHES = 3


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    min_item_words: int = MIN_ITEM_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return (``document``, ``item_id``) matches with ``containment = n_shared / n_shingles``.

    ``items`` are keyed by ``item_id`` and ``text`` together. An item shorter than one shingle must
    match in full. Items with fewer than ``min_item_words`` words are too short to indicate
    contamination and are ignored. Null text has no words. Duplicate rows in either input produce a
    single output row.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    threshold = Fraction(str(min_containment)).limit_denominator(1_000_000)
    index = materialize(
        _build_shingle_index(items, shingle_words, threshold, min_item_words)
    )
    signatures = index.filter("in_signature")
    width_stats = index.groupBy("width").agg(
        F.count("*").alias("n"),
        F.max(F.when(F.col("in_signature"), F.col("hash"))).alias("top"),
    )
    summary = width_stats.collect()
    widths = [row.width for row in summary] or [shingle_words]
    can_broadcast = sum(row.n for row in summary) <= max_broadcast_hashes

    def filter_by_hash(shingles: DataFrame, lookup: DataFrame) -> DataFrame:
        hashes = lookup.select("hash")
        return shingles.join(
            F.broadcast(hashes) if can_broadcast else hashes, "hash", "left_semi"
        )

    texts = docs.select(document_key(), "text")
    max_hash = max((row.top for row in summary), default=0)
    sketches = (
        _extract_shingles(texts, widths)
        .select(DOCUMENT_KEY_COLUMN, "hash")
        .filter(F.col("hash") <= max_hash)
    )
    hash_matches = materialize(filter_by_hash(sketches, signatures).distinct())
    candidates = materialize(
        salted_join(
            hash_matches,
            signatures.select("hash", "item", "required"),
            ["hash"],
            [DOCUMENT_KEY_COLUMN],
        )
        .groupBy(DOCUMENT_KEY_COLUMN, "item", "required")
        .count()
        .filter(F.col("count") >= F.col("required"))
        .select(DOCUMENT_KEY_COLUMN, "item")
    )

    candidate_docs = apply_bloom_filter(texts, candidates, [DOCUMENT_KEY_COLUMN]).join(
        candidates, DOCUMENT_KEY_COLUMN, "left_semi"
    )
    doc_shingles = filter_by_hash(
        _extract_shingles(candidate_docs, widths), index
    ).select(DOCUMENT_KEY_COLUMN, "shingle")
    item_shingles = index.select("item", "n_shingles", "shingle")
    return (
        salted_join(candidates, item_shingles, ["item"], [DOCUMENT_KEY_COLUMN])
        .join(doc_shingles, [DOCUMENT_KEY_COLUMN, "shingle"], "left_semi")
        .groupBy(DOCUMENT_KEY_COLUMN, "item", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .filter(
            F.col("n_shingles") - F.col("n_shared")
            <= _max_missing_shingles(F.col("n_shingles"), threshold)
        )
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .select(
            DOCUMENT_KEY_COLUMN, "item.item_id", "n_shingles", "n_shared", "containment"
        )
    )


def with_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items`` and the maximum ``containment``, if any."""
    match_stats = matches.groupBy(DOCUMENT_KEY_COLUMN).agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
    )
    return join_document_results(docs, match_stats).withColumns(
        {
            "contaminated": F.isnotnull("contaminated"),
            "n_items": F.zeroifnull("n_items"),
        }
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents matched by ``find_contamination``, leaving the other rows unchanged.

    Rows ruled out by a Bloom filter of the contaminated keys bypass the join, since a second scan
    is cheaper than shuffling the corpus.
    """
    contaminated_keys = materialize(matches.select(DOCUMENT_KEY_COLUMN).distinct())
    flagged = with_bloom_filter_flag(
        with_document_key(docs), contaminated_keys, [DOCUMENT_KEY_COLUMN], "suspect"
    )
    false_positives = flagged.filter("suspect").join(
        contaminated_keys, DOCUMENT_KEY_COLUMN, "left_anti"
    )
    return flagged.filter("NOT suspect").unionByName(false_positives).select("row.*")


def _build_shingle_index(
    items: DataFrame, shingle_words: int, threshold: Fraction, min_words: int
) -> DataFrame:
    """Build an index of each item's distinct shingles, flagging those in its signature."""
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    tokenized = items.select(item_key.alias("item"), _tokenize_words().alias("words"))
    width = F.least(F.size("words"), F.lit(shingle_words))
    shingles = (
        tokenized.filter(F.size("words") >= max(min_words, 1))
        .select("*", width.alias("width"), F.explode(_starts(width)).alias("start"))
        .withColumn(
            "shingle", F.array_join(F.slice("words", F.col("start") + 1, "width"), " ")
        )
        .select("item", "width", "shingle", F.xxhash64("shingle").alias("hash"))
        .distinct()
    )
    shingles = with_group_stats(
        shingles, ["item"], [F.count("*").alias("n_shingles")], ["hash"]
    )
    shingles = with_group_stats(
        shingles, ["hash"], [(F.count("*") > 1).alias("stock")], ["item"]
    )
    # Rank shared boilerplate last, or each occurrence would match every item that contains it.
    ranked = with_position(materialize(shingles), ["item"], ["stock", "hash"])
    bucket_upper_bound = F.pow(F.lit(2), F.ceil(F.log2("n_shingles"))).cast("bigint")
    max_missing = _max_missing_shingles(bucket_upper_bound, threshold)
    signature_size = F.least(max_missing + _MIN_SIGNATURE_MATCHES, F.col("n_shingles"))
    return ranked.withColumns(
        {
            "in_signature": F.col("position") < signature_size,
            "required": signature_size - max_missing,
        }
    )


def _extract_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Extract each ``shingle`` of the given widths and its ``hash`` in one scan, using codegen."""
    width, start = F.col("width"), F.col("start")
    words = (F.when(width > i, F.get("words", start + i)) for i in range(max(widths)))
    return (
        texts.select(DOCUMENT_KEY_COLUMN, _tokenize_words().alias("words"))
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn("start", F.explode(_starts(width)))
        .select(DOCUMENT_KEY_COLUMN, F.concat_ws(" ", *words).alias("shingle"))
        .withColumn("hash", F.xxhash64("shingle"))
    )


def _tokenize_words() -> Column:
    # The German sharp s uppercases to "SS", so both spellings must compare equal.
    casefolded = F.replace(F.lower("text"), F.lit("ß"), F.lit("ss"))
    return F.regexp_extract_all(casefolded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _starts(width: Column) -> Column:
    return F.when(
        F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width)
    )


def _max_missing_shingles(n_shingles: Column, threshold: Fraction) -> Column:
    """Return how many shingles a match may miss, using integer math to avoid rounding errors."""
    return F.call_function(
        "div",
        n_shingles * (threshold.denominator - threshold.numerator),
        F.lit(threshold.denominator),
    )
