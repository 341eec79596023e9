"""Line-level deduplication: uses winnowing to remove spans that occur earlier in the corpus.

A span is eligible if it has at least ``min_lines`` lines or ``min_words`` words. Lines are compared
by 64-bit hash after trimming spaces, tabs and carriage returns; blank lines are ignored.

1. Winnowing (Schleimer et al., 2003): a window is an eligible span of at most ``min_lines`` lines,
   and its minimum line hash is a fingerprint. Identical spans select the same lines, so every
   duplicate span is guaranteed to share a fingerprint with its earlier occurrence.
2. Positions are joined on fingerprint, and fingerprints that occur only once are dropped.
3. Each remaining position is expanded in both directions into the windows that selected it. A
   window is a duplicate if an earlier window has the same hash. Only the earliest occurrence is
   looked up, so a line present in every document costs one row per document, not one per pair.
4. Overlapping duplicates are merged into spans of any length and removed from the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrail.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    join_document_results,
    document_key,
)
from studytrail.operators.ordering import top_per_group
from studytrail.operators.skew import with_group_stats
from studytrail.scratch import materialize

MIN_LINES = 3
MIN_WORDS = 50

_TRIM_CHARS = " \t\r"


def find_duplicate_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each ``document`` key with duplicate spans and its sorted, 0-based ``removed_lines``.

    A span is a duplicate if it occurs in an earlier document or earlier in the same document.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    hashed = materialize(
        docs.select(document_key(), _hashed_lines(min_words).alias("lines"))
    )
    anchors = hashed.select(
        DOCUMENT_KEY_COLUMN, F.inline(_fingerprints(min_lines, min_words))
    )
    matched = with_group_stats(
        anchors,
        ["fingerprint"],
        [F.count("*").alias("positions")],
        [DOCUMENT_KEY_COLUMN, "anchor"],
        lambda groups: groups.filter(F.col("positions") > 1),
    )
    anchors_by_doc = matched.groupBy(DOCUMENT_KEY_COLUMN).agg(
        F.collect_set("anchor").alias("anchors")
    )
    anchor_windows = F.transform(
        "anchors", lambda anchor: _anchored_windows(anchor, min_lines, min_words)
    )
    distinct_docs = top_per_group(
        hashed, [DOCUMENT_KEY_COLUMN], [F.col(DOCUMENT_KEY_COLUMN)], 1
    )
    windows = materialize(
        distinct_docs.join(anchors_by_doc, DOCUMENT_KEY_COLUMN).select(
            DOCUMENT_KEY_COLUMN, F.inline(F.flatten(anchor_windows))
        )
    )
    position = F.struct(DOCUMENT_KEY_COLUMN, "first_line")
    duplicates = with_group_stats(
        windows,
        ["extension"],
        [F.min(position).alias("earliest")],
        [DOCUMENT_KEY_COLUMN, "first_line"],
    ).filter(position > F.col("earliest"))
    duplicate_lines = F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
    return duplicates.groupBy(DOCUMENT_KEY_COLUMN).agg(
        F.sort_array(F.array_distinct(duplicate_lines)).alias("removed_lines")
    )


def remove_duplicate_spans(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add their line indices as ``removed_lines``.

    All rows are retained, even if their text becomes empty, and every line remains at least once in
    the corpus. Null text stays null. Duplicate rows are treated as one document and are not
    deduplicated against each other.
    """
    annotated = join_document_results(
        docs, find_duplicate_lines(docs, min_lines, min_words)
    )
    removed_lines = F.col("removed_lines")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # The one-element array makes Spark split the text once rather than once per line.
    deduplicated_text = F.transform(
        F.array(F.split("text", "\n")), join_remaining_lines
    )[0]
    return annotated.withColumns(
        {
            "text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
                deduplicated_text
            ),
            "removed_lines": F.coalesce(removed_lines, F.array()),
        }
    )


def _hashed_lines(min_words: int) -> Column:
    """Return ``number``, ``hash`` and ``words`` (capped at ``min_words``) per non-blank line."""

    def build_line_struct(line: Column, index: Column) -> Column:
        n_words = F.size(F.split(line, r"\s+", min_words))
        fields = (
            index.alias("number"),
            F.xxhash64(line).alias("hash"),
            n_words.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    return F.array_compact(F.transform(trimmed, build_line_struct))


def _fingerprints(min_lines: int, min_words: int) -> Column:
    """Return the ``fingerprint`` and ``anchor`` index of each line with a window's minimum hash."""

    def build_fingerprint(line: Column, anchor: Column) -> Column:
        fields = F.struct(line["hash"].alias("fingerprint"), anchor.alias("anchor"))
        return F.when(
            F.size(_anchored_windows(anchor, min_lines, min_words)) > 0, fields
        )

    return F.array_compact(F.transform("lines", build_fingerprint))


def _anchored_windows(anchor: Column, min_lines: int, min_words: int) -> Column:
    """Return the windows whose minimum line hash is at ``anchor``, taking the leftmost on ties."""

    def build_window(n_before: int, n_after: int) -> Column:
        lines = [
            F.get("lines", anchor + offset) for offset in range(-n_before, n_after + 1)
        ]
        hashes = [line["hash"] for line in lines]
        anchor_hash = lines[n_before]["hash"]
        is_valid = F.lit(True)
        for index, line_hash in enumerate(hashes):
            if index != n_before:
                is_valid &= (
                    line_hash > anchor_hash
                    if index < n_before
                    else line_hash >= anchor_hash
                )
        if len(lines) < min_lines:
            is_valid &= sum(line["words"] for line in lines) >= min_words
        fields = F.struct(
            F.xxhash64(*hashes).alias("extension"),
            lines[0]["number"].alias("first_line"),
            lines[-1]["number"].alias("last_line"),
        )
        return F.when(is_valid, fields)

    # Always allow two-line windows so that blank lines between duplicates are covered too.
    max_length = max(min_lines, 2)
    extents = [
        (before, after)
        for before in range(max_length)
        for after in range(max_length - before)
    ]
    return F.array_compact(F.array(*(build_window(*extent) for extent in extents)))
