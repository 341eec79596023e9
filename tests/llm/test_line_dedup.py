"""Tests for duplicate span removal, checked against a brute-force reference."""

import random

import pytest

from studytrail.llm import queries
from studytrail.llm.line_dedup import remove_duplicate_spans
from tests.comparison import assert_same_rows, fetch_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    check_and_drop_extra_columns,
)


def remove_repeated_runs_reference(texts, min_lines=3, min_words=50):
    """Remove duplicate spans by checking every span of lines against all earlier spans."""
    seen_hashes, cleaned = set(), []
    for doc_id, text in sorted(texts):
        raw_lines = text.split("\n")
        lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(raw_lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for start in range(len(lines)):
            span_hash, n_words = (), 0
            for n_lines, (line_number, line) in enumerate(lines[start:], 1):
                span_hash = hash((span_hash, line))
                n_words = n_words + len(line.split())
                if span_hash in seen_hashes and (
                    n_lines >= min_lines or n_words >= min_words
                ):
                    removed.update(range(lines[start][0], line_number + 1))
                seen_hashes.add(span_hash)
        cleaned.append(
            (doc_id, "\n".join(x for i, x in enumerate(raw_lines) if i not in removed))
        )
    return cleaned


def run_line_dedup(spark, texts, **options):
    return remove_duplicate_spans(make_documents(spark, texts), **options).select(
        "doc_id", "text"
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 7), (5, 100), (1, 50)])
def test_matches_reference_on_random_corpora(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c d",
        "e f g",
        "h i j k",
        make_random_text(1, 7),
    ]
    texts = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 18)))) for n in range(150)
    ]
    actual_df = run_line_dedup(spark, texts, min_lines=min_lines, min_words=min_words)
    assert_same_rows(
        actual_df, remove_repeated_runs_reference(texts, min_lines, min_words)
    )


def test_matches_reference_on_sample_data(spark, sample_dir):
    texts = fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = remove_repeated_runs_reference(texts)
    assert len(texts) / 2 < len(set(texts) & set(expected)) < len(texts)
    actual_df = queries.deduplicated_lines(spark, sample_dir)
    assert_same_rows(actual_df.select("doc_id", "text"), expected)


def test_removes_duplicate_spans_of_at_least_three_lines_or_fifty_words(spark):
    at_limit = make_random_text(1, 50)
    below_limit = make_random_text(2, 49)
    texts = {
        1: f"a\nb\nc\n1\n{at_limit}\n2\n{below_limit}",
        2: f"a\nb\n3\n{at_limit}\n4\n{below_limit}",
        3: "5\na\n\nb\nc\n6\nz\nz\nz\nz\nz",
        4: LONG_TEXT,
        None: f"7\n{LONG_TEXT}",
    }
    expected = texts | {2: f"a\nb\n3\n4\n{below_limit}", 3: "5\n6\nz", None: "7"}
    assert_same_rows(run_line_dedup(spark, texts), expected.items())


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = remove_duplicate_spans(make_edge_case_documents(spark))
    assert_same_rows(
        check_and_drop_extra_columns(result_df, ("removed_lines",)), EDGE_CASE_ROWS
    )
    assert remove_duplicate_spans(make_empty_documents(spark)).collect() == []
