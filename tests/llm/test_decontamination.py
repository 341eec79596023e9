"""Tests for shingle containment search, checked against a brute-force reference."""

import random
import re

import pytest
from pyspark.sql import functions as F

from studytrail.llm import queries
from studytrail.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    with_contamination,
)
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

ITEMS_SCHEMA = "item_id bigint, text string"


def find_leaks_reference(texts, items):
    def extract_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower().replace("ß", "ss"))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingles_by_item = {item_id: extract_shingles(text) for item_id, text in items}
    return [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in texts
        )
        for item_id, item_shingles in shingles_by_item.items()
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]


def select_leak_columns(leaks):
    return leaks.select("document.doc_id", "item_id", "n_shingles", "n_shared")


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_broadcast_hashes", [0, 10**6])
def test_finds_all_matches_near_threshold(spark, max_broadcast_hashes):
    rng = random.Random(1)
    boilerplate = "which of the following is true"
    items = [
        (size, f"{boilerplate} {make_random_text(size, size)}")
        for size in (3, 8, 14, 15, 31, 63, 200)
    ]
    texts = []
    for doc_id in range(600):
        words = rng.choice(items)[1].split()
        words = words[rng.randint(0, len(words) // 6) :]
        if doc_id % 2:
            words[rng.randrange(len(words))] = "changed"
        texts.append(
            (
                doc_id,
                " ".join([make_random_text(-doc_id, 20, "xyz"), *words, boilerplate]),
            )
        )
    expected = find_leaks_reference(texts, items)
    assert 200 < len(expected) < 500 and any(
        5 * n_shared == 4 * n for *_, n, n_shared in expected
    )
    docs = make_documents(spark, texts)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    leaks = find_contamination(
        docs, benchmark, max_broadcast_hashes=max_broadcast_hashes
    )
    assert_same_rows(select_leak_columns(leaks), expected)


def test_sample_data_matches_brute_force_without_python_udfs(spark, sample_dir, capsys):
    texts = fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    contaminated_ids = {
        row[0]
        for row in find_leaks_reference(texts, fetch_rows(sample_dir, "FROM benchmark"))
    }
    flagged_df = queries.benchmark_contamination(spark, sample_dir)
    expected = [(doc_id, doc_id in contaminated_ids) for doc_id, _ in texts]
    assert contaminated_ids
    assert_same_rows(flagged_df.select("doc_id", "contaminated"), expected)
    flagged_df.explain()
    assert not re.search("Python|Pandas|Arrow|NestedLoop", capsys.readouterr().out)


def test_handles_short_edge_case_and_reformatted_items(spark):
    items = [
        (1, "Große Frage drei"),
        (1, "Große Frage drei"),
        (None, "a b c d e f"),
        (2, "a b"),
    ]
    items += [(3, None), (4, "?!"), (5, LONG_TEXT[-80:].partition(" ")[2])]
    texts = {
        1: "GROSSE,\nfrage: DREI!",
        2: "große frage",
        3: "a-b-c-d-e-f",
        4: LONG_TEXT,
        5: None,
    }
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA).withColumn(
        "words", F.lit("own")
    )
    leaks = find_contamination(make_documents(spark, texts), benchmark)
    assert_same_rows(
        leaks.select("document.doc_id", "item_id"), [(1, 1), (3, None), (4, 5)]
    )


def test_rows_with_duplicate_or_null_ids_are_flagged_independently(spark):
    docs = make_edge_case_documents(spark)
    leaks = find_contamination(
        docs,
        spark.createDataFrame(
            [(1, make_random_text(1)), (2, make_random_text(3))], ITEMS_SCHEMA
        ),
    )
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (make_random_text(1), make_random_text(3))
    ]
    assert_same_rows(
        check_and_drop_extra_columns(drop_contaminated(docs, leaks)), clean_rows
    )
    flagged_df = with_contamination(docs, leaks)
    assert_same_rows(
        check_and_drop_extra_columns(
            flagged_df.where("NOT contaminated AND n_items = 0")
        ),
        clean_rows,
    )


def test_empty_tables_have_no_contamination(spark):
    benchmark = spark.createDataFrame([(1, make_random_text(1))], ITEMS_SCHEMA)
    assert find_contamination(make_empty_documents(spark), benchmark).collect() == []
    assert (
        find_contamination(
            make_edge_case_documents(spark), benchmark.limit(0)
        ).collect()
        == []
    )
