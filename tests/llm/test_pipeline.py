"""Tests for the corpus pipeline: per-stage filtering of a synthetic corpus, and edge cases."""

import pytest

import corpus_pipeline
from studytrail.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    check_and_drop_extra_columns,
)

BENCHMARK_TEXT = make_random_text(1)


@pytest.fixture
def tables(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT), (None, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, tables):
    sources = ["hot"] * 108 + ["books"] * 12 + ["news"] * 12 + ["code"] * 12
    rows = [
        (n, make_random_text(100 + n, 300), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (200, "404 404", "en", "news"),
        (201, rows[0][1], "en", "news"),
        (202, rows[1][1].upper() + " end", "en", "news"),
        (
            203,
            f"{make_random_text(2, 900)} {BENCHMARK_TEXT} {make_random_text(3, 900)}",
            "en",
            "news",
        ),
    ]
    docs_df, removed_by_stage = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source"]
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, tables))
        removed_by_stage[name] = {
            row.doc_id
            for row in input_df.join(docs_df, "doc_id", "left_anti").collect()
        }
    removed_by_mixing = removed_by_stage.pop("source_mixing")
    # The "hot" source gets 16 of every 25 blocks, so it has contributed 18 by the time another
    # source cannot supply its fourth.
    assert len(removed_by_mixing) == 108 - 18 * 4 and max(removed_by_mixing) < 108
    assert removed_by_stage == {
        "language_id": {200},
        "near_dedup": {201, 202},
        "decontamination": {203},
        "sharding": set(),
    }
    assert {row.shard for row in docs_df.collect()} == set(range(16))


def test_pipeline_handles_edge_case_rows(spark, tables):
    make_edge_case_documents(spark).write.parquet(f"{tables}/documents.parquet")
    expected = {
        row
        for row in EDGE_CASE_ROWS
        if any(map(str.isalpha, row[1] or "")) and row[1] != BENCHMARK_TEXT
    }
    assert_same_rows(
        check_and_drop_extra_columns(corpus_pipeline.run(spark, tables), ("shard",)),
        expected,
    )


def test_empty_input_returns_empty_corpus(spark, tables):
    make_empty_documents(spark).write.parquet(f"{tables}/documents.parquet")
    result_df = corpus_pipeline.run(spark, tables)
    assert (
        result_df.columns[-2:] == ["virtual_slot", "shard"]
        and result_df.collect() == []
    )
