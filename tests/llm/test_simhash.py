"""Tests for SimHash near-duplicate clustering, checked against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from studytrail.llm import queries, simhash
from studytrail.llm.vantage_tree import candidates
from tests.comparison import assert_same_rows, fetch_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    check_and_drop_extra_columns,
)


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle), seed=42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_components_reference(fingerprints):
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 3:
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return component_ids


def make_clustered_fingerprints(seed):
    """Generate fingerprints by random walks, plus a dense cluster that shares its upper 32 bits."""
    rng = random.Random(seed)
    fingerprints = set(range(64))
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(25):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                fingerprint ^= 1 << bit
            fingerprints.add(fingerprint)
    return np.array(sorted(fingerprints), np.uint64)


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \r\n",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "Ä b c\x0bd\x1ce",
        "x " * 9,
    ]
    texts += [make_random_text(1), make_random_text(2, 70_000)]
    rows = simhash.with_fingerprint(
        make_documents(spark, dict(enumerate(texts)))
    ).collect()
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(3, 20), (4, 10_000), (1, 100)]
)
def test_finds_each_near_duplicate_pair_exactly_once(spark, max_distance, shard_size):
    fingerprints = make_clustered_fingerprints(max_distance).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        zip([*fingerprints, *fingerprints[:9], None]), "fingerprint bigint"
    )
    distances = (
        (a, b, ((a ^ b) % 2**64).bit_count())
        for a, b in combinations(sorted(fingerprints), 2)
    )
    actual_pairs = simhash.find_near_duplicate_pairs(
        fingerprints_df, max_distance, shard_size
    ).collect()
    assert_same_rows(
        [(*sorted(pair), distance) for *pair, distance in actual_pairs],
        [pair for pair in distances if pair[2] <= max_distance],
    )


def test_vantage_point_tree_prunes_nearly_all_comparisons():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    n_comparisons = sum(
        len(block) for block, _ in candidates(fingerprints, fingerprints, 2**32 - 1, 1)
    )
    assert n_comparisons < len(fingerprints) ** 2 / 200


def test_clusters_match_reference_on_sample_data(spark, sample_dir):
    texts = fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    component_ids = find_components_reference(fingerprints)
    assert len(set(component_ids.values())) < len(texts)
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir).drop("component_size"),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_clusters_transitive_matches_and_exact_duplicates_across_shards(spark):
    words = make_random_text(7, 900).split()
    texts = {
        900 - offset: " ".join(words[offset : offset + 700]) for offset in range(200)
    }
    texts |= {1000 + i: texts[800] for i in range(100)}
    component_ids = find_components_reference(
        {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    )
    clusters_df = simhash.cluster_near_duplicates(
        make_documents(spark, texts), shard_size=4
    )
    assert_same_rows(
        clusters_df.select("doc_id", "component_id"), component_ids.items()
    )


def test_keeps_one_row_per_edge_case_cluster(spark):
    deduplicated_df = simhash.drop_near_duplicates(make_edge_case_documents(spark))
    assert_same_rows(
        check_and_drop_extra_columns(deduplicated_df),
        {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3)},
    )


def test_component_id_is_null_only_when_all_doc_ids_are_null(spark):
    docs_df = make_documents(
        spark,
        [(None, "a b c"), (9, "A B C"), (9, "A B C"), (None, make_random_text(1))],
    )
    clusters_df = simhash.cluster_near_duplicates(docs_df).drop("fingerprint")
    assert_same_rows(clusters_df, [(None, 9, 3), (9, 9, 3), (9, 9, 3), (None, None, 1)])


def test_empty_input_returns_no_clusters(spark):
    assert simhash.cluster_near_duplicates(make_empty_documents(spark)).collect() == []
