"""Tests for virtual-slot sharding: load balancing, data movement, versioning, and edge cases."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from studytrail.llm import queries
from studytrail.llm.sharding import (
    balance_slots,
    load_slot_map,
    rebalance,
    shard_manifest,
    with_shard,
    write_shards,
)
from tests.comparison import assert_same_rows, fetch_rows
from tests.landed_files import read_parquet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    check_and_drop_extra_columns,
)


def compute_imbalance_ratio(rows):
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += row.size
    return max(shard_bytes.values()) / min(shard_bytes.values())


def test_sample_shards_are_balanced_contiguously_numbered_and_colocate_duplicates(
    spark, sample_dir
):
    texts = dict(fetch_rows(sample_dir, "SELECT doc_id, encode(text) FROM documents"))
    rows = queries.shard_assignments(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert compute_imbalance_ratio(rows) < 1.01
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


@pytest.mark.parametrize("n_shards", [15, 16, 17])
def test_resharding_keeps_data_movement_near_minimum(n_shards):
    slot_bytes = np.random.default_rng(0).integers(1, 1000, 4096)
    before = balance_slots(np.arange(4096) % 16, slot_bytes, 16)
    after = balance_slots(before, slot_bytes, n_shards)
    shard_bytes = np.bincount(after, slot_bytes)
    assert (
        len(shard_bytes) == n_shards and shard_bytes.max() / shard_bytes.min() < 1.005
    )
    min_moved_fraction = abs(n_shards - 16) / max(n_shards, 16)
    assert (
        slot_bytes[before != after].sum() <= 1.1 * min_moved_fraction * slot_bytes.sum()
    )


def test_slot_map_versions_stay_readable_and_virtual_slots_are_stable(spark, tmp_path):
    docs_df = make_documents(spark, {n: make_random_text(n, 5) for n in range(800)})
    path = str(tmp_path)
    map_v1 = rebalance(docs_df, path, 3, n_slots=256)
    map_v2 = rebalance(docs_df, path, 4)
    assert (map_v1.version, map_v2.version) == (1, 2)
    assert (load_slot_map(spark, path, 1), load_slot_map(spark, path)) == (
        map_v1,
        map_v2,
    )
    assert load_slot_map(spark, path, 3) is None
    old_rows, new_rows = (
        with_shard(docs_df, slot_map).collect() for slot_map in (map_v1, map_v2)
    )
    assert [row.virtual_slot for row in old_rows] == [
        row.virtual_slot for row in new_rows
    ]
    assert (
        180 < sum(old.shard != new.shard for old, new in zip(old_rows, new_rows)) < 230
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_duplicate_group_is_split_and_written_in_manifest_order(spark, tmp_path):
    docs_df = make_documents(
        spark, {n: make_random_text(n if n % 3 else 0, 9) for n in range(3000)}
    )
    slot_map = rebalance(docs_df, f"{tmp_path}/map", 8)
    manifest = shard_manifest(docs_df, slot_map).orderBy("position").collect()
    assert len(slot_map.split_groups) == 1 and compute_imbalance_ratio(manifest) < 1.01
    write_shards(docs_df, slot_map, f"{tmp_path}/shards")
    written_ids = [
        row["doc_id"] for row in read_parquet(tmp_path / "shards" / "shard=5")
    ]
    assert written_ids == [row.doc_id for row in manifest if row.shard == 5]


def test_assigns_shard_to_every_edge_case_row(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    slot_map = rebalance(docs_df, str(tmp_path), 2)
    sharded_df = with_shard(docs_df, slot_map).filter("shard IN (0, 1)")
    assert_same_rows(
        check_and_drop_extra_columns(sharded_df, ("shard",)), EDGE_CASE_ROWS
    )
    manifest = shard_manifest(docs_df, slot_map).collect()
    assert len({(row.shard, row.position) for row in manifest}) == len(EDGE_CASE_ROWS)
    assert {(row.size, row.text_crc32) for row in manifest if row.doc_id in (1, 2)} == {
        (1, 0)
    }


def test_empty_input_returns_valid_slot_map(spark, tmp_path):
    slot_map = rebalance(make_empty_documents(spark), str(tmp_path), 4)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 1024)
    assert shard_manifest(make_empty_documents(spark), slot_map).collect() == []
    with pytest.raises(ValueError, match="n_shards"):
        rebalance(make_empty_documents(spark), str(tmp_path), 5000)
