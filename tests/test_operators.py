"""Test skew-safe operators against brute-force results, using shuffle joins as they would at scale."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from studytrail.operators.components import connected_components
from studytrail.operators.hierarchy import build_ancestor_paths
from studytrail.operators.ordering import with_sort_rank
from studytrail.operators.pairs import blocked_self_join
from studytrail.operators.skew import salted_join, with_group_stats
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") < 2, "rare").when(F.col("id") >= 5, "hot")
    return spark.range(4000).withColumn("key", key)


def test_group_stats_distribute_hot_key_across_partitions(skewed):
    stats_df = with_group_stats(
        skewed, ["key"], [F.count("*").alias("n")], spread_by=["id"]
    )
    expected = [("rare", 2, 2), (None, 3, 3), ("hot", 3995, 3995)]
    assert_same_rows(stats_df.groupBy("key", "n").count(), expected)
    assert largest_partition_share(stats_df) < 0.6


def test_salted_join_matches_unsalted_join(spark, skewed):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("unused", 4)], ["key", "n"]
    )
    for how in ("inner", "left"):
        joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], how)
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
        assert largest_partition_share(joined_df) < 0.6


def test_sort_rank_is_global_across_range_partitions(spark):
    rng = random.Random(1)
    keys = [rng.choice([None, 50, rng.randrange(100)]) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    sorted_keys = sorted(keys, key=lambda key: (key is None, key))
    expected = [
        (row_id, key, sorted_keys.index(key) + 1) for row_id, key in enumerate(keys)
    ]
    assert_same_rows(with_sort_rank(df, ["key"], ["id"]), expected)


def test_blocked_self_join_emits_unique_pairs_in_balanced_partitions(spark):
    groups = {"large": range(60), "small": range(3), "single": range(1)}
    members = [(name, member) for name, group in groups.items() for member in group]
    pairs_df = blocked_self_join(
        spark.createDataFrame(members, ["name", "n"]), ["name"], "n", block_size=7
    )
    expected = [
        (name, *pair)
        for name, group in groups.items()
        for pair in combinations(group, 2)
    ]
    assert_same_rows(pairs_df.select("name", "a.n", "b.n"), expected)
    assert largest_partition_share(pairs_df) < 0.4


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:]))
    edges += [(1000, leaf) for leaf in range(900, 1100)]
    edges += [(rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(90)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edges)), expected)


def test_ancestor_paths_stop_at_roots_missing_parents_and_cycles(spark):
    rng = random.Random(3)
    parents = {node: rng.choice([None, *range(105)]) for node in range(100)}
    parents |= {node: node + 1 for node in range(200, 350)} | {350: 300}

    def traverse_ancestors(node):
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        if parent is None:
            return node, path, "rooted"
        return node, path, "cyclic" if parent in path else "orphaned"

    accounts_df = spark.createDataFrame(
        list(parents.items()), "id long, parent_account_id long"
    )
    assert_same_rows(
        build_ancestor_paths(accounts_df), map(traverse_ancestors, parents)
    )
