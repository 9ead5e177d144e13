"""Test the generic operators against plain Python references, on skewed data with one hot key."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    greatest,
    lit,
    spark_partition_id,
)

from stockweave.operators import ranking
from stockweave.operators.baskets import find_frequent_pairs, find_similar_baskets
from stockweave.operators.components import connected_components
from stockweave.operators.joins import (
    anti_join,
    semi_join,
    left_join,
    bloom_prefilter,
    replicate_rows,
)
from stockweave.operators.quantiles import compute_exact_stats
from stockweave.operators.running import (
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from stockweave.operators.sessions import sessionize
from tests.comparing import collect_sorted_rows
from tests.tables import utc


def test_running_aggregates_carry_across_partitions(cluster):
    rng = Random(1)
    groups = {
        key: [rng.randint(-5, 50) for _ in range(size)]
        for key, size in {None: 200, "a": 1, "hot": 600, "z": 30}.items()
    }
    rows = [
        (key, index, value) for key in groups for index, value in enumerate(groups[key])
    ]
    result = with_running_aggregates(
        cluster.createDataFrame(
            rng.sample(rows, len(rows)), "key string, place int, value int"
        ),
        ["key"],
        ["place"],
        position=running_count(),
        total=running_sum("value"),
        highest=running_max("value"),
    )
    assert collect_sorted_rows(result, "key", "position", "total", "highest") == [
        (key, position, *aggregates)
        for key, values in groups.items()
        for position, aggregates in enumerate(
            zip(accumulate(values), accumulate(values, max)), 1
        )
    ]


def test_running_aggregates_split_hot_key_across_partitions(cluster):
    df = cluster.range(24_000).withColumn("key", greatest(col("id") - 12_000, lit(0)))
    numbered_df = with_running_aggregates(df, ["key"], ["id"], position=running_count())
    partition_sizes = (
        cluster.read.parquet(*numbered_df.inputFiles()).groupBy("_slice").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 24_000 / 4


@pytest.mark.parametrize(
    ("words", "most_rows"), [(1, 20_001), (64, 4_000), (2**19, 1_010)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_saturation(
    cluster, monkeypatch, words, most_rows
):
    monkeypatch.setattr("stockweave.operators.joins._FILTER_WORDS", words)
    df = cluster.range(-1, 20_000).selectExpr("id", "string(nullif(id, -1)) AS key")
    filtered_df = bloom_prefilter(df, df.filter("id < 1000"), "key")
    ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == df.columns and len(ids) <= most_rows
    assert sorted(n for n in ids if n < 1_000) == list(range(-1, 1_000))


def test_top_n_rows_truncates_ties_at_limit(cluster):
    df = cluster.createDataFrame(
        [("9",), ("10",), ("9",), ("10",), ("10",), ("1",)], "id string"
    )
    assert collect_sorted_rows(ranking.top_n_rows(df, "id", 3)) == [
        (1, "9"),
        (2, "9"),
        (3, "10"),
    ]


@pytest.mark.parametrize("spare_probes", [30, -10], ids=["enough", "too few"])
def test_top_n_rows_is_exact_regardless_of_estimated_cutoff(
    cluster, monkeypatch, spare_probes
):
    monkeypatch.setattr(ranking, "_SPARE_PROBES", spare_probes)
    top_df = ranking.top_n_rows(cluster.range(200_000), "id", 5_000)
    assert collect_sorted_rows(top_df) == [
        (position, 200_000 - position) for position in range(1, 5_001)
    ]


def test_replicate_rows_spreads_large_counts_across_tasks(cluster):
    counts_df = cluster.createDataFrame(
        [("hot", 100_001), ("rare", 1)], "key string, copies long"
    )
    replicated_df = replicate_rows(counts_df, "copies").withColumn(
        "task", spark_partition_id()
    )
    hot, rare = collect_sorted_rows(
        replicated_df.groupBy("key").agg(F.count("*"), count_distinct("task") > 1)
    )
    assert (hot, rare) == (("hot", 100_001, True), ("rare", 1, False))


def test_semi_and_anti_joins_do_not_match_null_keys_or_duplicate_rows(cluster):
    left_df = cluster.createDataFrame(
        [(1, "a"), (2, "b"), (3, None)], "id int, key string"
    )
    right_df = cluster.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_sorted_rows(semi_join(left_df, right_df, "key")) == [(1, "a")]
    assert collect_sorted_rows(anti_join(left_df, right_df, "key")) == [
        (2, "b"),
        (3, None),
    ]


def test_skew_join_optimization_applies_when_joining_to_own_aggregate(cluster):
    session = cluster.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }.items():
        session.conf.set(name, value)
    df = session.range(200_000).withColumn("key", expr("if(id % 10 = 0, id, 0)"))
    joined_df = (
        left_join(df, df.groupBy("key").count(), "key").groupBy().sum("id", "count")
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_session_continues_when_gap_equals_timeout(cluster):
    times = [
        utc(2024, 1, 1, 23, 59) + timedelta(seconds=s)
        for s in (0, 0, 60, 120, 180.000001)
    ]
    events = cluster.createDataFrame(
        [("k", time) for time in times], "key string, time timestamp"
    )
    assert collect_sorted_rows(
        sessionize(events, ["key"], "time", timedelta(seconds=60))
    ) == [
        ("k", times[0], times[3], 4),
        ("k", times[4], times[4], 1),
    ]


def test_quantiles_are_exact(cluster):
    rng = Random(2)
    values = [float(rng.randint(0, 300)) for _ in range(500)] + [7.0] * 250
    df = cluster.createDataFrame(
        [("k", value) for value in values], "key string, value double"
    )
    quantiles = {"lowest": 0.0, "median": 0.5, "p93": 0.93, "highest": 1.0}
    [(_, *stats)] = collect_sorted_rows(
        compute_exact_stats(df, ["key"], "value", quantiles)
    )
    expected = [
        len(values),
        np.mean(values),
        *np.quantile(values, list(quantiles.values())),
    ]
    assert stats == pytest.approx(expected)


@pytest.mark.parametrize("task_rows", [20, 10_000])
def test_connected_components_of_long_chain_star_and_pairs(cluster, task_rows):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, 1001 + n) for n in range(200)]
    pairs = [(2000 + 2 * n, 2001 + 2 * n) for n in range(30)]
    edges = cluster.createDataFrame(
        [*chain, *star, *pairs, (1, 0), (5000, 5000)], "a long, b long"
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges, task_rows)):
        nodes_by_component[component].append(node)
    expected = [list(range(151)), list(range(1000, 1201)), *map(list, pairs)]
    assert sorted(nodes_by_component.values()) == expected


@pytest.fixture(scope="module")
def baskets():
    """Return random baskets with a hot item, a few very large baskets, and exact and near duplicates."""
    rng = Random(3)
    itemsets = [{0, *rng.sample(range(60), rng.randint(1, 7))} for _ in range(90)]
    itemsets += [set(rng.sample(range(60), size)) for size in (60, 56, 50, 30)]
    itemsets += [{1, 2, 3, 4}] * 11 + [{1, 2, 3, 4, 5}] * 6 + [{8, 9}] * 2
    itemsets += [set(range(20, 32)) - {missing} for missing in range(20, 26)]
    return {f"b{number:03d}": items for number, items in enumerate(itemsets)}


def make_basket_items(cluster, baskets):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return cluster.createDataFrame(rows, "basket string, item int")


@pytest.mark.parametrize(("min_support", "tile_size"), [(3, 4), (5, 25)])
def test_frequent_pairs_match_brute_force(cluster, baskets, min_support, tile_size):
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    result = find_frequent_pairs(
        make_basket_items(cluster, baskets), min_support, tile_size
    )
    assert collect_sorted_rows(result, "item_a", "item_b", "together") == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_support
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_baskets_match_brute_force_jaccard(cluster, baskets, threshold):
    result = find_similar_baskets(
        make_basket_items(cluster, baskets), threshold, min_size=3, tile_size=3
    )
    assert collect_sorted_rows(result, "basket_a", "basket_b", "shared") == [
        (name_a, name_b, len(a & b))
        for (name_a, a), (name_b, b) in combinations(baskets.items(), 2)
        if min(len(a), len(b)) >= 3 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
