"""Connected components by randomized graph contraction.

Each node is merged into the node with the smallest hash among itself and its neighbours. This
shrinks any graph, including long chains, by a constant fraction in expectation, so the number of
iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from stockweave.operators.joins import left_join, skew_join
from stockweave.sources.scratch import Counted, materialize, materialize_counted


def connected_components(edges_df: DataFrame, task_rows: int) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by an edge (``a``, ``b``).

    The component label is an arbitrary member node. Once at most ``task_rows`` edges remain, they
    are resolved with union-find in a single task.
    """
    contractions = []
    edges, edge_count = _distinct_edges(edges_df)
    while edge_count > task_rows:
        leaders = materialize(_elect_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            joined = skew_join(
                edges, leaders.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, col("leader")).drop("leader")
        edges, edge_count = _distinct_edges(edges)

    labels = edges.coalesce(1).mapInPandas(
        _union_find, edges.toDF("node", "component").schema
    )
    for leaders in reversed(contractions):
        labels = left_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader"
        ).select("node", coalesce("component", "leader").alias("component"))
    return materialize(labels)


def _distinct_edges(edges: DataFrame) -> Counted:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize_counted(normalized.where(col("a") != col("b")).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("holder")
        )

    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    return symmetric_edges.groupBy("node").agg(
        F.min(least(hash_sort_key("node"), hash_sort_key("neighbour")))["holder"].alias(
            "leader"
        )
    )


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            parents[find_root(a)] = find_root(b)
    if parents:
        nodes = list(parents)
        yield pd.DataFrame(
            {"node": nodes, "component": [find_root(node) for node in nodes]}
        )
