"""Connected components: of arrays inside a task, and of edge tables across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.frames import cut_lineage


def local_components(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """The smallest index that each of ``count`` nodes can reach over the edges left-right."""
    label = np.arange(count)
    while True:
        smaller = label.copy()
        np.minimum.at(smaller, left, label[right])
        np.minimum.at(smaller, right, label[left])
        np.minimum.at(smaller, label, smaller)
        smaller = smaller[smaller]
        if np.array_equal(smaller, label):
            return label
        label = smaller


def connected_components(edges: DataFrame, most_rounds: int = 50) -> DataFrame:
    """The smallest node that each node can reach, as (node, component), from edges (a, b).

    Alternates two steps that rewire edges towards smaller nodes until each node hangs on its
    component's smallest one: first every node's larger neighbours, then its smaller ones, move
    to the smallest neighbour. Both are a grouped minimum and a join, so no neighbourhood is
    ever gathered in one place. Nodes without edges don't appear.
    """
    edges = cut_lineage(_ordered(edges))
    before = None
    for _ in range(most_rounds):
        both = edges.union(edges.select("b", "a"))
        large = _ordered(_rewired(both.where("a <> b"), "b > a"))
        edges = cut_lineage(_ordered(_rewired(large, "true")))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        before = now
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges with the larger node as a and without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _rewired(edges: DataFrame, chosen: str) -> DataFrame:
    """Hang the chosen neighbours b of every a, and a itself, on the smallest of a and its neighbours."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = edges.where(chosen).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(smallest.select("a", F.col("root").alias("b")))
