"""Exact Jaccard join of documents on word shingles, with a count-vector R-tree.

Texts with equal shingle sets are one node. Two sets that are similar enough must share
several of the first shingles of any common order, so only texts that share enough of these go
on. The order puts shingles that many texts have last, which keeps common passages from
connecting texts that are not alike. Texts that may share enough with each other form a family; a few
shingles in common don't join two, so families don't run together as a corpus grows. Families go to
tasks as a whole, large ones block against block. Inside, shingles are hashed into groups and a set becomes the point
of its group counts; an R-tree over the points bounds the overlap of two boxes by the sum of
the smaller coordinates, and only pairs that the bound lets through are compared shingle by
shingle. No link is missed and none is approximate; shingles and sets are told apart by 64-bit
hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.components import connected_components
from rxmart.llm.frames import cut_lineage
from rxmart.llm.hashing import mixed, shingles

WORDS = 5
PERCENT = 75
GROUPS = 256  # coordinates of a point
LEAF = 16
PASSES = 2  # of leaving out texts that share too little
FEW = 16  # texts with a shingle, up to which they are paired with each other
TASK_SHINGLES = 2_000_000  # compared with each other in one task
SAMPLE = 20_000  # texts that show which shingles are common; this only changes their order
COMMON, MOST_COMMON = 3, 200_000  # times in the sample, and how many are put last at most


def first_count(size: int, percent: int) -> int:
    """How many of a set's first shingles to look at, so that partners share an eighth of its size there."""
    return size - math.ceil(percent * size / 100) + math.ceil(size / 8)


def least_shared(size: str, percent: int) -> str:
    """SQL for the number of first shingles that a set of this size shares with any partner at least."""
    return f"ceil(ceil({size} * {percent} / 100) / 8)"


def set_id(tokens: np.ndarray) -> int:
    """One signed 64-bit id for a sorted set of hashes."""
    with np.errstate(over="ignore"):
        return int(mixed(np.array([mixed(tokens ^ np.uint64(len(tokens))).sum(dtype=np.uint64)]))[0].astype(np.int64))


def shingle_sets(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, number of distinct shingles and id of the shingle set of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in found], pa.int64()), pa.array([set_id(s) for s in found], pa.int64())],
                ["doc_id", "n_shingles", "node"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, n_shingles long, node long")


def common_shingles(documents: DataFrame, words: int, count: int) -> np.ndarray:
    """Sorted hashes of shingles that several of about SAMPLE different texts have."""
    one_in = max(1, count // SAMPLE)
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)
    found = (first_shingles(sample, words, 0, np.zeros(0, np.uint64)).groupBy("token").count()
             .where(F.col("count") >= COMMON).orderBy(F.desc("count"), "token").limit(MOST_COMMON).select("token").toPandas())
    return np.sort(found["token"].to_numpy(np.int64).view(np.uint64))


def first_shingles(documents: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Rows (token, node) of each text's first shingles: by hash, the common ones last.

    Copies within a batch count once. A percentage of 0 lists all shingles.
    """

    def list_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[int, np.ndarray] = {}
            for text in batch.column("text"):
                tokens = shingles(text.as_py(), words)
                if len(tokens):
                    node = set_id(tokens)
                    if len(common):
                        last = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
                        tokens = np.concatenate((tokens[~last], tokens[last]))
                    first[node] = tokens[:first_count(len(tokens), percent)]
            if first:
                nodes = np.repeat(np.fromiter(first, np.int64, len(first)), [len(t) for t in first.values()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(list(first.values())).view(np.int64)), pa.array(nodes)], ["token", "node"])

    return documents.select("text").mapInArrow(list_first, "token long, node long")


def shared_by_several(rows: DataFrame) -> DataFrame:
    """Distinct (token, node) of tokens that more than one node has, with the token's smallest node as pivot."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = np.zeros(1, np.int64)  # the running token's smallest node, and whether it has been returned
        token, told = None, False
        last = None
        for batch in batches:
            tokens, nodes = batch.column("token").to_numpy(), batch.column("node").to_numpy()
            if not len(tokens):
                continue
            fresh = np.concatenate(([token != tokens[0] or last != nodes[0]], (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])))
            last = nodes[-1]
            end_token = tokens[-1]
            tokens, nodes = tokens[fresh], nodes[fresh]
            if not len(tokens):
                continue
            new = np.concatenate(([token is None or tokens[0] != token], tokens[1:] != tokens[:-1]))
            start = np.maximum.accumulate(np.where(new, np.arange(len(tokens)), -1))
            pivots = np.where(start < 0, pivot[0], nodes[start])
            later = ~new  # a second or later node of its token; its pivot is due with the first of these
            second = later & np.concatenate(([not told and not new[0]], new[:-1]))
            out = [(tokens[later], nodes[later], pivots[later]), (tokens[second], pivots[second], pivots[second])]
            told = bool(later[-1])
            token, pivot = end_token, pivots[-1:].copy()
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["token", "node", "pivot"])

    return rows.repartition("token").sortWithinPartitions("token", "node").mapInArrow(runs, "token long, node long, pivot long")


def likely_links(shared: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect every two nodes which may share enough first shingles to be similar.

    ``shared`` has distinct (token, node), ``sizes`` has node and n_shingles. Shingles of few nodes are
    counted pair by pair; frequent ones count as shared wherever both nodes have some. Two nodes
    without a rare shingle in common must share enough frequent ones, so they meet in one even if each
    leaves out its most frequent ones, all but one of the number that they must share.
    """
    shared = cut_lineage(shared)
    counted = cut_lineage(shared.join(shared.groupBy("token").agg(F.count("*").alias("holders")), "token"))
    rare, frequent = counted.where(F.col("holders") <= FEW), counted.where(F.col("holders") > FEW)
    known = cut_lineage(sizes.join(frequent.groupBy("node").agg(F.count("*").alias("frequent")), "node", "left").selectExpr(
        "node", "n_shingles AS size", f"{least_shared('n_shingles', percent)} AS needed", "coalesce(frequent, 0) AS frequent"))
    one, other = (known.select(*[F.col(c).alias(f"{c}_{side}") for c in known.columns]) for side in "ab")
    pairs = (rare.select("token", F.col("node").alias("node_a")).join(rare.select("token", F.col("node").alias("node_b")), "token")
             .where("node_a < node_b").groupBy("node_a", "node_b").agg(F.count("*").alias("rare")))
    near = (pairs.join(one, "node_a").join(other, "node_b")
            .where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
            .where("rare + least(frequent_a, frequent_b) >= greatest(needed_a, needed_b)"))
    rarest_first = Window.partitionBy("node").orderBy("holders", "token")
    first = (frequent.join(known.where("frequent >= needed"), "node").withColumn("place", F.row_number().over(rarest_first))
             .where("place <= frequent - needed + 1"))
    meeting = shared_by_several(first.select("token", "node")).where("node <> pivot")
    return near.selectExpr("node_a AS a", "node_b AS b").union(meeting.selectExpr("node AS a", "pivot AS b"))


@dataclass
class Box:
    """An R-tree node: the largest count per group, the range of set sizes, and its rows or halves."""

    most: np.ndarray
    smallest: int
    largest: int
    rows: np.ndarray
    halves: tuple[Box, Box] | None = None


def build_tree(points: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> Box:
    """Split the rows in halves until LEAF are left: by size while sizes differ much, then along the widest coordinate."""
    own = points[rows]
    box = Box(own.max(axis=0), int(sizes[rows].min()), int(sizes[rows].max()), rows)
    if len(rows) > LEAF:
        values = sizes[rows] if box.largest > 1.3 * box.smallest else own[:, int(np.ptp(own, axis=0).argmax())]
        order = rows[np.argsort(values, kind="stable")]
        box.halves = build_tree(points, sizes, order[:len(order) // 2]), build_tree(points, sizes, order[len(order) // 2:])
    return box


def similar_links(sets: list[np.ndarray], part: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar sets; with two parts, only links between the parts are looked for.

    Pairs that earlier links already connect are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s >> np.uint64(8)).astype(np.int64) % GROUPS, minlength=GROUPS) for s in sets]).astype(np.int32)
    root = list(range(len(sets)))
    links = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def could_match(overlap: np.ndarray | int, total: np.ndarray | int) -> np.ndarray | bool:
        return (100 + percent) * overlap >= percent * total  # overlap >= percent of the union

    def join(a: Box, b: Box) -> None:
        if 100 * a.largest < percent * b.smallest or 100 * b.largest < percent * a.smallest:
            return
        if not could_match(int(np.minimum(a.most, b.most).sum()), a.smallest + b.smallest):
            return
        if a.halves and (not b.halves or len(a.rows) >= len(b.rows)):
            if a is b:
                join(a.halves[0], a.halves[0])
                join(a.halves[1], a.halves[1])
                join(*a.halves)
            else:
                join(a.halves[0], b)
                join(a.halves[1], b)
        elif b.halves:
            join(a, b.halves[0])
            join(a, b.halves[1])
        else:
            bound = np.minimum(points[a.rows][:, None], points[b.rows][None]).sum(axis=2)
            for i, j in np.argwhere(could_match(bound, sizes[a.rows][:, None] + sizes[b.rows][None])):
                compare(int(a.rows[i]), int(b.rows[j]))

    def compare(i: int, j: int) -> None:
        one, other = find(i), find(j)
        if one != other:
            both = np.concatenate((sets[i], sets[j]))
            both.sort()
            if could_match(int((both[1:] == both[:-1]).sum()), len(both)):
                root[max(one, other)] = min(one, other)
                links.append((i, j))

    sides = [np.flatnonzero(part == p) for p in np.unique(part)]
    trees = [build_tree(points, sizes, rows) for rows in sides]
    if trees:
        join(trees[0], trees[-1])
    return links


def similar_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: its number of distinct shingles, and the smallest doc_id reachable over links.

    Two texts link when their common shingles are at least ``percent`` of all their shingles.
    Rows without words link with nothing. ``documents`` has doc_id and text; a null doc_id is
    never the smallest.
    """
    sets = cut_lineage(shingle_sets(documents, words))
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    common = common_shingles(documents, words, sets.count())
    several = cut_lineage(shared_by_several(first_shingles(documents, words, percent, common)).select("token", "node"))
    shared = several
    survivors = nodes
    for _ in range(PASSES):  # who shares enough with whoever is left
        enough = (shared.groupBy("node").agg(F.count("*").alias("shared")).join(survivors, "node")
                  .where(f"shared >= {least_shared('n_shingles', percent)}"))
        survivors = cut_lineage(enough.select("node", "doc_id", "n_shingles"))
        shared = shared_by_several(several.join(survivors.select("node"), "node", "left_semi").select("token", "node"))
    families = connected_components(likely_links(shared.select("token", "node"), survivors, percent))
    links = _links_in_families(documents, survivors.join(families, "node"), words, percent)
    found = connected_components(links)
    named = found.join(nodes, "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = (nodes.select("node", "doc_id").join(found, "node", "left").join(smallest, "component", "left")
               .select("node", F.coalesce("component_id", "doc_id").alias("component_id")))
    return (sets.join(classes, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def one_per_group(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without near-copies: of each group of similar texts the one with the smallest doc_id.

    Rows without an id stay, and so do texts without words; exact repeats of a row count once.
    Different texts under one doc_id are different documents.
    """
    key = F.xxhash64("text").alias("text_key")
    named = documents.select(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", key)).alias("doc_id"), "text")
    groups = cut_lineage(similar_groups(named, words, percent))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id.doc_id").alias("id"), F.col("doc_id.text_key").alias("copy_key"))
    repeated = groups.groupBy(F.col("doc_id.doc_id").alias("id")).count().where("count > 1").select("id")
    # The document travels as one column, so none of its own columns can clash with these.
    whole = documents.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("id"))
    # Only the few ids that occur again are looked at text by text; all other texts stay where they are.
    once = whole.join(copies.select("id").union(repeated).distinct(), same, "left_anti")
    again = (whole.join(repeated, same, "left_semi")
             .select("document", F.col("document.doc_id").alias("doc_id"), F.xxhash64("document.text").alias("text_key"))
             .join(copies, same & (F.col("text_key") == F.col("copy_key")), "left_anti")
             .dropDuplicates(["doc_id", "text_key"]).select("document"))
    return once.union(again).select("document.*")


def _links_in_families(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the nodes of each family. ``members`` has node, doc_id, n_shingles and component."""
    members = cut_lineage(members)
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    pools = 1 + total // TASK_SHINGLES
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("parts"))
    # Small families share a task; a large one is split, and every part meets every other.
    placed = (members.join(sizes, "component")
              .withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) AS int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .selectExpr("node", "doc_id AS id", "part", "parts > 1 AS large",
                          f"if(parts > 1, component, pmod(xxhash64(component), {pools})) AS pool",
                          "least(part, other) AS low", "greatest(part, other) AS high"))
    texts = documents.select("doc_id", "text").join(placed, F.col("doc_id").eqNullSafe(F.col("id")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets, rows = [], {}
        for place, (node, text) in enumerate(zip(group["node"], group["text"])):
            tokens = shingles(text, words)
            if node not in rows and set_id(tokens) == node:  # another text may stand under the same doc_id
                rows[node] = place
                sets.append(tokens)
        own = group.iloc[list(rows.values())]
        names = own["node"].to_numpy()
        links = similar_links(sets, own["part"].to_numpy(), percent) if len(sets) > 1 else []
        return pd.DataFrame([(names[i], names[j]) for i, j in links], columns=["a", "b"]).astype("int64")

    return (texts.select("large", "pool", "low", "high", "node", "part", "text")
            .groupBy("large", "pool", "low", "high").applyInPandas(compare, "a long, b long"))
