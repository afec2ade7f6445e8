"""Near-duplicate embeddings: spherical k-means cells, and blocked cosine products inside them.

Every vector belongs to the cell of the centre it points to most, and visits each other cell
that could hold a partner: if y has a partner in cell c, then y.h - y.c is at most the
partners' distance times |c - h|, where h is y's own centre. So no link is lost at a border.
Equal vectors are compared once and count by their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.components import connected_components, local_components
from rxmart.llm.frames import cut_lineage

SAMPLE = 20_000  # vectors that the centres are fitted on
CELL = 4096  # distinct vectors per cell aimed at; smaller cells have more visitors than residents
MOST_CELLS = 1024
BLOCK = 2048  # rows of one matrix product
RESIDENTS, TOLD = 8192, 16384  # vectors of a cell that one task compares with each other at most, about


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Unit centres of at most ``cells`` cells, for unit vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)].copy()
    for _ in range(rounds):
        home = np.concatenate([(vectors[i:i + BLOCK] @ centres.T).argmax(axis=1) for i in range(0, len(vectors), BLOCK)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows scaled to length 1 in double precision; scaled by the largest part first, against overflow."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cell_visits(rows: DataFrame, centres: np.ndarray, similarity: float) -> DataFrame:
    """Rows (vec_id, copies, embedding) once per cell they live in or visit."""
    reach = math.sqrt(2 - 2 * similarity) + 1e-9
    gaps = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, 4 * BLOCK // len(centres))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                near = unit(part["embedding"]) @ centres.T
                home = near.argmax(axis=1)
                row, cell = np.nonzero(near.max(axis=1)[:, None] - near <= reach * gaps[home])
                out = part.iloc[row].reset_index(drop=True)
                out["cell"], out["home"] = cell, cell == home[row]
                yield out

    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.mapInPandas(visit, f"vec_id long, copies long, embedding {kind}, cell int, home boolean")


def compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of the rows that ask with the others: weighted counts, and edges that join them up."""
    ask = group[group["asks"]].reset_index(drop=True)
    told = group[~group["asks"]].reset_index(drop=True)
    empty = pd.DataFrame({"vec_id": [], "partner": [], "links": []}).astype("int64")
    if ask.empty or told.empty:
        return empty
    a, b = unit(ask["embedding"]), unit(told["embedding"])
    ask_ids, told_ids = ask["vec_id"].to_numpy(), told["vec_id"].to_numpy()
    nodes, place = np.unique(np.concatenate((ask_ids, told_ids)), return_inverse=True)
    links = np.zeros(len(ask), np.int64)
    root = np.arange(len(nodes))
    quick_a, quick_b = a.astype(np.float32), b.astype(np.float32).T.copy()
    slack = 1e-6 * a.shape[1]  # more than single precision can be off by
    for at in range(0, len(ask), 512):
        row, column = np.nonzero(quick_a[at:at + 512] @ quick_b >= similarity - slack)
        close = np.concatenate([np.einsum("ij,ij->i", a[row[i:i + BLOCK] + at], b[column[i:i + BLOCK]]) >= similarity
                                for i in range(0, len(row), BLOCK)] or [np.zeros(0, bool)])
        row, column = row[close], column[close]
        apart = ask_ids[row + at] != told_ids[column]
        row, column = row[apart] + at, column[apart]
        np.add.at(links, row, told["copies"].to_numpy()[column])
        root = local_components(np.concatenate((np.arange(len(nodes)), place[row])),
                                np.concatenate((root, place[len(ask) + column])), len(nodes))
    counted = pd.DataFrame({"vec_id": ask_ids, "partner": ask_ids, "links": links})[links > 0]
    joined = root != np.arange(len(nodes))
    edges = pd.DataFrame({"vec_id": nodes[joined], "partner": nodes[root[joined]], "links": 0})
    return pd.concat([counted, edges]).astype("int64") if len(counted) else empty


def near_duplicates(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Per vector: the number of others with at least this cosine, and the smallest id reachable over such links.

    ``vectors`` has vec_id and embedding. Vectors that are null, empty, zero or hold null or
    non-finite parts have no links. Vectors of another length than most are compared among
    themselves only.
    """
    rows = vectors.select("vec_id", "embedding")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = cut_lineage(rows.where(usable & F.col("vec_id").isNotNull()).groupBy("embedding")
                           .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                           .select("vec_id", "copies", "embedding"))
    found = None
    for width in [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]:
        same = distinct.where(F.size("embedding") == width)
        count = same.count()
        sample = same.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
        centres = spherical_kmeans(unit(sample["embedding"]), min(MOST_CELLS, 1 + count // CELL))
        part = _links(cell_visits(same, centres, similarity), similarity)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = cut_lineage(found)
    counts = found.where("links > 0").groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("vec_id <> partner").select(F.col("vec_id").alias("a"), F.col("partner").alias("b")))
    classes = (distinct.join(counts, "vec_id", "left")
               .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    return (rows.join(classes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _links(visits: DataFrame, similarity: float) -> DataFrame:
    """Compare each cell's residents with all its rows, both dealt out in blocks."""
    visits = cut_lineage(visits)
    sizes = visits.groupBy("cell").agg(F.ceil(F.count_if("home") / RESIDENTS).cast("int").alias("askers"),
                                       F.ceil(F.count("*") / TOLD).cast("int").alias("blocks"))
    split = (visits.join(sizes, "cell").where("askers > 0")
             .withColumn("asker", F.expr("cast(pmod(xxhash64(vec_id), askers) AS int)"))
             .withColumn("block", F.expr("cast(pmod(xxhash64(vec_id, 1), blocks) AS int)")))
    # Every block of residents asks every block of the cell.
    asking = split.where("home").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("asks", F.lit(True))
    told = split.withColumn("asker", F.explode(F.expr("sequence(0, askers - 1)"))).withColumn("asks", F.lit(False))
    dealt = asking.unionByName(told).select("cell", "asker", "block", "asks", "vec_id", "copies", "embedding")

    def links(group: pd.DataFrame) -> pd.DataFrame:
        return compare(group, similarity)

    return dealt.groupBy("cell", "asker", "block").applyInPandas(links, "vec_id long, partner long, links long")
