"""Reproducible shuffling of a corpus into shards, by a keyed permutation of global row numbers.

Every row gets a number from 0 that depends on the rows alone, not on files or partitions. A
Feistel network turns the numbers into a pseudorandom order: each round mixes one half of a
number's bits into the other, so the network can be run backwards. Numbers that land beyond the
last row are put through it again (cycle walking) until they don't. Where a row goes, and
which row stands at a given shard and slot, can thus be computed for one row without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.frames import cut_lineage
from rxmart.llm.hashing import mixed

SHARDS = 40
ROUNDS = 6
SEED = 17
ROW_BYTES = 16  # of a row beside its text
BUCKETS = 4096  # row numbers are running totals over these, and then inside each
FILE_ROWS = 100_000


def permuted(numbers: np.ndarray, count: int, seed: int = SEED, backwards: bool = False) -> np.ndarray:
    """Where the permutation of 0 to ``count`` - 1 moves each number; backwards, where each came from."""
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(8)))
    out = np.array(numbers, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        if backwards:
            for key in keys[::-1]:
                left, right = right ^ (mixed(left + key) & low), left
        else:
            for key in keys:
                left, right = right, left ^ (mixed(right + key) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, count: int, shards: int = SHARDS, seed: int = SEED) -> int:
    """Number of the row that stands at a slot of a shard, among ``count`` rows."""
    return int(permuted(np.array([slot * shards + shard]), count, seed, backwards=True)[0])


def _moved(number: Column, count: int, seed: int) -> Column:
    @F.pandas_udf("long")
    def move(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(permuted(batch.to_numpy(), count, seed))

    return move(number)


def numbered(rows: DataFrame) -> DataFrame:
    """The rows with a column ``number`` from 0, in an order that only their own values decide.

    Equal rows are counted before they are dealt out, so many copies of one row are no large group.
    """
    names = rows.columns
    counted = cut_lineage(rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
                          .withColumn("_key", F.xxhash64(*names)).withColumn("_bucket", F.pmod("_key", F.lit(BUCKETS))))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counted.groupBy("_bucket").agg(F.sum("_copies").alias("_total"))
               .select("_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("_bucket").orderBy("_key", *names).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_offset") + F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    return (counted.join(offsets, "_bucket").withColumn("_first", first)
            .select(*names, F.explode(F.sequence("_first", F.expr("_first + _copies - 1"))).alias("number")))


def dealt(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The rows with their ``shard`` and ``slot``; shards differ by one row at most, and slots have no gaps.

    All rows count, whatever is null in them. An empty table stays empty. The columns
    ``shard``, ``slot`` and ``number`` of the rows, if any, are replaced.
    """
    slim = rows.drop("shard", "slot", "number")
    numbers = cut_lineage(numbered(slim))
    moved = numbers.withColumn("_place", _moved(F.col("number"), numbers.count(), seed))
    return moved.select(*slim.columns, F.expr(f"CAST(_place % {shards} AS INT)").alias("shard"), F.expr(f"_place div {shards}").alias("slot"))


def document_places(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Shard and slot of every document, with a hash of its whole row, its size in bytes and its text's checksum."""
    text = F.coalesce("text", F.lit(""))
    slim = documents.select("doc_id", F.xxhash64(*documents.columns).alias("row_key"), F.octet_length(text).cast("long").alias("n_bytes"),
                            F.crc32(text).alias("text_crc32"))
    return dealt(slim, shards, seed)


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED, file_rows: int = FILE_ROWS) -> None:
    """Write the documents with all their columns as Parquet, one folder a shard, each file with neighbouring slots in order.

    Columns ``shard`` and ``slot`` of the documents, if any, are replaced.
    """
    places = document_places(documents, shards, seed).select(F.col("doc_id").alias("id"), F.col("row_key").alias("key"), "shard", "slot")
    # The document travels as one column, so none of its own columns can clash with these.
    whole = documents.select(F.struct("*").alias("document"), "doc_id", F.xxhash64(*documents.columns).alias("row_key")).dropDuplicates(["doc_id", "row_key"])
    placed = whole.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key")))
    own = [F.col("document").getField(c).alias(c) for c in documents.columns if c not in ("shard", "slot")]
    (placed.select(*own, "shard", "slot").repartition(F.col("shard"), F.expr(f"slot div {file_rows}"))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
