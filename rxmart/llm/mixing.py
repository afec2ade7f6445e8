"""Mixing sources of documents to target weights, in fixed-length blocks of words.

The words of each source, document after document, are packed into blocks of a fixed length.
A plan gives every output shard a multinomial draw of how many slots each source gets, from
what its quota still leaves, so the whole mix meets the targets; a source's last slot takes only
the words that its target still lacks. A source's n-th slot takes the block that a pseudorandom permutation of its block numbers puts there; each pass over the
source has its own permutation, so no block repeats before all others were used. Joining slots
and documents by block number gives the text. No step needs all rows of a source in one place.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.frames import cut_lineage

BLOCK = 128  # words
SHARDS = 64
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BUCKET = 256  # documents whose places are summed up together
WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 4096  # slots listed from one row


def word_count(text: Column) -> Column:
    """Number of words, the runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> list[float]:
    """Words each source should give, all sizes together shared out by repeating weights.

    A source stops at ``most`` times its size; what is above goes to the others by weight,
    until none is above.
    """
    weight = [float(weights[i % len(weights)]) for i in range(len(sizes))]
    target = [0.0] * len(sizes)
    free, left = {i for i, size in enumerate(sizes) if size}, float(sum(sizes))
    while free:
        share = left / sum(weight[i] for i in free)
        full = {i for i in free if share * weight[i] > most * sizes[i]}
        for i in full or free:
            target[i] = float(most * sizes[i]) if full else share * weight[i]
        if not full:
            break
        free -= full
        left = float(sum(sizes)) - sum(target[i] for i in range(len(sizes)) if i not in free)
    return target


@dataclass(frozen=True)
class Source:
    """One source's share in the plan. ``number`` is its place in code point order, null last."""

    number: int
    name: str | None
    size: int
    target: float
    blocks: int
    slots: int
    last: int  # words that the last slot takes
    passes: tuple[tuple[int, int], ...]  # step and shift of each pass's permutation of the blocks


def slots_for(words: int, size: int, block: int, passes: Sequence[tuple[int, int]]) -> tuple[int, int]:
    """How many slots take ``words`` words from a source, and how many words the last slot takes.

    The source's last block may be short; where the last pass reaches it, one more slot may be due.
    """
    blocks = math.ceil(size / block)
    turn, rest = divmod(words, size)
    if not rest:
        turn, rest = turn - 1, size
    step, shift = passes[turn]
    short = size - (blocks - 1) * block
    short_at = (blocks - 1 - shift) * pow(step, -1, blocks) % blocks if blocks > 1 else 0
    held = lambda n: n * block - (block - short) * (short_at < n)
    count = math.ceil(rest / block)
    count += held(count) < rest
    return turn * blocks + count, rest - held(count - 1)


def plan_sources(documents: DataFrame, block: int = BLOCK, weights: Sequence[float] = WEIGHTS, seed: int = 12) -> list[Source]:
    """Sizes, targets and slots per source, from documents with ``source`` and ``size``.

    One row per source reaches the driver.
    """
    rng = np.random.default_rng(seed)
    rows = [(r["source"], r["size"]) for r in documents.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    rows.sort(key=lambda r: (r[0] is None, r[0] or ""))
    out = []
    for i, ((name, size), target) in enumerate(zip(rows, target_sizes([r[1] for r in rows], weights))):
        blocks = math.ceil(size / block)
        passes = []
        for _ in range(MOST_REPEATS):
            step = int(rng.integers(1, max(2, min(blocks, 1 << 20))))
            while math.gcd(step, max(1, blocks)) > 1:
                step += 1
            passes.append((step, int(rng.integers(0, max(1, blocks)))))
        words = min(MOST_REPEATS * size, round(target))
        slots, last = slots_for(words, size, block, passes) if words else (0, 0)
        out.append(Source(i, name, size, target, blocks, slots, last, tuple(passes)))
    return out


def draw_shards(sources: Sequence[Source], shards: int = SHARDS, seed: int = 11) -> list[tuple[int, int, int, int]]:
    """(shard, source number, first slot of the source, slots): a multinomial draw for each shard.

    Chances follow what is left of each source's quota, and the last shard takes the rest.
    """
    rng = np.random.default_rng(seed)
    left = np.array([s.slots for s in sources], np.int64)
    given = np.zeros_like(left)
    out = []
    for shard in range(shards):
        room = int(left.sum()) // (shards - shard)
        while room > 0:
            drawn = np.minimum(rng.multinomial(room, left / left.sum()), left)
            out += [(shard, i, int(given[i]), int(n)) for i, n in enumerate(drawn) if n]
            given += drawn
            left -= drawn
            room -= int(drawn.sum())
    return out


def slots(documents: DataFrame, sources: Sequence[Source], block: int = BLOCK, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """Every slot of the mix: shard, source number, pass over the source, block number, and how many of its words count.

    Spark takes the slots for a small table, since they are listed from one. They grow with the
    corpus, so joins with them ask for a merge; a broadcast would gather them all in the driver.
    """
    spark = documents.sparkSession
    steps = [(s.number, turn, step, shift, max(1, s.blocks), s.slots - 1, s.last)
             for s in sources for turn, (step, shift) in enumerate(s.passes)]
    drawn = spark.createDataFrame(draw_shards(sources, shards, seed), "shard int, number int, first long, n long")
    stretches = drawn.select("shard", "number", (F.col("first") + F.col("n")).alias("stop"),
                             F.explode(F.sequence("first", F.expr("first + n - 1"), F.lit(STRETCH).cast("long"))).alias("first"))
    # Shard and stretch together deal a large source out over all tasks.
    listed = stretches.repartition(F.col("shard"), F.col("first")).select(
        "shard", "number", F.explode(F.sequence("first", F.least(F.col("first") + STRETCH, F.col("stop")) - 1)).alias("slot"))
    turns = spark.createDataFrame(steps, "source_number int, turn long, step long, shift long, blocks long, last_slot long, last long")
    return (listed.join(F.broadcast(turns), (F.col("number") == F.col("source_number")) & F.expr("slot div blocks = turn"))
            .select("shard", "slot", "number", "turn", F.expr("(step * (slot % blocks) + shift) % blocks").alias("block"),
                    F.when(F.col("slot") == F.col("last_slot"), F.col("last")).otherwise(block).alias("words")))


def packed(documents: DataFrame, sources: Sequence[Source], block: int = BLOCK) -> DataFrame:
    """The blocks that each document's words fall into.

    ``documents`` has doc_id, text_key, source and size. Returned per document and block:
    the document's keys, number (of the source), block, the words from ``low`` up to ``high`` of
    the document that lie in it, and the place ``at`` in the block where they begin. Places in a source are running totals in two
    steps, over small hashed buckets and then inside each, so a large source is no large group.
    """
    spark = documents.sparkSession
    # Broadcast by name: Spark takes the documents for the smaller side and would gather them in the driver.
    names = spark.createDataFrame([(s.number, s.name) for s in sources], "number int, name string")
    count = max(1, math.ceil(documents.count() / BUCKET))
    rows = (documents.where("size > 0").join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "text_key", "number", "size", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(count)).alias("bucket")))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("number", "bucket").agg(F.sum("size").alias("total"))
               .select("number", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("number", "bucket").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(offsets, ["number", "bucket"]).withColumn("start", F.expr("offset + inside")))
    return (placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")))
            .select("doc_id", "text_key", "number", "block",
                    F.expr(f"greatest(block * {block} - start, 0L)").alias("low"),
                    F.expr(f"least((block + 1) * {block} - start, size)").alias("high"),
                    F.expr(f"greatest(start - block * {block}, 0L)").alias("at")))


def sized_documents(documents: DataFrame) -> DataFrame:
    """Keys, source and word count of each distinct document; exact repeats of a row count once."""
    return cut_lineage(documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "source", word_count(F.col("text")).alias("size")).distinct())


def words_taken(documents: DataFrame, block: int = BLOCK, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Per document: its size, its source's size and target, and how many of its words the mix takes.

    Words that are taken again in a later pass count again. Empty and null texts have size 0.
    """
    rows = sized_documents(documents)
    sources = plan_sources(rows, block, weights)
    uses = slots(documents, sources, block).groupBy("number", "block", "words").agg(F.count("*").alias("uses"))
    taken = (packed(rows, sources, block).join(uses.hint("merge"), ["number", "block"])
             .groupBy("doc_id", "text_key").agg(F.sum(F.expr("greatest(least(high - low, words - at), 0L) * uses")).alias("taken")))
    totals = documents.sparkSession.createDataFrame(
        [(s.name, s.size, s.target) for s in sources], "name string, source_size long, target double")
    return (rows.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("name"))).join(taken, ["doc_id", "text_key"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"))


def cut_words(text: str, ranges: Sequence[tuple[int, int]]) -> str:
    """The words of a text in the given ranges, with the white space between neighbours."""
    places = [m.span() for m in re.finditer(WORD, text)]
    joined: list[list[int]] = []
    for low, high in ranges:
        if joined and joined[-1][1] == low:
            joined[-1][1] = high
        else:
            joined.append([low, high])
    if joined == [[0, len(places)]]:
        return text
    return " ".join(text[places[low][0]:places[high - 1][1]] for low, high in joined)


def _cut(text: str, ranges: str) -> Column:
    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, places in batches:
            yield pd.Series([cut_words(t, [(r["low"], r["high"]) for r in rs]) for t, rs in zip(texts, places)], dtype="object")

    return cut(text, ranges)


def mixed(documents: DataFrame, block: int = BLOCK, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mix as documents: one row per document and pass over its source that takes words of it.

    A row keeps all columns of its document; its text is what that pass takes, the whole text
    when the pass takes every block. Documents without words are in no block.
    """
    rows = sized_documents(documents)
    sources = plan_sources(rows, block, weights)
    ranges = (packed(rows, sources, block).join(slots(documents, sources, block).hint("merge"), ["number", "block"])
              .withColumn("high", F.expr("least(high, low + words - at)")).where("high > low")
              .groupBy("doc_id", "text_key", "turn")
              .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))
              .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "ranges"))
    # The document travels as one column, so none of its own columns can clash with these.
    whole = documents.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_key")).dropDuplicates(["doc_id", "text_key"])
    out = whole.join(ranges, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    taken = out.select("document", _cut("document.text", "ranges").alias("taken"))
    return taken.select(*[F.col("taken").alias("text") if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns])
