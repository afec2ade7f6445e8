"""Removal of long byte strings that occur more than once, by sorting sampled suffixes and inducing the rest.

A string of LENGTH bytes is found through the suffix that starts at its smallest k-gram. These
sampled suffixes are about one in fifty. Spark sorts them, on disk where needed, with a hash of
the stretch of text they stand for; neighbours in that order with an equal stretch have a common
prefix long enough to settle all strings of the stretch at once. Where sampled suffixes agree
and their stretches don't, the strings between two samples are induced from them one by one
and sorted in turn. Strings are told apart by 64-bit hashes; no string is skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.frames import cut_lineage
from rxmart.llm.hashing import Stretches
from rxmart.llm.shingle_join import shared_by_several

LENGTH = 200
PIECE = 1 << 20  # string starts handled at once; below 2^24
PLACE = np.uint64((1 << 24) - 1)
NO_ID = -2 ** 63


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def stretches(data: np.ndarray, length: int) -> Iterator[tuple[int, Stretches, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of string starts that share their sampled suffix, for one piece of a text after the other.

    Yields the piece's offset, its hashes, first and last start of each run, the hash of the
    run's k-gram, and the hash of all bytes that its strings cover.
    """
    gram = length // 2
    for offset in range(0, len(data) - length + 1, PIECE):
        part = data[offset:offset + PIECE + length - 1]
        hashes = Stretches(part)
        places = np.arange(len(part) - gram + 1)
        grams = hashes.hashes(places, places + gram)
        # The hash's upper bits choose the k-gram, the lower bits hold its place; ties go to the left.
        sampled = (sliding_minimum((grams & ~PLACE) | places.astype(np.uint64), length - gram + 1) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], sampled[1:] != sampled[:-1])))
        last = np.concatenate((first[1:] - 1, [len(sampled) - 1]))
        yield offset, hashes, first, last, grams[sampled[first]].view(np.int64), hashes.hashes(first, last + length).view(np.int64)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def sampled_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Rows (key, gram, stretch, times): the distinct stretches of each text, and whether one occurs again in it."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                found = [(g, s) for _, _, _, _, g, s in stretches(as_bytes(text.as_py()), length)]
                if found:
                    gram, stretch = (np.concatenate(c) for c in zip(*found))
                    stretch, place, times = np.unique(stretch, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(stretch), key.as_py())), pa.array(gram[place]), pa.array(stretch), pa.array(times)],
                        ["key", "gram", "stretch", "times"])

    return texts.mapInArrow(_joined_batches(sample), "key long, gram long, stretch long, times long")


def _joined_batches(function, rows: int = 50_000):
    """Let a function yield many small batches and hand them on in larger ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in function(batches):
            waiting.append(batch)
            count += batch.num_rows
            if count >= rows:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, count = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return run


def induced_strings(texts: DataFrame, length: int) -> DataFrame:
    """Rows (token, node): the hash of every string in the stretches that a text was asked for."""

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(batch.column("text"), batch.column("asked")):
                left = np.unique(np.array(asked.as_py(), np.int64))
                for _, hashes, first, last, _, stretch in stretches(as_bytes(text.as_py()), length):
                    chosen = np.flatnonzero(np.isin(stretch, left))
                    chosen = chosen[np.unique(stretch[chosen], return_index=True)[1]]
                    if len(chosen):
                        starts = np.concatenate([np.arange(first[i], last[i] + 1) for i in chosen])
                        nodes = np.repeat(stretch[chosen], last[chosen] - first[chosen] + 1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(hashes.hashes(starts, starts + length).view(np.int64)), pa.array(nodes)], ["token", "node"])

    return texts.select("text", "asked").mapInArrow(_joined_batches(induce), "token long, node long")


def covered(data: np.ndarray, length: int, whole: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Which bytes lie in a repeated string, given the repeated stretches and the hashes of single repeated strings."""
    change = np.zeros(len(data) + 1, np.int64)
    for offset, hashes, first, last, _, stretch in stretches(data, length):
        repeated = np.isin(stretch, whole)
        np.add.at(change, offset + first[repeated], 1)
        np.add.at(change, offset + last[repeated] + length, -1)
        if len(strings) and not repeated.all():
            starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[~repeated], last[~repeated])])
            starts = starts[np.isin(hashes.hashes(starts, starts + length).view(np.int64), strings)]
            np.add.at(change, offset + starts, 1)
            np.add.at(change, offset + starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def without_repeats(documents: DataFrame, length: int = LENGTH, with_bytes: bool = True) -> DataFrame:
    """Per row: doc_id, size in bytes, bytes and runs removed, digest of the bytes that are left, and these bytes.

    A byte goes when a string of ``length`` bytes covers it that starts anywhere else too, in
    the same text or another. Null counts as empty; a shorter text keeps everything.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    same_gram, same_stretch = Window.partitionBy("gram"), Window.partitionBy("gram", "stretch")
    suffixes = (sampled_suffixes(texts, length)
                .withColumn("times", F.sum("times").over(same_stretch)).withColumn("giver", F.min("key").over(same_stretch))
                .withColumn("low", F.min("stretch").over(same_gram)).withColumn("high", F.max("stretch").over(same_gram)))
    # One text gives the strings of a stretch whose k-gram stands in other stretches too.
    asked = F.when(F.expr("low <> high AND giver = key"), F.col("stretch"))
    settled = cut_lineage(suffixes.where("times > 1 OR low <> high").groupBy("key").agg(
        F.collect_set(F.when(F.col("times") > 1, F.col("stretch"))).alias("whole"), F.collect_set(asked).alias("asked"),
        F.collect_set(F.when(F.col("times") == 1, F.col("stretch"))).alias("open")))
    matched = texts.join(settled, "key", "left")
    repeated = shared_by_several(induced_strings(matched.where("size(asked) > 0"), length))
    askers = settled.select("key", F.explode("open").alias("node"))
    strings = repeated.join(askers, "node").groupBy("key").agg(F.collect_set("token").alias("strings"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, whole, single in zip(*(batch.column(c) for c in ("key", "text", "whole", "strings"))):
                data = as_bytes(text.as_py())
                gone = covered(data, length, np.array(whole.as_py() or [], np.int64), np.array(single.as_py() or [], np.int64))
                kept = data[~gone].tobytes()
                runs = int((gone & ~np.concatenate(([False], gone[:-1]))).sum())
                rows.append((None if key.as_py() == NO_ID else key.as_py(), len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept if with_bytes else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 4, pa.string(), pa.binary()))] if rows else
                [pa.array([], t) for t in (*[pa.int64()] * 4, pa.string(), pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return matched.join(strings, "key", "left").select("key", "text", "whole", "strings").mapInArrow(
        strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
