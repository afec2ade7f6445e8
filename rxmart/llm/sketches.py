"""Document fingerprints: bottom-k sketches of word shingles, in built-in functions only.

A sketch keeps the SIZE smallest hashes of a text's distinct runs of five words (of the whole
text, if it is shorter). Sketches of parts merge into the sketch of the whole. Two sketches
estimate how much two texts resemble or contain each other, and one how many distinct
shingles its text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5  # words
WHITE = r"[\x20\x09-\x0D]+"
RANGE_ROWS, MOST_RANGES = 128, 2048


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sketch(text: Column) -> Column:
    """Sorted array of the smallest shingle hashes; empty for null, empty and blank texts."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda w: w != "")

    def hashes(ws: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(ws) - SHINGLE), lambda i: F.xxhash64(*[F.get(ws, i + j) for j in range(SHINGLE)]))
        short = F.when(F.size(ws) > 0, F.array(F.xxhash64(ws))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(ws) >= SHINGLE, runs).otherwise(short)

    return smallest(bound(words, hashes))


def smallest(hashes: Column) -> Column:
    """The SIZE smallest distinct hashes, sorted."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)


def merged(sketches: Column) -> Column:
    """The sketch of a whole from an array of its parts' sketches."""
    return smallest(F.flatten(sketches))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles in all shingles of two texts, 0 to 1; 1 if neither has any."""
    union = smallest(F.concat(a, b))
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / F.size(union))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact for a sketch that is not full."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; 1 if a has none."""
    both = resemblance(a, b) * distinct_shingles(smallest(F.concat(a, b)))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Every row with ``columns`` of the next one by doc_id as next_<column>; the first follows the last.

    Ranges of ids are dealt out over the cluster, each with a copy of the row that follows its
    last one. Rows without an id come first; equal ids follow each other in the order of
    ``columns``.
    """
    key = F.coalesce("doc_id", F.lit(-2 ** 63))
    count = documents.count()
    ranges = max(1, min(MOST_RANGES, count // RANGE_ROWS))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)]) if ranges > 1 else None
    bounds = documents.select(F.percentile_approx(key, shares, 10 * ranges)).first()[0] if shares is not None else []
    steps = F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds or []))]).cast("array<bigint>")
    range_no = F.size(F.filter(steps, lambda b: b <= key))
    heads = [(r["no"], r["head"]) for r in documents.groupBy(range_no.alias("no")).agg(F.min(key).alias("head")).orderBy("no").collect()]
    # One row per range, MOST_RANGES at most: the id that each range's last row is followed by.
    follow = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    guests = documents.sparkSession.createDataFrame(follow, "head long, host int")
    places = F.when(F.col("host").isNull(), F.array(F.struct(range_no.alias("no"), F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct(range_no.alias("no"), F.lit(False).alias("guest")), F.struct(F.col("host").alias("no"), F.lit(True).alias("guest"))))
    dealt = (documents.join(F.broadcast(guests), key == F.col("head"), "left")
             .withColumn("place", F.explode(places)).drop("head", "host"))
    order = Window.partitionBy("place.no").orderBy("place.guest", "doc_id", *columns)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select("*", *following).where("NOT place.guest").drop("place")


def replace_second_half(text: Column, following: Column) -> Column:
    """The text with its last floor(n/2) characters replaced by as many of the following text."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))
