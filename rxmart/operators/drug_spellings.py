"""Suggestions for misspelled drug texts: the more common text that differs by one character.

Comparing all texts with each other would not end, so texts meet under keys instead. Two texts of one length
differ in one character if they agree without the character at some place; otherwise one of them is the other
without a character. So every text offers itself under itself, under itself without each character, and under
the same with the place named, and looks for others there. A key keeps only its most prescribed text, so
no pairs are listed, and no key has more texts than the alphabet allows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without_accents(text: Column) -> Column:
    """Text in canonical decomposition without its combining marks. Spark has no function for it."""

    @F.pandas_udf("string")
    def strip(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            plain = batch.map(lambda t: t if t.isascii() else "".join(
                c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c)[0] != "M"))
            yield plain.astype("object")

    return strip(text)


def suggest_spellings(texts: DataFrame) -> DataFrame:
    """Each drug text that has a near text with more items, with the most prescribed of these.

    ``texts`` has distinct ``drug`` values and their ``items``. Near texts have the same digits in the same order, so
    doses never match, and differ in accents or by one inserted, deleted or replaced character.
    A tie goes to the first text in binary order.
    """
    named = texts.select("drug", "items", F.regexp_replace("drug", "[^0-9]", "").alias("digits"), without_accents(F.col("drug")).alias("plain"))
    most = F.min(F.struct((-F.col("items")).alias("less"), F.col("drug").alias("suggestion"))).alias("most")
    plain = named.groupBy("plain", "digits").agg(most)

    # Two hashes tell keys apart: 96 bits.
    def key(form: str, *parts) -> Column:
        values = (F.lit(form), F.col("digits"), *parts)
        return F.struct(F.xxhash64(*values).alias("h"), F.hash(*values).alias("g"))

    places = F.sequence(F.lit(1), F.length("plain"))
    some = F.length("plain") > 0

    def shorter(at: Column) -> Column:
        return F.concat(F.substring(F.col("plain"), F.lit(1), at - 1), F.substring(F.col("plain"), at + 1, F.length("plain")))

    def keys(*forms: Column) -> Column:
        return F.explode(F.array_distinct(F.concat(*forms))).alias("key")

    def each_place(make) -> Column:
        return F.when(some, F.transform(places, make)).otherwise(F.array().cast("array<struct<h:bigint,g:int>>"))

    replaced = each_place(lambda i: key("place", i, shorter(i)))
    offered = plain.select(keys(F.array(key("whole", F.col("plain"))), each_place(lambda i: key("cut", shorter(i))), replaced), "most")
    asked = plain.select(keys(F.array(key("whole", F.col("plain")), key("cut", F.col("plain"))),
                              each_place(lambda i: key("whole", shorter(i))), replaced), "plain", "digits")
    best = offered.groupBy("key").agg(F.min("most").alias("most"))
    near = asked.join(best, "key").groupBy("plain", "digits").agg(F.min("most").alias("most"))
    return (named.join(near, ["plain", "digits"]).where(-F.col("most.less") > F.col("items"))
            .select("drug", "items", "most.suggestion", (-F.col("most.less")).alias("suggestion_items")))
