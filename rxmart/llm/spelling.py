"""Spelling variants: words one letter apart, found through pivotal bigrams.

Bigrams are ranked from rare to common. A word's prefix is its rarest three bigrams (with all
that are as rare); two of these that don't overlap are its pivots, chosen by dynamic
programming so that they are as rare as possible. One edit can spoil only one of two bigrams that
don't overlap. So of two words one edit apart, the one whose prefix ends earlier in the ranking
has a pivot in the other's prefix, moved by one letter at most. The edit is on one side of that bigram,
so the word's other side, counted from its end of the word, is unchanged. Pivots are looked up in an
index of prefixes by bigram with one side, position and length, and the words found are compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.llm.frames import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 5  # of a word; three bigrams need four
LEAST_COUNT = 3
PREFIX = 3  # bigrams: two for each edit, and one more
AHEAD = 2  # how many times as common a word must be to count as the form of another
# Changes of a word's length by an edit after or before a bigram. Before it, they move the bigram as well.
CHANGES = (-1, 0, 1)
SIGNATURE = "last int, pivots array<struct<gram:string,at:int>>, prefix array<struct<gram:string,at:int>>"


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts in ASCII lower case with their number of occurrences ``n``; null texts have none."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).groupBy("run").count()
    words = runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))
    return words.where((F.length("word") >= least_letters) & (F.col("n") >= least_count))


def rarest_apart(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two bigrams without a common letter whose costs add up to the least.

    ``grams`` are (position, cost) by position; three or more always hold such a pair.
    """
    free = (math.inf, -1)  # the cheapest bigram that ends before the current one
    best = (math.inf, -1, -1)
    waiting: list[tuple[int, int]] = []
    for at, cost in grams:
        while waiting and waiting[0][1] <= at - 2:
            free = min(free, waiting.pop(0))
        best = min(best, (free[0] + cost, free[1], at))
        waiting.append((cost, at))
    return best[1:]


def signature(word: str, ranks: dict[str, int]) -> tuple[int, list[tuple[str, int]], list[tuple[str, int]]]:
    """Rank that ends the word's prefix, its two pivots, and its prefix, as bigrams with positions."""
    grams = [(ranks[word[i:i + 2]], i) for i in range(len(word) - 1)]
    last = sorted(grams)[PREFIX - 1][0]
    prefix = [(i, rank) for rank, i in grams if rank <= last]
    prefix.sort()
    return last, [(word[i:i + 2], i) for i in rarest_apart(prefix)], [(word[i:i + 2], i) for i, _ in prefix]


def _signatures(word: Column, ranks: dict[str, int]) -> Column:
    @F.pandas_udf(SIGNATURE)
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [signature(w, ranks) for w in batch]
            named = [(last, *([{"gram": g, "at": i} for g, i in part] for part in parts)) for last, *parts in rows]
            yield pd.DataFrame(named, columns=["last", "pivots", "prefix"])

    return sign(word)


def bigram_ranks(words: DataFrame) -> dict[str, int]:
    """Place of every bigram in the order from rare to common.

    The alphabet has 90 letters, so at most 8,100 bigrams reach the driver and the tasks.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("gram"))
    return {r["gram"]: i for i, r in enumerate(sorted(grams.groupBy("gram").count().collect(), key=lambda r: (r["count"], r["gram"])))}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter tells apart, in both directions.

    ``words`` has distinct words of four letters or more and their counts ``n``. Returned are word,
    n, other and other_n.
    """
    signed = cut_lineage(words.select("word", "n", _signatures(F.col("word"), bigram_ranks(words)).alias("s")))

    def sides(at: Column, changes: tuple[int, ...]) -> Column:
        """A bigram with what precedes or follows it, and the length of words to meet; negative for what follows."""
        size = F.length("word")
        start = F.substring(F.col("word"), F.lit(1), at + 2)
        end = F.substring(F.col("word"), at + 1, size)
        return F.explode(F.array(*[F.struct(part.alias("part"), (sign * (size + c)).alias("size")) for c in changes for part, sign in ((start, 1), (end, -1))]))

    pivots = (signed.select("word", "n", F.col("s.last").alias("last"), F.explode("s.pivots.at").alias("at"))
              .select(F.struct("word", "n").alias("one"), "last", sides(F.col("at"), CHANGES).alias("key")).select("one", "last", "key.*"))
    index = (signed.select("word", "n", F.col("s.last").alias("end"), F.explode("s.prefix.at").alias("at"))
             .select(F.struct("word", "n").alias("two"), "end", sides(F.col("at"), (0,)).alias("key")).select("two", "end", "key.*"))
    found = pivots.join(index, ["part", "size"]).where(
        (F.col("last") <= F.col("end")) & (F.levenshtein(F.col("one.word"), F.col("two.word"), 1) == 1))
    pairs = found.select(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")).distinct()
    both = F.explode(F.array(F.struct(F.col("one").alias("a"), F.col("two").alias("b")), F.struct(F.col("two").alias("a"), F.col("one").alias("b"))))
    return pairs.select(both.alias("pair")).selectExpr("pair.a.word", "pair.a.n", "pair.b.word AS other", "pair.b.n AS other_n")


def roots(forms: DataFrame, most: int) -> DataFrame:
    """The last word that each word's forms lead to, as (word, root), from (word, form).

    A form is at least AHEAD times as common as its word, so with counts up to ``most`` no
    chain is longer than their logarithm, and every round doubles the steps taken.
    """
    steps = max(1, math.ceil(math.log(max(most, 2), AHEAD)))
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = cut_lineage(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return reached


def spelling_groups(words: DataFrame) -> DataFrame:
    """Each word with the more common word that it is a variant of, and the last one that these lead to.

    ``words`` has word and n, as :func:`word_counts` gives them. ``form`` is the near word with the
    largest n, the first in code point order on a tie, if it is at least AHEAD times as common;
    otherwise null. A word without a form is its own root. An empty table gives an empty one.
    """
    words = cut_lineage(words.select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    described = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= AHEAD * F.col("n"), F.struct(F.col("best.form").alias("form"), (-F.col("best.less")).alias("n"))).alias("best")))
    forms = described.where("best IS NOT NULL").select("word", "best.form")
    last = roots(forms, words.agg(F.max("n")).first()[0] or 0)
    return described.join(last, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n"))
