"""Span arrays (kind, start, end) as digests and redactions, in built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxmart.llm.arrays import before, let, running


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans have this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """``kind:start:end`` of each span, joined by commas; of the given kinds only, if any are given."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans go as one, under the first one's kind.

    ``spans`` are in order of their starts.
    """
    def parts(chars: Column) -> Column:
        ends = running(F.transform(spans, lambda s: s["end"]), F.greatest, F.lit(0))
        return let(ends, lambda ends: let(before(ends, F.lit(0)), lambda reached: F.concat(
            F.array_join(F.transform(spans, lambda s, i: F.when(s["start"] >= F.get(reached, i), F.concat(
                cut(chars, F.get(reached, i), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")), ""),
            cut(chars, F.element_at(ends, -1), F.size(chars)))))

    def cut(chars: Column, start: Column, end: Column) -> Column:
        return F.array_join(F.slice(chars, start + 1, end - start), "")

    # Places in an array of characters are found at once, those in a string by counting from its start.
    return F.when(F.size(spans) > 0, let(F.split(text, ""), parts)).otherwise(text)
