"""Array expressions in built-in functions whose work stays near the array's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = [1 << k for k in range(31)]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column], start: Column) -> Column:
    """Running total of an array under ``combine``, such as a sum or a maximum; ``start`` changes nothing.

    Each step combines every element with the one twice as far ahead of it as in the step before, so
    few steps do, and no step builds the array up element by element.
    """
    def step(done: Column, by: Column) -> Column:
        return F.zip_with(F.concat(F.array_repeat(start, by), F.slice(done, F.lit(1), F.size(done) - by)), done, lambda a, b: combine(a, b))

    def total(values: Column) -> Column:
        return F.aggregate(F.filter(F.array(*[F.lit(s) for s in STEPS]), lambda s: s < F.size(values)), values, step)

    return let(values, total)


def before(totals: Column, start: Column) -> Column:
    """Running totals without each element itself: moved on by one place."""
    return let(totals, lambda t: F.concat(F.array(start), F.slice(t, F.lit(1), F.greatest(F.size(t) - 1, F.lit(0)))))
