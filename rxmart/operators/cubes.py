"""Measures for many slices at once: nested periods, every state and document type, and their totals.

All periods end on the latest day, so they lie inside each other. Additive measures are summed
for all of them in one aggregate, a column for each. For distinct counts the latest day of every
counted id is enough: it lies in a period exactly if the id occurs there. So each row is read once,
however many slices are asked for, and totals come from the aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions import labels as L

ALL_TIME = "all"
TOTALS = {"state": L.ALL_STATES, "doc_type_id": L.ALL_TYPES}


def periods_ending(last: dt.date, days: tuple[int, ...]) -> dict[str, dt.date | None]:
    """First day of each period by name: all history, and the last ``n`` days before ``last`` with ``last`` itself."""
    return {ALL_TIME: None, **{str(n): last - dt.timedelta(days=n) for n in days}}


def inside(day: str, start: dt.date | None) -> Column:
    return F.lit(True) if start is None else F.col(day) >= F.lit(start)


def inside_month(month: str, start: dt.date | None) -> Column:
    """Whether a ``yyyy-MM`` month is the one that the period starts in, or later."""
    return F.lit(True) if start is None else F.col(month) >= F.lit(start.strftime("%Y-%m"))


def period_sums(df: DataFrame, keys: list[str], value: str, periods: dict[str, dt.date | None], when=inside,
                time: str = "day") -> DataFrame:
    """Sum of ``value`` per key, one column per period; NULL for periods without rows."""
    return df.groupBy(*keys).agg(*[F.sum(F.when(when(time, start), F.col(value))).alias(p) for p, start in periods.items()])


def period_counts(latest: DataFrame, keys: list[str], periods: dict[str, dt.date | None]) -> DataFrame:
    """Number of ids per key and period, from one row per key and id with its latest ``day``."""
    return latest.groupBy(*keys).agg(*[F.nullif(F.count_if(inside("day", start)), F.lit(0)).alias(p) for p, start in periods.items()])


def with_totals(sums: DataFrame, keys: list[str], over: tuple[str, ...], periods) -> DataFrame:
    """Rows of :func:`period_sums` with further rows for all combinations of totals over the columns ``over``."""
    levels = [list(left_out) for n in range(len(over) + 1) for left_out in combinations(over, n)]
    rolled = sums.groupingSets([[k for k in keys if k not in left_out] for left_out in levels], *keys).agg(
        *[F.sum(p).alias(p) for p in periods], *[F.grouping(c).alias(f"_all_{c}") for c in over])
    named = [F.when(F.col(f"_all_{k}") == 1, F.lit(TOTALS[k])).otherwise(F.col(k)).alias(k) if k in over else F.col(k) for k in keys]
    return rolled.select(*named, *periods)


def by_period(sums: DataFrame, keys: list[str], periods, name: str = "value") -> DataFrame:
    """One row per key and period in which the key has rows."""
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.col(p).cast("bigint").alias(name)) for p in periods]))
    return sums.select(*keys, each.alias("_in")).select("_in.period", *keys, f"_in.{name}").where(F.col(name).isNotNull())


def top_of_each(rows: DataFrame, slices: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of every slice, numbered from 1; tasks drop the others before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*slices).orderBy(*order))
    return rows.withColumn("position", position.cast("int")).where(F.col("position") <= k)
