"""Derived measures over report outputs: running totals, shares, folding, pivots and rates.

These operate on report results, which are small and bounded (a few dozen states,
types, channels or months), but each accepts partition keys so one job can cover
every state or prescriber at once; then the window is partitioned by those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions import labels as L

MAIN_CHANNELS = ("WEB", "WEB-MOBILE", "IOS", "ANDROID")  # the four channels the dashboard charts
OTHERS = "Others"


def window_over(by: list[str] | None) -> Window:
    """A window over the ``by`` groups, or over all rows (for bounded report outputs)."""
    return Window.partitionBy(*by) if by else Window.partitionBy()


def running_total(df: DataFrame, order: str, value: str, by: list[str] | None = None,
                  name: str = "running") -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` within each ``by`` group; gaps are not filled."""
    w = window_over(by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w).cast("bigint"))


def share_of_total(df: DataFrame, value: str, by: list[str] | None = None, name: str = "pct",
                   scale: int = 1) -> DataFrame:
    """``100 * value / total`` over the given rows (per ``by`` group), rounded half up; 0 for a zero total."""
    total = F.sum(value).over(window_over(by))
    return df.withColumn(name, L.half_up_ratio(F.col(value), total, scale))


def with_position(df: DataFrame, order: list, by: list[str] | None = None, name: str = "position") -> DataFrame:
    """Number rows from 1 in ``order`` (ties get distinct numbers, in the given total order)."""
    w = window_over(by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def number_rows(df: DataFrame, value: str, key: str, name: str = "position", ranges: int = 64) -> DataFrame:
    """Number all rows from 1 by falling ``value``, then rising ``key`` (a unique integer).

    Rows are counted per value and range of keys; a running total over these few counts gives
    each group its first number, and rows are numbered inside their group. So neither the
    whole table nor all rows of one value meet in one task.
    """
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    bounds = df.agg(F.percentile_approx(key, shares)).first()[0] or []
    steps = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<bigint>")
    placed = df.withColumn("_range", F.size(F.filter(steps, lambda b: b <= F.col(key))))
    before = Window.orderBy(F.desc(value), "_range").rowsBetween(Window.unboundedPreceding, -1)
    groups = placed.groupBy(value, "_range").count().select(
        value, "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(value, "_range").orderBy(key))
    return (placed.withColumn("_inside", inside).join(groups, [value, "_range"])
            .withColumn(name, (F.col("_before") + F.col("_inside")).cast("int")).select(name, *df.columns))


def fold_small_shares(df: DataFrame, label: str, value: str, order: list, min_pct: float = 2.0,
                      by: list[str] | None = None) -> DataFrame:
    """Fold rows whose exact share is below ``min_pct`` percent into one final ``Others`` row per ``by`` group.

    Kept rows come first in ``order``; ``position`` numbers the output, ``Others``
    last and only present when something was folded.
    """
    group = window_over(by)
    small = (F.col(value) * F.lit(100.0)) < (F.sum(value).over(group) * F.lit(float(min_pct)))
    marked = df.withColumn("_small", small).withColumn("_rank", F.row_number().over(group.orderBy(*order)))
    folded = marked.groupBy(
        *(by or []), "_small", F.when(F.col("_small"), F.lit(OTHERS)).otherwise(F.col(label).cast("string")).alias("label"),
    ).agg(F.sum(value).cast("bigint").alias(value), F.min("_rank").alias("_rank"))
    position = F.row_number().over(group.orderBy("_small", "_rank")).cast("int").alias("position")
    return folded.select(*(by or []), position, "label", value)


def channel_pivot(channel_by_month_rows: DataFrame) -> DataFrame:
    """Month × main channel matrix; NULL where a channel has no documents; fixed columns."""
    pivot = (
        channel_by_month_rows.where(F.col("channel").isin(*MAIN_CHANNELS))
        .groupBy("month").pivot("channel", list(MAIN_CHANNELS)).agg(F.sum("docs"))
    )
    months = channel_by_month_rows.select("month").distinct()
    out = months.join(pivot, "month", "left")
    return out.select(
        "month",
        *[F.col(f"`{c}`").cast("bigint").alias(c.lower().replace("-", "_")) for c in MAIN_CHANNELS],
    ).orderBy("month")


def channel_share(channel_rows: DataFrame) -> DataFrame:
    """Totals and shares of the main channels with positive totals, largest first."""
    totals = (
        channel_rows.where(F.col("channel").isin(*MAIN_CHANNELS))
        .groupBy("channel").agg(F.sum("docs").cast("bigint").alias("docs"))
        .where(F.col("docs") > 0)
    )
    return share_of_total(totals, "docs").orderBy(F.desc("docs"), "channel")


def issuer_density(issuers_by_state_rows: DataFrame, order_by: str = "volume") -> DataFrame:
    """People per 100,000 inhabitants (0 without a positive population), by volume or density."""
    pop = F.col("population")
    out = issuers_by_state_rows.withColumn(
        "per_100k",
        F.when(pop > 0, F.col("people").cast("double") * F.lit(100000.0) / pop.cast("double")).otherwise(F.lit(0.0)),
    )
    key = "per_100k" if order_by == "density" else "people"
    return out.select("state", "people", "population", "per_100k").orderBy(F.desc(key), "state")


def issuer_trend(issuers_by_month_rows: DataFrame, end_month: str, by: list[str] | None = None) -> DataFrame:
    """Average monthly change over closed months (before ``end_month``), with a partial-month flag, per ``by`` group.

    One aggregate: first and last closed month by ``min_by``/``max_by``;
    growth = floor((last - first) / (months - 1) + 0.5), NULL below two months.
    """
    closed = F.col("month") < F.lit(end_month)
    agg = issuers_by_month_rows.groupBy(*(by or [])).agg(
        F.count_if(closed).cast("int").alias("months"),
        F.min_by(F.when(closed, F.col("people")), F.when(closed, F.col("month"))).alias("first_people"),
        F.max_by(F.when(closed, F.col("people")), F.when(closed, F.col("month"))).alias("last_people"),
        F.coalesce(F.max(~closed), F.lit(False)).alias("partial"),
    )
    growth = F.when(
        F.col("months") >= 2,
        F.floor((F.col("last_people") - F.col("first_people")).cast("double") / (F.col("months") - 1) + F.lit(0.5)),
    ).cast("bigint")
    return agg.select(
        *(by or []), "months", F.col("first_people").cast("bigint"), F.col("last_people").cast("bigint"),
        growth.alias("growth"), "partial",
    )


def documents_per_person(workforce_rows: DataFrame) -> DataFrame:
    """Documents per distinct person, rounded half up; NULL for zero people."""
    ratio = F.when(F.col("people") > 0, F.col("docs").cast("double") / F.col("people").cast("double"))
    return workforce_rows.select(
        "specialty", "people", "docs", F.floor(ratio + F.lit(0.5)).cast("bigint").alias("per_person")
    )


def pool_kpis(coverage_rows: DataFrame) -> DataFrame:
    """Headline figures over the pool coverage rows: one row, zeros when empty."""
    def s(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    totals = coverage_rows.agg(
        s("available").alias("available"), s("used").alias("used"), s("holders").alias("holders"),
        s("never_used").alias("never_used"), s("gap").alias("gap"),
    )
    pool = F.col("available") + F.col("used")
    return totals.select(
        pool.alias("pool"), "used", L.half_up_ratio(F.col("used"), pool, 2).alias("use_rate"),
        "holders", "never_used", "gap",
    )


def pool_rates(coverage_rows: DataFrame) -> DataFrame:
    """Per type: pool use rate (2 decimals, 0 when empty) and adoption vs documents (1 decimal, NULL without documents)."""
    return coverage_rows.select(
        "doc_type_id", "available", "used", "docs",
        L.half_up_ratio(F.col("used"), F.col("available") + F.col("used"), 2).alias("use_rate"),
        L.half_up_ratio(F.col("used"), F.col("docs"), 1, zero=None).alias("adoption"),
    )


def consumer_use_rates(consumer_rows: DataFrame) -> DataFrame:
    """Use rate of each listed serial consumer, 1 decimal."""
    return consumer_rows.select(
        "prescriber_id", "doc_type_id", "used",
        L.half_up_ratio(F.col("used"), F.col("available") + F.col("used"), 1).alias("use_rate"),
    )
