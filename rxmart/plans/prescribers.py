"""Prescriber reports: registrations, sign-ups, issuing people, inactivity and specialties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions import labels as L
from rxmart.functions.slices import Slice, apply_slice
from rxmart.operators import facts, measures, snapshots

INACTIVITY_BANDS = (("31-60", 31, 60), ("61-90", 61, 90), ("91-120", 91, 120), ("120+", 121, None))


def _state_or_all(f: Slice) -> str:
    return f.state if f.state is not None else L.ALL_STATES


def registration_kpis(m, f: Slice) -> DataFrame:
    """Licences and signed-up people of a licence state (or overall); zeros when absent. Filters S."""
    row = m.registration_totals.where(F.col("state") == F.lit(_state_or_all(f)))
    return row.agg(
        F.coalesce(F.sum("licences"), F.lit(0)).cast("bigint").alias("licences"),
        F.coalesce(F.sum("signed_up_people"), F.lit(0)).cast("bigint").alias("signed_up_people"),
    )


def signups_by_month(m, f: Slice) -> DataFrame:
    """Monthly sum of daily sign-ups over all history, for a licence state or overall. Filters S."""
    return (
        m.signups_daily.where(F.col("state") == F.lit(_state_or_all(f)))
        .groupBy(L.month_of("day").alias("month"))
        .agg(F.sum("signups").cast("bigint").alias("signups"))
        .orderBy("month")
    )


def issuers_by_state(m, f: Slice) -> DataFrame:
    """Distinct issuing people and population per known document state. Filters P.

    All-time answers from the activity-span fact (one row per state and person).
    """
    if f.all_time:
        per_state = (
            m.activity_span.where(~F.col("state").isin(L.ALL_STATES, L.UNKNOWN_STATE))
            .groupBy("state").agg(F.count(F.lit(1)).alias("people"))
        )
    else:
        base = apply_slice(facts.issuing_people(m.prescriber_daily, m.src.prescriber), f,
                           state=False, doc_type=False)
        per_state = (
            base.where(F.col("state") != F.lit(L.UNKNOWN_STATE))
            .groupBy("state").agg(F.count_distinct("person_id").alias("people"))
        )
    pop = m.src.state.select("state", "population")
    return (
        per_state.join(F.broadcast(pop), "state", "left")
        .select("state", F.col("people").cast("bigint"), "population")
        .orderBy(F.desc("people"), "state")
    )


def issuer_density(m, f: Slice, order_by: str = "volume") -> DataFrame:
    """Issuing people per 100,000 inhabitants per known document state. Filters P."""
    return measures.issuer_density(issuers_by_state(m, f), order_by)


def reference_day(m) -> dt.date | None:
    """Latest document day of a known prescriber, over all states (a scalar)."""
    return m.prescriber_daily.agg(F.max("day")).first()[0]


def inactivity_bands(m, f: Slice, as_of: dt.date | None = None) -> DataFrame:
    """People by days since their last document, in four bands; missing bands are 0. Filters S.

    Idle days count from the latest document day in the data (``as_of``), not
    from today; people idle 30 days or less are active and not counted.
    """
    r = as_of if as_of is not None else reference_day(m)
    spark = m.spark
    spine = spark.createDataFrame(
        [(name, i, lo, hi) for i, (name, lo, hi) in enumerate(INACTIVITY_BANDS)],
        "band string, band_order int, lo int, hi int",
    )
    span = m.activity_span.where(F.col("state") == F.lit(_state_or_all(f)))
    if r is None:
        counts = spark.createDataFrame([], "band string, people bigint")
    else:
        idle = F.datediff(F.lit(r), F.col("last_day"))
        band = F.when(idle > 120, "120+").when(idle > 90, "91-120").when(idle > 60, "61-90").when(idle > 30, "31-60")
        counts = (
            span.select(band.alias("band")).where(F.col("band").isNotNull())
            .groupBy("band").agg(F.count(F.lit(1)).alias("people"))
        )
    return (
        spine.join(F.broadcast(counts), "band", "left")
        .select("band", F.coalesce("people", F.lit(0)).cast("bigint").alias("people"), "band_order")
        .orderBy("band_order").drop("band_order")
    )


def issuers_by_month(m, f: Slice) -> DataFrame:
    """Distinct issuing people per month, whole months of the slice, state or overall. Filters P S."""
    rows = m.issuers_monthly.where(F.col("state") == F.lit(_state_or_all(f)))
    if f.start is not None:
        rows = rows.where(F.col("month") >= F.lit(f.start_month()))
    if f.end is not None:
        rows = rows.where(F.col("month") <= F.lit(f.end_month()))
    return rows.select("month", "people").orderBy("month")


def issuer_trend(m, f: Slice) -> DataFrame:
    """Average monthly change of issuing people over closed months before the end month."""
    end_month = f.end_month() or "9999-12"
    return measures.issuer_trend(issuers_by_month(m, f), end_month)


def recent_issuers(m, f: Slice, days: int = 30, as_of: dt.date | None = None) -> DataFrame:
    """People whose last document is at most ``days`` days before the latest document day. Filters S."""
    r = as_of if as_of is not None else reference_day(m)
    span = m.activity_span.where(F.col("state") == F.lit(_state_or_all(f)))
    if r is None:
        span = span.limit(0)
    else:
        span = span.where(F.col("last_day") >= F.date_sub(F.lit(r), days))
    return span.agg(F.count(F.lit(1)).cast("bigint").alias("people"))


def specialty_workforce(m, f: Slice, k: int = 15) -> DataFrame:
    """Top ``k`` trimmed specialty labels by distinct people, with their documents. Filters P S."""
    if f.all_time:
        rows = m.snap_specialty_workforce.where(F.col("state") == F.lit(_state_or_all(f))).select(
            "specialty", "people", "docs")
    else:
        base = snapshots.specialty_people(
            apply_slice(m.specialty_daily, f, doc_type=False), m.src.specialty, m.src.prescriber)
        rows = base.groupBy("specialty").agg(
            F.count_distinct("person_id").cast("bigint").alias("people"),
            F.sum("docs").cast("bigint").alias("docs"),
        )
    return rows.orderBy(F.desc("people"), F.desc("docs"), "specialty").limit(k)


def documents_per_person(m, f: Slice) -> DataFrame:
    """Documents per distinct person for the top specialty labels. Filters P S."""
    return measures.documents_per_person(specialty_workforce(m, f)).orderBy(
        F.desc("people"), F.desc("docs"), "specialty")


def issuers_by_state_share(m, f: Slice) -> DataFrame:
    """Issuing people per known document state with each state's percentage of the listed total. Filters P."""
    return measures.share_of_total(issuers_by_state(m, f), "people").orderBy(F.desc("people"), "state")


def inactivity_share(m, f: Slice) -> DataFrame:
    """The four inactivity bands with each band's percentage of the inactive people. Filters S."""
    rows = inactivity_bands(m, f).withColumn("_o", F.monotonically_increasing_id())
    return measures.share_of_total(rows, "people").orderBy("_o").drop("_o")


def signups_running_total(m, f: Slice) -> DataFrame:
    """Monthly sign-ups with the cumulative total over all history, licence state or overall. Filters S."""
    return measures.running_total(signups_by_month(m, f), "month", "signups").orderBy("month")
