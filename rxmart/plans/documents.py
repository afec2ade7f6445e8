"""Document reports: volumes, types, states, specialties, channels, versions and drugs.

Each report takes a :class:`~rxmart.plans.mart.Mart` and a
:class:`~rxmart.functions.Slice`, honours the parts of the slice named in its
docstring, and returns a lazy DataFrame. Without a date window, reports that have
an all-time snapshot answer from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions import labels as L
from rxmart.functions.slices import Slice, apply_month_slice, apply_slice
from rxmart.operators import measures
from rxmart.operators.snapshots import TOP_DRUGS


def _count_sum(c: str = "docs", name: str | None = None):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name or c)


def document_kpis(m, f: Slice) -> DataFrame:
    """Issued, signed, unsigned, cancelled and percent signed; one row, zeros when empty. Filters P S T."""
    base = apply_slice(m.docs_daily, f)
    totals = base.agg(_count_sum("docs", "issued"), _count_sum("signed"), _count_sum("cancelled"))
    return totals.select(
        "issued", "signed", (F.col("issued") - F.col("signed")).alias("unsigned"), "cancelled",
        L.half_up_ratio("signed", "issued", 1).alias("pct_signed"),
    )


def documents_by_month(m, f: Slice) -> DataFrame:
    """Documents per month in month order; months without documents are absent. Filters P S T."""
    return (
        apply_slice(m.docs_daily, f)
        .groupBy(L.month_of("day").alias("month")).agg(_count_sum())
        .orderBy("month")
    )


def documents_by_type(m, f: Slice) -> DataFrame:
    """Documents per type, largest first. Filters P S (a given type is ignored)."""
    return (
        apply_slice(m.docs_daily, f, doc_type=False)
        .groupBy("doc_type_id").agg(_count_sum())
        .orderBy(F.desc("docs"), "doc_type_id")
    )


def documents_by_state(m, f: Slice) -> DataFrame:
    """Documents per document state, ``'--'`` included, largest first. Filters P S T."""
    return (
        apply_slice(m.docs_daily, f)
        .groupBy("state").agg(_count_sum())
        .orderBy(F.desc("docs"), "state")
    )


def state_document_share(m, f: Slice) -> DataFrame:
    """Each document state's percentage of the returned rows' total. Filters P S T."""
    rows = documents_by_state(m, f)
    return measures.share_of_total(rows, "docs").select("state", "docs", "pct").orderBy(F.desc("docs"), "state")


def documents_running_total(m, f: Slice) -> DataFrame:
    """Monthly documents per state with the state's cumulative total; absent months not filled. Filters P S T."""
    monthly = apply_slice(m.docs_daily, f).groupBy("state", L.month_of("day").alias("month")).agg(_count_sum())
    return measures.running_total(monthly, "month", "docs", by=["state"]).orderBy("state", "month")


def type_mix_folded(m, f: Slice, min_pct: float = 2.0) -> DataFrame:
    """Documents per type with types under ``min_pct`` percent folded into a final ``Others`` row. Filters P S."""
    rows = documents_by_type(m, f)
    return measures.fold_small_shares(rows, "doc_type_id", "docs", [F.desc("docs"), "doc_type_id"], min_pct)


def top_specialties(m, f: Slice, k: int = 10) -> DataFrame:
    """The ``k`` raw specialty labels with most documents (label as stored; NULL is a group). Filters P S."""
    if f.all_time:
        base = apply_slice(m.snap_specialty, f, period=False, doc_type=False)
    else:
        base = apply_slice(m.specialty_daily, f, doc_type=False)
    labels = m.src.specialty.select("specialty_id", "specialty")
    return (
        base.join(labels, "specialty_id", "inner")
        .groupBy("specialty").agg(_count_sum())
        .orderBy(F.desc("docs"), F.asc_nulls_last("specialty"))
        .limit(k)
    )


def channel_by_month(m, f: Slice) -> DataFrame:
    """Documents per month and stored channel, unknown channel left out. Filters P S."""
    return (
        apply_slice(m.channel_daily, f, doc_type=False)
        .where(F.col("channel") != F.lit(L.UNKNOWN))
        .groupBy(L.month_of("day").alias("month"), "channel").agg(_count_sum())
        .orderBy("month", "channel")
    )


def channel_pivot(m, f: Slice) -> DataFrame:
    """Month × {WEB, WEB-MOBILE, IOS, ANDROID} documents, NULL where absent. Filters P S."""
    return measures.channel_pivot(channel_by_month(m, f))


def channel_share(m, f: Slice) -> DataFrame:
    """Totals and shares of the four main channels. Filters P S."""
    rows = apply_slice(m.channel_daily, f, doc_type=False)
    return measures.channel_share(rows)


def documents_by_version(m, f: Slice) -> DataFrame:
    """Documents per trimmed app version, unknown left out, largest first. Filters P S."""
    return (
        apply_slice(m.version_daily, f, doc_type=False)
        .where(F.col("app_version") != F.lit(L.UNKNOWN))
        .groupBy("app_version").agg(_count_sum())
        .orderBy(F.desc("docs"), "app_version")
    )


def _drug_items(m, f: Slice) -> DataFrame:
    return apply_month_slice(m.drug_monthly, f)


def _snapshot_items(m, f: Slice) -> DataFrame:
    """All-time items of the top drugs of the slice's state and type."""
    return m.snap_drug_top.where(
        (F.col("state") == F.lit(f.state or L.ALL_STATES))
        & (F.col("doc_type_id") == F.lit(f.doc_type if f.doc_type is not None else L.ALL_TYPES))
    ).select("drug", "items")


def top_drugs(m, f: Slice, alias: DataFrame, category: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` drug labels with most items in whole months of the slice, with their category.

    The category is that of the drug's ingredient (``alias``), or of the drug
    itself when it has no alias, ``''`` when none. All-time answers come from the
    published snapshot where there is one. Filters P (whole months) S T.
    """
    snapshot = f.all_time and m.stored is not None and k <= TOP_DRUGS
    top = (
        (_snapshot_items(m, f) if snapshot else _drug_items(m, f)).groupBy("drug").agg(_count_sum("items"))
        .orderBy(F.desc("items"), "drug").limit(k)
    )
    cat = category.select(F.col("ingredient").alias("_ing"), F.col("category"))
    return (
        top.join(alias.select("drug", "ingredient"), "drug", "left")
        .join(cat, F.coalesce(F.col("ingredient"), F.col("drug")) == F.col("_ing"), "left")
        .select("drug", F.coalesce("category", F.lit("")).alias("category"), "items")
        .orderBy(F.desc("items"), "drug")
    )


def top_ingredients(m, f: Slice, alias: DataFrame, category: DataFrame, k: int = 15,
                    from_snapshot: bool = False) -> DataFrame:
    """The ``k`` ingredients with most items; unmapped texts stand for themselves.

    Exact over all items by default. ``from_snapshot=True`` regroups only the
    all-time top-100 snapshot rows, as a fast approximation for all-time views.
    Filters P (whole months) S T.
    """
    if from_snapshot and f.all_time:
        items = _snapshot_items(m, f)
    else:
        items = _drug_items(m, f).select("drug", "items")
    grouped = (
        items.join(alias.select("drug", "ingredient"), "drug", "left")
        .groupBy(F.coalesce("ingredient", "drug").alias("ingredient"))
        .agg(_count_sum("items"))
        .orderBy(F.desc("items"), "ingredient").limit(k)
    )
    return (
        grouped.join(category.select("ingredient", "category"), "ingredient", "left")
        .select("ingredient", F.coalesce("category", F.lit("")).alias("category"), "items")
        .orderBy(F.desc("items"), "ingredient")
    )


def filter_options(m) -> DataFrame:
    """State codes with names and the document types seen, ordered by kind then code."""
    states = m.src.state.select(F.lit("state").alias("kind"), F.col("state").alias("code"),
                                F.col("state_name").alias("label"))
    types = m.src.document.select("doc_type_id").where(F.col("doc_type_id").isNotNull()).distinct().select(
        F.lit("doc_type").alias("kind"), F.col("doc_type_id").cast("string").alias("code"),
        F.lit(None).cast("string").alias("label"),
    )
    return states.unionByName(types).orderBy("kind", "code")


def data_freshness(m) -> DataFrame:
    """Latest document day and the number of documents; NULL and 0 when there are none."""
    return m.docs_daily.agg(F.max("day").alias("latest_day"), _count_sum("docs", "documents"))


def version_share(m, f: Slice) -> DataFrame:
    """Each known app version's percentage of the listed versions' documents. Filters P S."""
    return measures.share_of_total(documents_by_version(m, f), "docs").orderBy(F.desc("docs"), "app_version")


def top_specialties_share(m, f: Slice, k: int = 10) -> DataFrame:
    """The top specialty labels with each one's percentage of the top labels' total. Filters P S."""
    rows = top_specialties(m, f, k)
    return measures.share_of_total(rows, "docs").orderBy(F.desc("docs"), F.asc_nulls_last("specialty"))


def documents_by_month_running_total(m, f: Slice) -> DataFrame:
    """Monthly documents with the cumulative total over the slice; absent months not filled. Filters P S T."""
    return measures.running_total(documents_by_month(m, f), "month", "docs").orderBy("month")


def busiest_slice(m, days: int = 30) -> Slice:
    """The last days up to the latest document day, in the known state and the type with most documents then.

    Ties go to the smaller state, then the smaller type. Without such a document the slice has no state or type.
    """
    last = m.docs_daily.agg(F.max("day")).first()[0]
    if last is None:
        return Slice()
    recent = Slice.last_days(last, days)
    top = (apply_slice(m.docs_daily, recent).where(F.col("state") != F.lit(L.UNKNOWN_STATE))
           .groupBy("state", "doc_type_id").agg(_count_sum()).orderBy(F.desc("docs"), "state", "doc_type_id").first())
    return recent if top is None else Slice(recent.start, recent.end, state=top["state"], doc_type=top["doc_type_id"])
