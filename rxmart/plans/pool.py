"""Serial-pool reports: holders, issuers of numbered types, coverage gaps and largest pools.

Pool pairs carry the licence state; issuers carry the document state. The gap
(issuers of a numbered type without a pool pair for it) matches pairs on
(prescriber, type) whatever their state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions.slices import Slice, apply_slice
from rxmart.operators import measures
from rxmart.sources.schemas import NUMBERED_DOC_TYPES


def _pairs(m, f: Slice) -> DataFrame:
    pool = m.snap_serial_pool
    if f.state is not None:
        pool = pool.where(F.col("state") == F.lit(f.state))
    return pool


def pool_by_type(m, f: Slice) -> DataFrame:
    """Per numbered type: holders with and without stock, never and already used, serial totals. Filters S."""
    return _pairs(m, f).groupBy("doc_type_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("holders"),
        F.count_if(F.col("available") > 0).cast("bigint").alias("with_stock"),
        F.count_if(F.col("available") == 0).cast("bigint").alias("without_stock"),
        F.count_if(F.col("used") == 0).cast("bigint").alias("never_used"),
        F.count_if(F.col("used") > 0).cast("bigint").alias("already_used"),
        F.sum("available").cast("bigint").alias("available"),
        F.sum("used").cast("bigint").alias("used"),
    )


def _numbered_issuing(m, f: Slice) -> DataFrame:
    """(prescriber, type, docs) rows of numbered types in the slice's period and document state."""
    if f.all_time:
        rows = apply_slice(m.snap_prescriber_type, f, period=False, doc_type=False)
    else:
        rows = apply_slice(m.prescriber_type_daily, f, doc_type=False)
    return rows.where(F.col("doc_type_id").isin(*NUMBERED_DOC_TYPES)).select("prescriber_id", "doc_type_id", "docs")


def pool_issuers(m, f: Slice) -> DataFrame:
    """Distinct issuers and documents of each numbered type. Filters P S."""
    return _numbered_issuing(m, f).groupBy("doc_type_id").agg(
        F.count_distinct("prescriber_id").cast("bigint").alias("issuers"),
        F.sum("docs").cast("bigint").alias("docs"),
    )


def pool_gap(m, f: Slice) -> DataFrame:
    """Distinct issuers of each numbered type holding no pool pair for it. Filters P S (issuers only)."""
    issuers = _numbered_issuing(m, f).select("prescriber_id", "doc_type_id").distinct()
    held = m.snap_serial_pool.select("prescriber_id", "doc_type_id")
    return (
        issuers.join(held, ["prescriber_id", "doc_type_id"], "left_anti")
        .groupBy("doc_type_id").agg(F.count(F.lit(1)).cast("bigint").alias("gap"))
    )


def pool_coverage(m, f: Slice) -> DataFrame:
    """Pool holder counts per type (licence state) with the period's issuers, documents and gap."""
    return (
        pool_by_type(m, f)
        .join(pool_issuers(m, f), "doc_type_id", "left")
        .join(pool_gap(m, f), "doc_type_id", "left")
        .select(
            "doc_type_id", "holders", "with_stock", "without_stock", "never_used", "already_used",
            "available", "used",
            F.coalesce("issuers", F.lit(0)).cast("bigint").alias("issuers"),
            F.coalesce("docs", F.lit(0)).cast("bigint").alias("docs"),
            F.coalesce("gap", F.lit(0)).cast("bigint").alias("gap"),
        )
        .orderBy("doc_type_id")
    )


def pool_kpis(m, f: Slice) -> DataFrame:
    """Headline pool figures over all numbered types."""
    return measures.pool_kpis(pool_coverage(m, f))


def pool_rates(m, f: Slice) -> DataFrame:
    """Per type: pool use rate and adoption relative to documents issued."""
    return measures.pool_rates(pool_coverage(m, f)).orderBy("doc_type_id")


def _described_pairs(m, f: Slice) -> DataFrame:
    who = m.dim_prescriber.select("prescriber_id", "licence_no", "name")
    return _pairs(m, f).join(who, "prescriber_id", "left").select(
        "prescriber_id", "doc_type_id", "licence_no", "name", "state", "available", "used"
    )


def largest_pools(m, f: Slice, k: int = 15) -> DataFrame:
    """The ``k`` prescriber-type pairs with most available serials. Filters S."""
    return _described_pairs(m, f).orderBy(F.desc("available"), "prescriber_id", "doc_type_id").limit(k)


def largest_consumers(m, f: Slice, k: int = 15) -> DataFrame:
    """The ``k`` prescriber-type pairs with most used serials (used above zero). Filters S."""
    return (
        _described_pairs(m, f).where(F.col("used") > 0)
        .orderBy(F.desc("used"), "prescriber_id", "doc_type_id").limit(k)
    )


def consumer_use_rates(m, f: Slice, k: int = 15) -> DataFrame:
    """Use rate of each of the ``k`` largest consumers."""
    return measures.consumer_use_rates(largest_consumers(m, f, k)).orderBy(
        F.desc("used"), "prescriber_id", "doc_type_id")
