"""The laws a correct mart satisfies, checked as one DataFrame (one row per law)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions.slices import Slice
from rxmart.operators.tables import union_all
from rxmart.plans import prescribers


def _value(df: DataFrame, law: str, side: str, expr) -> DataFrame:
    return df.agg(F.coalesce(expr, F.lit(0)).cast("bigint").alias("v")).select(
        F.lit(law).alias("law"), F.lit(side).alias("side"), "v")


def mart_invariants(m) -> DataFrame:
    """Expected and actual value of each law and whether they agree.

    Laws: the daily document facts sum to the distinct documents; the prescriber
    facts sum to the issuance rows; recently active plus the four inactivity bands
    cover every issuing person; pool pairs split by stock and by use cover every
    pair. Each side is a one-row aggregate; the sides are paired by a grouped
    aggregate over their union.
    """
    docs = m.src.document.select("doc_id").distinct()
    count = F.count(F.lit(1))
    total = F.sum("docs")
    span = m.activity_span.where(F.col("state") == F.lit("**"))
    recent = prescribers.recent_issuers(m, Slice())
    bands = prescribers.inactivity_bands(m, Slice())
    pool = m.snap_serial_pool
    parts = [
        _value(docs, "docs_daily sums to distinct documents", "expected", count),
        _value(m.docs_daily, "docs_daily sums to distinct documents", "actual", total),
        _value(docs, "channel_daily sums to distinct documents", "expected", count),
        _value(m.channel_daily, "channel_daily sums to distinct documents", "actual", total),
        _value(docs, "version_daily sums to distinct documents", "expected", count),
        _value(m.version_daily, "version_daily sums to distinct documents", "actual", total),
        _value(m.issuance, "prescriber_daily sums to issuance rows", "expected", count),
        _value(m.prescriber_daily, "prescriber_daily sums to issuance rows", "actual", total),
        _value(m.issuance, "prescriber_type_daily sums to issuance rows", "expected", count),
        _value(m.prescriber_type_daily, "prescriber_type_daily sums to issuance rows", "actual", total),
        _value(span, "recent and inactive people cover every issuing person", "expected", count),
        _value(union_all([recent.select(F.col("people").alias("n")), bands.select(F.col("people").alias("n"))]),
               "recent and inactive people cover every issuing person", "actual", F.sum("n")),
        _value(pool, "pool pairs with and without stock cover every pair", "expected", count),
        _value(pool, "pool pairs with and without stock cover every pair", "actual",
               F.count_if(F.col("available") > 0) + F.count_if(F.col("available") == 0)),
        _value(pool, "pool pairs never and already used cover every pair", "expected", count),
        _value(pool, "pool pairs never and already used cover every pair", "actual",
               F.count_if(F.col("used") == 0) + F.count_if(F.col("used") > 0)),
    ]
    return (
        union_all(parts).groupBy("law").agg(
            F.max(F.when(F.col("side") == "expected", F.col("v"))).alias("expected"),
            F.max(F.when(F.col("side") == "actual", F.col("v"))).alias("actual"),
        )
        .withColumn("ok", F.col("expected") == F.col("actual"))
        .orderBy("law")
    )
