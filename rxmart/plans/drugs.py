"""Drug monitoring: gains and losses over a year, and drugs prescribed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions import labels as L


def places(rows: DataFrame, by: str, value: str, text: str, name: str) -> DataFrame:
    """Number the rows of each ``by`` group from 1 by falling ``value``, then rising ``text``.

    Rows are counted per value and first letters; a running total over these few counts gives every such
    part its first number, so not even a group of all drugs is sorted in one task.
    """
    part = [by, value, "_head"]
    headed = rows.withColumn("_head", F.substring(text, 1, 3))
    before = Window.partitionBy(by).orderBy(F.desc(value), "_head").rowsBetween(Window.unboundedPreceding, -1)
    counts = headed.groupBy(*part).count().select(*part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*part).orderBy(text))
    return (headed.withColumn("_inside", inside).join(counts, part)
            .select(by, text, (F.col("_before") + F.col("_inside")).cast("int").alias(name)))


def drug_trends(m) -> DataFrame:
    """Items, share and place of every drug in the last twelve whole months and in the twelve before, per state and overall."""
    last = m.docs_daily.agg(F.trunc(F.max("day"), "month").alias("e"))
    bounds = last.select(*[F.date_format(F.add_months("e", -n), "yyyy-MM").alias(name) for n, name in ((24, "older"), (12, "newer"), (0, "open"))]).first()
    recent = m.drug_monthly.where(F.col("month").between(bounds.older or "", bounds.open or "") & (F.col("month") != F.lit(bounds.open or "")))
    year = F.col("month") >= F.lit(bounds.newer or "")
    per_state = recent.groupBy("state", "drug").agg(F.sum(F.when(year, F.col("items")).otherwise(0)).alias("items"),
                                                    F.sum(F.when(~year, F.col("items")).otherwise(0)).alias("items_before"))
    overall = per_state.groupBy("drug").agg(F.sum("items").alias("items"), F.sum("items_before").alias("items_before"))
    rows = per_state.unionByName(overall.withColumn("state", F.lit(L.ALL_STATES)))
    totals = rows.groupBy("state").agg(F.sum("items").alias("_all"), F.sum("items_before").alias("_all_before"))
    out = rows.join(totals, "state")
    for value, place in (("items", "position"), ("items_before", "position_before")):
        out = out.join(places(rows.where(F.col(value) > 0).select("state", "drug", value), "state", value, "drug", place), ["state", "drug"], "left")
    share = lambda value, total: F.try_divide(F.col(value) * F.lit(100.0), F.col(total))
    return out.select("state", "drug", "items", "items_before", share("items", "_all").alias("share"),
                      share("items_before", "_all_before").alias("share_before"), "position", "position_before")


def co_prescribed_drugs(m) -> DataFrame:
    """Pairs of drugs that share a document, and how much more often than chance they do."""
    labels = m.src.drug.select("drug_id", L.normalized_drug("drug_text").alias("drug")).where(F.col("drug") != F.lit(L.UNKNOWN))
    held = (m.src.item.select("doc_id", "drug_id").distinct().join(labels, "drug_id")
            .join(m.src.document.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "drug").distinct())
    docs = held.groupBy("drug").agg(F.count(F.lit(1)).alias("docs"))
    total = held.agg(F.count_distinct("doc_id").alias("all_docs"))
    pairs = (held.withColumnRenamed("drug", "drug_a").join(held.withColumnRenamed("drug", "drug_b"), "doc_id").where("drug_a < drug_b")
             .groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("docs")))
    return (pairs.join(docs.toDF("drug_a", "docs_a"), "drug_a").join(docs.toDF("drug_b", "docs_b"), "drug_b").crossJoin(F.broadcast(total))
            .select("drug_a", "drug_b", "docs", "docs_a", "docs_b",
                    (F.col("docs").cast("double") * F.col("all_docs") / (F.col("docs_a").cast("double") * F.col("docs_b"))).alias("lift")))
