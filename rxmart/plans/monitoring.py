"""Activity monitoring: bursts and unusual days of prescribers, cohorts, type mixes, trends and pools to restock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions import labels as L
from rxmart.operators import drug_spellings, facts, measures
from rxmart.operators.tables import union_all

BURST = "INTERVAL 300 SECONDS"
SEVERITIES = (5, 3, 2)  # times a day's average
RESTOCK_PERCENT = 90
NEED_DAYS = 30


def issuance_bursts(m) -> DataFrame:
    """Each prescriber's most signed documents within five minutes, their first moment and distinct patients.

    The window from each document on holds what was issued before its end, less what was issued before
    the document: two running counts. These run inside single hours, to which the first five minutes of the
    next hour are added, so a prescriber with very many documents is dealt out over many tasks.
    """
    signed = (m.conformed(patient=True).where(F.col("signed") & F.col("prescriber_id").isNotNull())
              .select("prescriber_id", "issued_at", "patient_id"))
    moments = signed.groupBy("prescriber_id", F.col("issued_at").alias("at")).agg(F.count(F.lit(1)).alias("docs"))

    def hour(at: str) -> str:
        return f"struct(to_date({at}) AS day, hour({at}) AS hour)"

    own = moments.withColumn("slice", F.expr(hour("at")))
    later = moments.withColumn("slice", F.expr(hour(f"at - {BURST}"))).where(F.col("slice") != F.expr(hour("at")))
    # At one moment, windows end before documents count.
    ends = own.selectExpr("prescriber_id", "slice", f"at + {BURST} AS at", "0 AS kind", "0L AS docs", "at AS start")
    starts = own.selectExpr("prescriber_id", "slice", "at", "1 AS kind", "docs", "at AS start")
    after = later.selectExpr("prescriber_id", "slice", "at", "1 AS kind", "docs", "CAST(NULL AS TIMESTAMP_NTZ) AS start")
    counted = measures.running_total(union_all([ends, starts, after]), ["at", "kind"], "docs", ["prescriber_id", "slice"], "so_far")
    change = F.when(F.col("kind") == 0, F.col("so_far")).otherwise(F.col("docs") - F.col("so_far"))
    windows = counted.where("start IS NOT NULL").groupBy("prescriber_id", "start").agg(F.sum(change).alias("docs"))
    best = windows.groupBy("prescriber_id").agg(F.min(F.struct((-F.col("docs")).alias("less"), "start")).alias("best")).select(
        "prescriber_id", F.col("best.start").alias("window_start"), (-F.col("best.less")).alias("docs"))
    within = F.expr(f"issued_at >= window_start AND issued_at < window_start + {BURST}")
    patients = (signed.join(best, "prescriber_id").where(within)
                .groupBy("prescriber_id").agg(F.count_distinct("patient_id").alias("patients")))
    return best.join(patients, "prescriber_id").select("prescriber_id", "window_start", "docs", "patients")


def daily_volume_anomalies(m) -> DataFrame:
    """Prescriber days with at least twice the documents of that day's average prescriber.

    Ratios are compared in whole numbers, so a ratio of exactly three has severity three.
    """
    days = m.prescriber_daily.groupBy("day", "prescriber_id").agg(F.sum("docs").alias("docs"))
    averages = days.groupBy("day").agg(F.sum("docs").alias("total"), F.count(F.lit(1)).alias("people"))
    joined = days.join(averages, "day").withColumn("expected", F.col("total") / F.col("people"))
    severity = F.coalesce(*[F.when(F.col("docs") * F.col("people") >= n * F.col("total"), n) for n in SEVERITIES])
    return joined.withColumn("severity", severity).where("severity IS NOT NULL").select(
        "day", "prescriber_id", "docs", "expected", (F.col("docs") / F.col("expected")).alias("ratio"), "severity")


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def signup_cohorts(m) -> DataFrame:
    """People by sign-up month, and how many of them issue documents in each month since, up to the latest one.

    A person counts once a month, whatever their licences; months without issuers are kept.
    """
    holders = m.src.prescriber.select("person_id").distinct()
    joined_on = m.src.person.where(F.col("terms_accepted_on").isNotNull()).select("person_id", L.month_of("terms_accepted_on").alias("cohort"))
    people = joined_on.join(holders, "person_id", "left_semi")
    active = (facts.issuing_people(m.prescriber_daily, m.src.prescriber)
              .select("person_id", L.month_of("day").alias("month")).distinct())
    issuers = (people.join(active, "person_id").withColumn("age", _month_number(F.col("month")) - _month_number(F.col("cohort")))
               .groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("issuers")))
    last = m.docs_daily.agg(L.month_of(F.max("day")).alias("last"))
    sizes = people.groupBy("cohort").agg(F.count(F.lit(1)).alias("people")).join(F.broadcast(last), F.col("cohort") <= F.col("last"))
    grid = sizes.select("cohort", "people", F.explode(F.sequence(F.lit(0), _month_number(F.col("last")) - _month_number(F.col("cohort")))).alias("age"))
    return grid.join(issuers, ["cohort", "age"], "left").select("cohort", "age", "people", F.coalesce("issuers", F.lit(0)).alias("issuers"))


def folded_type_mixes(m) -> DataFrame:
    """Documents per type of every state, prescriber and institution, small types folded into one last row."""
    def owned(kind: str, rows: DataFrame, owner: Column) -> DataFrame:
        return rows.groupBy(F.lit(kind).alias("kind"), owner.cast("string").alias("owner"), "doc_type_id").agg(F.sum("docs").alias("docs"))

    signed = (m.conformed().where(F.col("signed") & F.col("facility_found"))
              .groupBy("facility_id", "doc_type_id").agg(F.count(F.lit(1)).alias("docs")))
    keys = m.src.facility.select("facility_id", L.institution_key("registry_code", "facility_id").alias("institution_key"))
    mixes = union_all([
        owned("state", m.docs_daily, F.col("state")),
        owned("prescriber", m.prescriber_type_daily, F.col("prescriber_id")),
        owned("institution", signed.join(keys, "facility_id"), F.col("institution_key")),
    ])
    return measures.fold_small_shares(mixes, "doc_type_id", "docs", [F.desc("docs"), "doc_type_id"], by=["kind", "owner"])


def issuer_trend_by_state(m) -> DataFrame:
    """Average monthly change of issuing people over closed months, for every known state and overall."""
    last = m.docs_daily.agg(L.month_of(F.max("day"))).first()[0]
    return measures.issuer_trend(m.issuers_monthly, last or "", by=["state"])


def pool_restock(m) -> DataFrame:
    """Serial pools that are exhausted or nearly used up, with what their holder issued in the last days."""
    last = m.docs_daily.agg(F.max("day")).first()[0]
    low = (F.col("available") == 0) | (100 * F.col("used") >= RESTOCK_PERCENT * (F.col("available") + F.col("used")))
    recent = m.prescriber_type_daily.where(F.col("day") >= F.date_sub(F.lit(last), NEED_DAYS))
    need = recent.groupBy("prescriber_id", "doc_type_id").agg(F.sum("docs").alias("recent_docs"))
    return m.snap_serial_pool.where(low).join(need, ["prescriber_id", "doc_type_id"], "left").select(
        "prescriber_id", "doc_type_id", "state", "available", "used", F.coalesce("recent_docs", F.lit(0)).alias("recent_docs"))


def suggest_drug_spellings(m) -> DataFrame:
    """For each prescribed drug text, the more common text that it probably misspells."""
    texts = m.drug_monthly.where(F.col("drug") != F.lit(L.UNKNOWN)).groupBy("drug").agg(F.sum("items").alias("items"))
    return drug_spellings.suggest_spellings(texts)


def issuer_flow(m) -> DataFrame:
    """Issuing people per month by where they come from: new, kept or returned; and those lost since the month before.

    For every known state and overall, from its first month with people to the latest document month.
    """
    people = (facts.issuing_people(m.prescriber_daily, m.src.prescriber)
              .select("state", "person_id", _month_number(L.month_of("day")).alias("month")).distinct())
    everywhere = people.select(F.lit(L.ALL_STATES).alias("state"), "person_id", "month").distinct()
    months = people.where(F.col("state") != F.lit(L.UNKNOWN_STATE)).unionByName(everywhere)
    # A person has at most one row a month.
    own = Window.partitionBy("state", "person_id").orderBy("month")
    seen = months.withColumn("earlier", F.lag("month").over(own)).withColumn("later", F.lead("month").over(own))
    came = seen.select("state", "month", F.when(F.col("earlier").isNull(), "newcomers").when(F.col("earlier") == F.col("month") - 1, "kept")
                       .otherwise("returned").alias("kind"))
    left = seen.where(F.col("later").isNull() | (F.col("later") > F.col("month") + 1)).select(
        "state", (F.col("month") + 1).alias("month"), F.lit("lost").alias("kind"))
    kinds = ("newcomers", "kept", "returned", "lost")
    counts = came.unionByName(left).groupBy("state", "month").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    last = m.docs_daily.agg(_month_number(L.month_of(F.max("day"))).alias("last"))
    spans = months.groupBy("state").agg(F.min("month").alias("first")).crossJoin(F.broadcast(last))
    grid = spans.select("state", F.explode(F.sequence("first", "last")).alias("month"))
    filled = grid.join(counts, ["state", "month"], "left").fillna(0, list(kinds))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return filled.select("state", name.alias("month"), (F.col("newcomers") + F.col("kept") + F.col("returned")).alias("people"), *kinds)
