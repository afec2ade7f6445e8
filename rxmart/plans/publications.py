"""Published reports: one table that answers every choice of period, state and document type.

A dashboard opens the same reports for many slices. Instead of one job for each, these jobs build all
slices together from the daily facts and publish them as one table, replaced in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions import labels as L
from rxmart.operators import cubes
from rxmart.operators.tables import TableStore, union_all
from rxmart.plans import loads

REPORT_DAYS = (365, 90, 30, 7)
RANKING_DAYS = (120, 90, 60, 30, 7)
RANKED = 20
TOP_SPECIALTIES, TOP_DRUGS = 10, 15
SLICE = ["period", "state", "doc_type_id"]


def latest_day(m):
    """The latest document day, or None without documents."""
    return m.docs_daily.agg(F.max("day")).first()[0]


# reports of the documents page --------------------------------------------------------

def document_reports(m) -> DataFrame:
    """Counts, months, states, types, specialties, drugs, channels and versions for every slice.

    ``label`` names the row's group and ``month`` its month, where the report has one. Reports
    that no document type filters stand under type 0 only. Drugs cover whole months.
    """
    last = latest_day(m)
    if last is None:
        return m.spark.createDataFrame([], "period string, state string, doc_type_id int, report string, month string, "
                                           "label string, value bigint")
    periods = cubes.periods_ending(last, REPORT_DAYS)
    no_month, no_type, month = F.lit("").alias("month"), F.lit(L.ALL_TYPES).alias("doc_type_id"), L.month_of("day").alias("month")

    def report(name: str, rows: DataFrame, over=("state",), top: int | None = None, when=cubes.inside, time: str = "day") -> DataFrame:
        """``rows`` have state, doc_type_id, month, label, value and the time that places them in a period."""
        keys = ["state", "doc_type_id", "month", "label"]
        sums = cubes.with_totals(cubes.period_sums(rows, keys, "value", periods, when, time), keys, over, periods)
        out = cubes.by_period(sums, keys, periods)
        if top:
            out = cubes.top_of_each(out, SLICE, [F.desc("value"), F.asc_nulls_last("label")], top)
        return out.select(*SLICE, F.lit(name).alias("report"), "month", "label", "value")

    docs = m.docs_daily.withColumn("unsigned", F.col("docs") - F.col("signed"))
    counts = {"issued": "docs", "signed": "signed", "unsigned": "unsigned", "cancelled": "cancelled"}
    each = F.explode(F.array(*[F.struct(F.lit(label).alias("label"), F.col(c).alias("value")) for label, c in counts.items()]))
    both = ("state", "doc_type_id")
    specialties = m.specialty_daily.join(m.src.specialty.select("specialty_id", F.col("specialty").alias("label")), "specialty_id")
    known = lambda c: F.col(c) != F.lit(L.UNKNOWN)
    return union_all([
        report("kpis", docs.select("day", *both, no_month, each.alias("n")).select("day", *both, "month", "n.*"), both),
        report("month", docs.select("day", *both, month, F.lit("").alias("label"), F.col("docs").alias("value")), both),
        report("state", docs.select("day", *both, no_month, F.col("state").alias("label"), F.col("docs").alias("value")), both),
        report("type", docs.select("day", "state", no_type, no_month, F.col("doc_type_id").cast("string").alias("label"),
                                   F.col("docs").alias("value"))),
        report("specialty", specialties.select("day", "state", no_type, no_month, "label", F.col("docs").alias("value")), top=TOP_SPECIALTIES),
        report("channel", m.channel_daily.where(known("channel"))
               .select("day", "state", no_type, month, F.col("channel").alias("label"), F.col("docs").alias("value"))),
        report("version", m.version_daily.where(known("app_version"))
               .select("day", "state", no_type, no_month, F.col("app_version").alias("label"), F.col("docs").alias("value"))),
        report("drug", m.drug_monthly.select(F.col("month").alias("in_month"), *both, no_month, F.col("drug").alias("label"),
                                             F.col("items").alias("value")), both, TOP_DRUGS, cubes.inside_month, "in_month"),
    ])


# audit rankings -----------------------------------------------------------------------

def audit_rankings(m, k: int = RANKED) -> DataFrame:
    """The ``k`` first prescribers and institutions of every slice by documents, patients and busiest day.

    Only the ranking by documents follows the document type; the others stand under type 0.
    Distinct patients are exact in every slice: a patient counts once, whatever days and states.
    """
    last = latest_day(m)
    if last is None:
        return m.spark.createDataFrame([], "period string, state string, doc_type_id int, ranking string, position int, "
                                           "entity string, value bigint")
    periods = cubes.periods_ending(last, RANKING_DAYS)
    licensed = m.src.prescriber.select("prescriber_id")

    def ranked(name: str, rows: DataFrame, entity: str, value: str, *then) -> DataFrame:
        top = cubes.top_of_each(rows, SLICE, [F.desc(value), *then, F.asc(entity)], k)
        return top.select(*SLICE, F.lit(name).alias("ranking"), "position", F.col(entity).cast("string").alias("entity"),
                          F.col(value).cast("bigint").alias("value"))

    keys = ["prescriber_id", "state", "doc_type_id"]
    volumes = cubes.period_sums(m.prescriber_type_daily, keys, "docs", periods).join(licensed, "prescriber_id", "left_semi")
    volumes = cubes.by_period(cubes.with_totals(volumes, keys, ("state", "doc_type_id"), periods), keys, periods, "docs")
    patients = _patients(m.prescriber_patient_daily, "prescriber_id", periods).join(licensed, "prescriber_id", "left_semi")
    peaks = _peak_days(m, periods).join(licensed, "prescriber_id", "left_semi")
    return union_all([
        ranked("volume", volumes, "prescriber_id", "docs"),
        ranked("patients", patients, "prescriber_id", "patients"),
        ranked("peak_day", peaks, "prescriber_id", "docs", F.desc("patients")),
        ranked("institutions", _institution_patients(m, periods), "institution_key", "patients"),
    ])


def _patients(pairs: DataFrame, owner: str, periods) -> DataFrame:
    """Distinct patients of every owner per period, by state and over all states."""
    latest = pairs.groupBy(owner, "state", "patient_id").agg(F.max("day").alias("day"))
    overall = latest.groupBy(owner, "patient_id").agg(F.max("day").alias("day")).withColumn("state", F.lit(L.ALL_STATES))
    counts = cubes.period_counts(latest, [owner, "state"], periods).unionByName(cubes.period_counts(overall, [owner, "state"], periods))
    return cubes.by_period(counts, [owner, "state"], periods, "patients").withColumn("doc_type_id", F.lit(L.ALL_TYPES))


def _institution_patients(m, periods) -> DataFrame:
    """Distinct patients of every institution; over all history it stands under its greatest state only."""
    facilities = m.src.facility.select("facility_id", L.institution_key("registry_code", "facility_id").alias("institution_key"))
    seen = m.facility_patient_daily.groupBy("facility_id", "state", "patient_id").agg(F.max("day").alias("day"))
    rows = _patients(seen.join(facilities, "facility_id"), "institution_key", periods)
    all_time = F.col("period") == F.lit(cubes.ALL_TIME)
    total = F.col("state") == F.lit(L.ALL_STATES)
    home = rows.where(all_time).groupBy("period", "institution_key", "doc_type_id").agg(
        F.max(F.when(~total, F.col("state"))).alias("state"), F.max(F.when(total, F.col("patients"))).alias("patients"))
    return rows.where(~all_time | total).unionByName(home)


def _peak_days(m, periods) -> DataFrame:
    """Every prescriber's signed day with most documents per period, with the patients of that day.

    Over all states a period's days are added up first; over all history the best day within one
    state counts, as in the stored peak days.
    """
    signed = (m.conformed().where(F.col("signed") & F.col("prescriber_id").isNotNull())
              .groupBy("prescriber_id", "state", "day").agg(F.count(F.lit(1)).alias("docs")))
    pairs = m.prescriber_patient_daily
    here = pairs.groupBy("prescriber_id", "state", "day").agg(F.count(F.lit(1)).alias("patients"))
    anywhere = pairs.groupBy("prescriber_id", "day").agg(F.count_distinct("patient_id").alias("patients"))
    by_state = signed.join(here, ["prescriber_id", "state", "day"], "left")
    overall = signed.groupBy("prescriber_id", "day").agg(F.sum("docs").alias("docs")).join(anywhere, ["prescriber_id", "day"], "left")

    # The smallest of these has most documents, then the earliest day, then the first state.
    first = F.struct((-F.col("docs")).alias("less"), "day", "state", F.coalesce("patients", F.lit(0)).alias("patients"))

    def best(rows: DataFrame, keys: list[str], wanted: dict) -> DataFrame:
        found = rows.groupBy(*keys).agg(*[F.min(F.when(cubes.inside("day", start), first)).alias(p) for p, start in wanted.items()])
        each = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.col(p).alias("best")) for p in wanted]))
        return found.select(*keys, each.alias("_in")).where("_in.best IS NOT NULL").select(
            "_in.period", *keys, (-F.col("_in.best.less")).alias("docs"), F.col("_in.best.patients").alias("patients"))

    every = F.lit(L.ALL_STATES)
    recent = {p: start for p, start in periods.items() if p != cubes.ALL_TIME}
    return union_all([
        best(by_state, ["prescriber_id", "state"], periods),
        best(overall.withColumn("state", every), ["prescriber_id"], recent).withColumn("state", every),
        best(by_state, ["prescriber_id"], {cubes.ALL_TIME: None}).withColumn("state", every),
    ]).withColumn("doc_type_id", F.lit(L.ALL_TYPES))


# publishing ---------------------------------------------------------------------------

REPORT_FACTS = ("docs_daily", "channel_daily", "version_daily", "prescriber_daily", "drug_monthly")
RANKING_FACTS = ("docs_daily", "prescriber_type_daily", "prescriber_patient_daily", "facility_patient_daily")


def _publish(store: TableStore, m, name: str, needed: tuple[str, ...], build) -> DataFrame:
    """Write the daily facts that all slices share, then the slices; readers keep the old table until the end."""
    staging = store.for_release()
    loads.materialise_enriched(staging, m)
    loads.write_facts(staging, m, needed)
    return store.replace_table(name, build(m))


def publish_document_reports(store: TableStore, m) -> DataFrame:
    """Publish :func:`document_reports` as the table ``document_reports``."""
    return _publish(store, m, "document_reports", REPORT_FACTS, document_reports)


def publish_audit_rankings(store: TableStore, m) -> DataFrame:
    """Publish :func:`audit_rankings` as the table ``audit_rankings``."""
    return _publish(store, m, "audit_rankings", RANKING_FACTS, audit_rankings)
