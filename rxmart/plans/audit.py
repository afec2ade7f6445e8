"""Audit rankings and drill-downs: prescribers and institutions with unusual activity.

The rankings have no threshold or baseline: they list the top ``k`` by a measure,
with a position column. Every ordering ends with the row's key, so ties resolve
the same way on every run. Drill-downs answer for one prescriber, day or
institution key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions import labels as L
from rxmart.functions.slices import Slice, apply_slice, clamp_k
from rxmart.operators import facts, measures, snapshots
from rxmart.operators.enrich import select_institution


def _describe(m, rows: DataFrame) -> DataFrame:
    """Keep prescribers with a licence row and add licence number, state and name."""
    who = m.dim_prescriber.select("prescriber_id", "licence_no", "licence_state", "name")
    return rows.join(who, "prescriber_id", "inner")


def _rank(rows: DataFrame, order: list, k: int, columns: list[str]) -> DataFrame:
    top = rows.orderBy(*order).limit(k)
    return measures.with_position(top, order).select("position", *columns).orderBy("position")


def _volumes(m, f: Slice) -> DataFrame:
    """Documents issued in the slice per licensed prescriber."""
    if f.all_time:
        base = apply_slice(m.snap_prescriber_type, f, period=False)
    else:
        base = apply_slice(m.prescriber_type_daily, f)
    per = base.groupBy("prescriber_id").agg(F.sum("docs").cast("bigint").alias("docs"))
    return _describe(m, per).select("prescriber_id", "licence_no", "licence_state", "name", "docs")


def rank_by_volume(m, f: Slice, k=20) -> DataFrame:
    """Prescribers by documents issued in the slice, signed or not. Filters P S T."""
    rows = _volumes(m, f)
    return _rank(rows, [F.desc("docs"), F.asc("prescriber_id")], clamp_k(k), rows.columns)


def number_by_volume(m, f: Slice) -> DataFrame:
    """Every licensed prescriber with documents in the slice, numbered by their count. Filters P S T."""
    return measures.number_rows(_volumes(m, f), "docs", "prescriber_id").orderBy("position")


def rank_by_patients(m, f: Slice, k=20) -> DataFrame:
    """Prescribers by distinct patients in the period and state (never a sum over states). Filters P S."""
    if f.all_time:
        per = m.snap_prescriber_patients.where(
            F.col("state") == F.lit(f.state if f.state is not None else L.ALL_STATES)
        ).select("prescriber_id", "patients")
    else:
        per = (
            apply_slice(m.prescriber_patient_daily, f, doc_type=False)
            .groupBy("prescriber_id").agg(F.count_distinct("patient_id").cast("bigint").alias("patients"))
        )
    order = [F.desc("patients"), F.asc("prescriber_id")]
    cols = ["prescriber_id", "licence_no", "licence_state", "name", "patients"]
    return _rank(_describe(m, per), order, clamp_k(k), cols)


def rank_by_peak_day(m, f: Slice, k=20) -> DataFrame:
    """Prescribers by their busiest signed day in the period, states summed. Filters P S.

    The day's patients are distinct over all of that prescriber's documents that
    day (same state filter), signed or not.
    """
    signed = (
        apply_slice(m.issuance, f, doc_type=False).where(F.col("signed"))
        .groupBy("prescriber_id", "day").agg(F.count(F.lit(1)).alias("docs"))
    )
    best = facts.best_day(signed, ["prescriber_id"])
    patients = (
        apply_slice(m.prescriber_patient_daily, f, doc_type=False)
        .groupBy("prescriber_id", "day").agg(F.count_distinct("patient_id").alias("patients"))
    )
    rows = best.join(patients, ["prescriber_id", "day"], "left").select(
        "prescriber_id", "day", "docs", F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients")
    )
    order = [F.desc("docs"), F.desc("patients"), F.asc("prescriber_id")]
    cols = ["prescriber_id", "licence_no", "licence_state", "name", "day", "docs", "patients"]
    return _rank(_describe(m, rows), order, clamp_k(k), cols)


def rank_by_peak_day_all_time(m, f: Slice, k=20) -> DataFrame:
    """All-time: each prescriber's best single-state peak day (most docs, earliest day, lowest state). Filters S."""
    rows = m.peak_day
    if f.state is not None:
        rows = rows.where(F.col("state") == F.lit(f.state))
    # At most one peak-day row per prescriber and state, so each window group is
    # bounded by the number of states.
    w = Window.partitionBy("prescriber_id").orderBy(F.desc("docs"), F.asc("day"), F.asc("state"))
    chosen = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    order = [F.desc("docs"), F.desc("patients"), F.asc("prescriber_id")]
    cols = ["prescriber_id", "licence_no", "licence_state", "name", "state", "day", "docs", "patients"]
    return _rank(_describe(m, chosen), order, clamp_k(k), cols)


def _institution_rows(inst: DataFrame) -> DataFrame:
    return inst.withColumn("institution", F.coalesce("institution", "institution_key"))


INSTITUTION_COLUMNS = ["institution_key", "institution", "registry_code", "state", "facilities", "prescribers",
                       "patients"]


def rank_institutions(m, f: Slice, k=20) -> DataFrame:
    """Institutions by distinct patients on signed documents in the period and state. Filters P S.

    The period and state filter facility-patient rows before aggregation; the
    prescriber count ignores them.
    """
    rows = apply_slice(m.facility_patient_daily, f, doc_type=False)
    inst = snapshots.institution_measures(rows, m.src.facility, m.src.person, m.affiliation_links)
    order = [F.desc("patients"), F.asc("institution_key")]
    return _rank(_institution_rows(inst), order, clamp_k(k), INSTITUTION_COLUMNS)


def rank_institutions_all_time(m, f: Slice, k=20) -> DataFrame:
    """All-time institutions by distinct patients; a state keeps institutions whose greatest state it is."""
    inst = m.snap_institution
    if f.state is not None:
        inst = inst.where(F.col("state") == F.lit(f.state))
    order = [F.desc("patients"), F.asc("institution_key")]
    return _rank(_institution_rows(inst), order, clamp_k(k), INSTITUTION_COLUMNS)


# prescriber drill-downs ----------------------------------------------------

def prescriber_type_mix(m, prescriber_id: int, f: Slice) -> DataFrame:
    """One prescriber's documents per type with the slice total on each row. Filters P S."""
    rows = apply_slice(m.prescriber_type_daily, f, doc_type=False).where(
        F.col("prescriber_id") == F.lit(prescriber_id))
    per = rows.groupBy("doc_type_id").agg(F.sum("docs").cast("bigint").alias("docs"))
    total = F.sum("docs").over(measures.window_over(None)).cast("bigint")
    return per.select("doc_type_id", "docs", total.alias("total")).orderBy(F.desc("docs"), "doc_type_id")


def prescriber_monthly(m, prescriber_id: int, f: Slice) -> DataFrame:
    """One prescriber's documents per month. Filters P S."""
    return (
        apply_slice(m.prescriber_daily, f, doc_type=False)
        .where(F.col("prescriber_id") == F.lit(prescriber_id))
        .groupBy(L.month_of("day").alias("month")).agg(F.sum("docs").cast("bigint").alias("docs"))
        .orderBy("month")
    )


def prescriber_profile(m, prescriber_id: int) -> DataFrame:
    """Licence details and the sorted specialty labels (duplicates and inactive rows kept)."""
    lic = m.dim_prescriber.where(F.col("prescriber_id") == F.lit(prescriber_id))
    specs = (
        m.src.specialty.where((F.col("prescriber_id") == F.lit(prescriber_id)) & F.col("specialty").isNotNull())
        .groupBy("prescriber_id").agg(F.sort_array(F.collect_list("specialty")).alias("specialties"))
    )
    return lic.join(specs, "prescriber_id", "left").select(
        "prescriber_id", "name", "licence_no", "licence_state", "status", "licence_kind",
        F.coalesce("specialties", F.array().cast("array<string>")).alias("specialties"),
    )


def prescriber_patients(m, prescriber_id: int, f: Slice) -> DataFrame:
    """Distinct patients per month and for the whole period (month NULL); the total is not a sum. Filters P S."""
    rows = apply_slice(m.prescriber_patient_daily, f, doc_type=False).where(
        F.col("prescriber_id") == F.lit(prescriber_id))
    per_month = rows.groupBy(L.month_of("day").alias("month")).agg(
        F.count_distinct("patient_id").cast("bigint").alias("patients"))
    total = rows.agg(F.count_distinct("patient_id").cast("bigint").alias("patients")).select(
        F.lit(None).cast("string").alias("month"), "patients")
    return per_month.unionByName(total).orderBy(F.asc_nulls_last("month"))


def day_summary(m, prescriber_id: int, day: dt.date) -> DataFrame:
    """Signed documents and distinct patients of one prescriber-day across all states; zeros when none.

    Both measures come from one global aggregate over a union of the two inputs.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    docs = m.issuance.where(
        (F.col("prescriber_id") == F.lit(prescriber_id)) & (F.col("day") == F.lit(day)) & F.col("signed")
    ).select(F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("patient_id"))
    pats = m.prescriber_patient_daily.where(
        (F.col("prescriber_id") == F.lit(prescriber_id)) & (F.col("day") == F.lit(day))
    ).select(F.lit(2).alias("kind"), "patient_id")
    return docs.unionByName(pats).agg(
        F.count_if(F.col("kind") == 1).cast("bigint").alias("signed_docs"),
        F.count_distinct(F.when(F.col("kind") == 2, F.col("patient_id"))).cast("bigint").alias("patients"),
    )


def _signed_day_docs(m, prescriber_id: int, day) -> DataFrame:
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return m.issuance.where(
        (F.col("prescriber_id") == F.lit(prescriber_id)) & (F.col("day") == F.lit(day)) & F.col("signed")
    )


def day_type_mix(m, prescriber_id: int, day) -> DataFrame:
    """That day's signed documents per type, all states."""
    return (
        _signed_day_docs(m, prescriber_id, day).groupBy("doc_type_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("docs"))
        .orderBy(F.desc("docs"), "doc_type_id")
    )


def day_documents(m, prescriber_id: int, day, k: int = 1000) -> DataFrame:
    """That day's signed documents in time order with QR code, time, type, facility and flags."""
    fac = m.dim_facility.select("facility_id", "registry_code", "facility_name")
    rows = _signed_day_docs(m, prescriber_id, day).join(fac, "facility_id", "left").select(
        "doc_id", "qr_code",
        F.date_format("issued_at", "yyyy-MM-dd HH:mm:ss.SSS").alias("issued"),
        "doc_type_id",
        F.when(F.col("facility_name") != "", F.col("facility_name"))
        .otherwise(F.concat(F.lit(L.INSTITUTION_UNIT_PREFIX), F.col("facility_id").cast("string")))
        .alias("facility"),
        "registry_code", "state", "cancelled", "issued_at",
    )
    order = [F.asc("issued_at"), F.asc("doc_id")]
    cols = ["doc_id", "qr_code", "issued", "doc_type_id", "facility", "registry_code", "state", "cancelled"]
    return _rank(rows, order, k, cols)


# institution drill-downs ---------------------------------------------------

def _institution_base(m, key: str, f: Slice) -> DataFrame:
    members = select_institution(m.src.facility, key).select("facility_id")
    rows = apply_slice(m.facility_patient_daily, f, state=False, doc_type=False)
    return rows.join(members, "facility_id", "left_semi")


def institution_summary(m, key: str, f: Slice) -> DataFrame:
    """Distinct patients and facilities, greatest state and name of an institution in a period. Filters P."""
    names = m.src.person.select(F.col("person_id").alias("facility_id"), F.col("name"))
    members = select_institution(m.src.facility, key).select("facility_id").join(names, "facility_id", "left")
    patients = apply_slice(m.facility_patient_daily, f, state=False, doc_type=False).select(
        "facility_id", "state", "patient_id").distinct()
    # The name falls back to the busiest member facility's name, then to the key;
    # a non-empty name of the busiest facility implies a greatest non-empty name,
    # so the fallback chain reduces to the key.
    return patients.join(members, "facility_id", "inner").agg(
        F.coalesce(F.max(F.when(F.col("name") != "", F.col("name"))), F.lit(key)).alias("institution"),
        F.max("state").alias("state"),
        F.count_distinct("facility_id").cast("bigint").alias("facilities"),
        F.count_distinct("patient_id").cast("bigint").alias("patients"),
    )


def institution_monthly(m, key: str, f: Slice) -> DataFrame:
    """Distinct patients per month across the institution's facilities. Filters P."""
    return (
        _institution_base(m, key, f)
        .groupBy(L.month_of("day").alias("month"))
        .agg(F.count_distinct("patient_id").cast("bigint").alias("patients"))
        .orderBy("month")
    )


def institution_facilities(m, key: str, f: Slice, k: int = 50) -> DataFrame:
    """Member facilities by distinct patients, top ``k``. Filters P."""
    names = m.src.person.select(F.col("person_id").alias("facility_id"), F.col("name").alias("facility_name"))
    per = _institution_base(m, key, f).groupBy("facility_id").agg(
        F.count_distinct("patient_id").cast("bigint").alias("patients"), F.max("state").alias("state"))
    return (
        per.join(names, "facility_id", "left")
        .select("facility_id", "facility_name", "state", "patients")
        .orderBy(F.desc("patients"), "facility_id").limit(k)
    )


def institution_type_mix(m, key: str, f: Slice) -> DataFrame:
    """Signed documents per type issued at the institution's facilities. Filters P."""
    members = select_institution(m.src.facility, key).select("facility_id")
    rows = apply_slice(m.issuance, f, state=False, doc_type=False).where(F.col("signed"))
    return (
        rows.join(members, "facility_id", "left_semi")
        .groupBy("doc_type_id").agg(F.count(F.lit(1)).cast("bigint").alias("docs"))
        .orderBy(F.desc("docs"), "doc_type_id")
    )


def prescriber_monthly_running_total(m, prescriber_id: int, f: Slice) -> DataFrame:
    """One prescriber's monthly documents with their cumulative total over the slice. Filters P S."""
    return measures.running_total(prescriber_monthly(m, prescriber_id, f), "month", "docs").orderBy("month")


# drill-downs for many keys at once ----------------------------------------------------

def monthly_documents_for(m, ranking: DataFrame, f: Slice) -> DataFrame:
    """Documents per month for every prescriber of a ranking, in one join (no per-key collect).

    ``ranking`` holds ``position`` and ``prescriber_id``. Filters P S.
    """
    keys = ranking.select("position", "prescriber_id")
    return (
        apply_slice(m.prescriber_daily, f, doc_type=False).join(keys, "prescriber_id", "inner")
        .groupBy("position", "prescriber_id", L.month_of("day").alias("month"))
        .agg(F.sum("docs").cast("bigint").alias("docs"))
        .orderBy("position", "month")
    )


def ranked_prescriber_monthly(m, f: Slice, k=20) -> DataFrame:
    """The volume ranking's prescribers with their documents per month (the ranking's drill-down in one job)."""
    return monthly_documents_for(m, rank_by_volume(m, f, k), f)


def patients_for(m, ranking: DataFrame, f: Slice) -> DataFrame:
    """Distinct patients per month and over the slice (month NULL) for every prescriber of a ranking."""
    keys = ranking.select("position", "prescriber_id")
    rows = apply_slice(m.prescriber_patient_daily, f, doc_type=False).join(keys, "prescriber_id", "inner")
    per_month = rows.groupBy("position", "prescriber_id", L.month_of("day").alias("month")).agg(
        F.count_distinct("patient_id").cast("bigint").alias("patients"))
    total = rows.groupBy("position", "prescriber_id").agg(
        F.count_distinct("patient_id").cast("bigint").alias("patients")).select(
        "position", "prescriber_id", F.lit(None).cast("string").alias("month"), "patients")
    return per_month.unionByName(total).orderBy("position", F.asc_nulls_last("month"))


def ranked_prescriber_patients(m, f: Slice, k=20) -> DataFrame:
    """The patient ranking's prescribers with their distinct patients per month and in total."""
    return patients_for(m, rank_by_patients(m, f, k), f)
