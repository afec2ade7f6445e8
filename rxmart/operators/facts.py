"""Daily and monthly facts, built from conformed documents (see :mod:`enrich`).

``e`` is the output of :func:`rxmart.operators.enrich.enrich_documents`: one row
per distinct document. Additive facts are plain grouped counts; Spark combines
partial counts map-side, so a hot key (one prescriber or day) never ships its raw
rows through a shuffle. Distinct-grain facts keep the patient id so that any
window can get an exact distinct count later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions import labels as L


def _count(name: str = "docs"):
    return F.count(F.lit(1)).alias(name)


def docs_daily(e: DataFrame) -> DataFrame:
    """All, signed and cancelled documents per day, state and type; orphans under ``'--'``."""
    return e.groupBy("day", "state", "doc_type_id").agg(
        _count("docs"),
        F.count_if("signed").alias("signed"),
        F.count_if("cancelled").alias("cancelled"),
    )


def channel_daily(e_with_channel: DataFrame) -> DataFrame:
    """Documents per day, state and creation channel (untrimmed; NULL or empty is ``UNKNOWN``)."""
    return e_with_channel.groupBy("day", "state", L.channel_label("channel").alias("channel")).agg(_count())


def version_daily(e_with_version: DataFrame) -> DataFrame:
    """Documents per day, state and trimmed app version (NULL or empty is ``UNKNOWN``)."""
    return e_with_version.groupBy(
        "day", "state", L.trimmed_or_unknown("app_version").alias("app_version")
    ).agg(_count())


def prescriber_daily(e: DataFrame) -> DataFrame:
    """Documents per day, state and known prescriber, whatever their flags."""
    return e.where(F.col("prescriber_id").isNotNull()).groupBy("day", "state", "prescriber_id").agg(_count())


def prescriber_type_daily(e: DataFrame) -> DataFrame:
    """Documents per day, state, known prescriber and document type."""
    return (
        e.where(F.col("prescriber_id").isNotNull())
        .groupBy("day", "state", "prescriber_id", "doc_type_id")
        .agg(_count())
    )


def active_specialties(specialty: DataFrame) -> DataFrame:
    return specialty.where(L.is_yes("active_flag")).select("specialty_id", "prescriber_id")


def specialty_daily(prescriber_daily_fact: DataFrame, specialty: DataFrame) -> DataFrame:
    """Documents per day, state and specialty row: a document counts once per active
    specialty row of its prescriber; prescribers without one are dropped.

    Built from the prescriber-day counts, so the join multiplies aggregated rows,
    not documents.
    """
    return (
        prescriber_daily_fact.join(active_specialties(specialty), "prescriber_id", "inner")
        .groupBy("day", "state", "specialty_id")
        .agg(F.sum("docs").cast("bigint").alias("docs"))
    )


def prescriber_patient_daily(e: DataFrame) -> DataFrame:
    """Distinct (day, state, prescriber, patient) over all documents, both ids known."""
    return (
        e.where(F.col("prescriber_id").isNotNull() & F.col("patient_id").isNotNull())
        .select("day", "state", "prescriber_id", "patient_id")
        .distinct()
    )


def facility_patient_daily(e: DataFrame) -> DataFrame:
    """Distinct (day, state, facility, patient) over signed documents with an existing facility."""
    return (
        e.where(F.col("signed") & F.col("facility_found") & F.col("patient_id").isNotNull())
        .select("day", "state", "facility_id", "patient_id")
        .distinct()
    )


def affiliation_links(affiliation: DataFrame) -> DataFrame:
    """One row per (prescriber, facility): the flags of the pair's lowest affiliation id.

    An arg-min aggregate instead of a ranking window: it combines map-side and
    needs no sort of a whole pair group.
    """
    first = F.min(F.struct("affiliation_id", "active_flag", "registered_on")).alias("first")
    return (
        affiliation.groupBy("prescriber_id", "facility_id")
        .agg(first)
        .select(
            "prescriber_id", "facility_id",
            L.is_yes(F.col("first.active_flag")).alias("active"),
            F.col("first.registered_on").alias("registered_on"),
        )
    )


def drug_monthly(e: DataFrame, item: DataFrame, drug: DataFrame) -> DataFrame:
    """Prescribed items per month, state, type and normalised drug text.

    Items are distinct ``rx_item_id`` whose document and drug exist. Items are
    first joined to documents and pre-aggregated per ``drug_id`` (drug ids are
    Zipf-skewed, so a hot drug collapses to one partial row per task before any
    shuffle on it), then the aggregate joins the normalised drug table and is
    re-aggregated on the label, which merges texts that normalise alike.
    """
    # Copies of an item meet at its document, where the join needs them.
    items = item.select("rx_item_id", "doc_id", "drug_id").repartition("doc_id").distinct().select("doc_id", "drug_id")
    docs = e.select("doc_id", L.month_of("day").alias("month"), "state", "doc_type_id")
    per_drug_id = (
        items.join(docs, "doc_id", "inner")
        .groupBy("month", "state", "doc_type_id", "drug_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    labels = drug.select("drug_id", L.normalized_drug("drug_text").alias("drug"))
    return (
        per_drug_id.join(labels, "drug_id", "inner")
        .groupBy("month", "state", "doc_type_id", "drug")
        .agg(F.sum("items").cast("bigint").alias("items"))
    )


ISSUANCE_COLUMNS = (
    "doc_id", "day", "issued_at", "prescriber_id", "state", "doc_type_id",
    "facility_id", "signed", "cancelled", "qr_code",
)


def issuance(e_with_qr: DataFrame) -> DataFrame:
    """One row per document with a known prescriber; no patient id, QR code ``''`` as NULL."""
    return e_with_qr.where(F.col("prescriber_id").isNotNull()).select(
        "doc_id", "day", "issued_at", "prescriber_id", "state", "doc_type_id",
        "facility_id", "signed", "cancelled", L.blank_to_null("qr_code").alias("qr_code"),
    )


def best_day(daily: DataFrame, keys: list[str], count_col: str = "docs") -> DataFrame:
    """Per key group, the day with the highest count, the earliest day on a tie.

    An arg-max aggregate over (count, -day), so the choice combines map-side.
    """
    best = F.max(F.struct(F.col(count_col).alias("n"), (-F.unix_date("day")).alias("neg_day"))).alias("best")
    return daily.groupBy(*keys).agg(best).select(
        *keys,
        F.date_from_unix_date(-F.col("best.neg_day")).alias("day"),
        F.col("best.n").cast("bigint").alias(count_col),
    )


def peak_day(e: DataFrame, prescriber_patient_daily_fact: DataFrame) -> DataFrame:
    """Per prescriber and state: the day with most signed documents and that day's patients.

    Patients are distinct over all of that prescriber's documents that day in that
    state, signed or not; 0 when none.
    """
    signed_daily = (
        e.where(F.col("signed") & F.col("prescriber_id").isNotNull())
        .groupBy("prescriber_id", "state", "day")
        .agg(F.count(F.lit(1)).alias("docs"))
    )
    best = best_day(signed_daily, ["prescriber_id", "state"])
    patients = prescriber_patient_daily_fact.groupBy("prescriber_id", "state", "day").agg(
        F.count(F.lit(1)).alias("patients")
    )
    return best.join(patients, ["prescriber_id", "state", "day"], "left").select(
        "prescriber_id", "state", "day", "docs",
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
    )


def _licences_with_person(prescriber: DataFrame, person: DataFrame) -> DataFrame:
    return prescriber.select("prescriber_id", "person_id", L.licence_state("state").alias("state")).join(
        person.select("person_id", "tax_id", "terms_accepted_on"), "person_id", "left"
    )


def registration_totals(prescriber: DataFrame, person: DataFrame) -> DataFrame:
    """Licences and signed-up people (distinct tax ids) per licence state and overall.

    The overall row (state ``'**'``) comes from a global aggregate, so it exists
    even when there are no licences.
    """
    lic = _licences_with_person(prescriber, person)
    signed_up_tax_id = F.when(F.col("terms_accepted_on").isNotNull(), F.col("tax_id"))
    measures = [
        F.count(F.lit(1)).alias("licences"),
        F.count_distinct(signed_up_tax_id).alias("signed_up_people"),
    ]
    per_state = lic.groupBy("state").agg(*measures)
    overall = lic.agg(*measures).select(F.lit(L.ALL_STATES).alias("state"), "licences", "signed_up_people")
    return per_state.unionByName(overall).select(
        "state", F.col("licences").cast("bigint"), F.col("signed_up_people").cast("bigint")
    )


def _state_and_overall(df: DataFrame, keys: list[str], state_col: str, agg, drop_unknown: bool) -> DataFrame:
    """Aggregate per (keys, state) and per keys with state ``'**'``, from one base.

    Two aggregates over the same input instead of grouping sets: each combines
    partial results map-side, and distinct counts stay exact at both levels.
    """
    base = df.where(F.col(state_col) != F.lit(L.UNKNOWN_STATE)) if drop_unknown else df
    per_state = base.groupBy(*keys, state_col).agg(*agg())
    overall = df.groupBy(*keys).agg(*agg()).withColumn(state_col, F.lit(L.ALL_STATES))
    return per_state.unionByName(overall)


def signups_daily(prescriber: DataFrame, person: DataFrame, e: DataFrame) -> DataFrame:
    """Distinct people signing up per day, per licence state and overall, with the day's issuers.

    ``issuers`` are distinct prescribers issuing documents that day with that
    document state (all states on the ``'**'`` rows), 0 when none. Days without
    sign-ups have no row.
    """
    lic = (
        prescriber.select("person_id", L.licence_state("state").alias("state"))
        .join(person.where(F.col("terms_accepted_on").isNotNull())
              .select("person_id", F.col("terms_accepted_on").alias("day")), "person_id", "inner")
    )
    signups = _state_and_overall(
        lic, ["day"], "state", lambda: [F.count_distinct("person_id").alias("signups")], drop_unknown=False
    )
    issuing = e.where(F.col("prescriber_id").isNotNull()).select("day", "state", "prescriber_id")
    issuers = _state_and_overall(
        issuing, ["day"], "state", lambda: [F.count_distinct("prescriber_id").alias("issuers")], drop_unknown=False
    )
    return signups.join(issuers, ["day", "state"], "left").select(
        "day", "state", F.col("signups").cast("bigint"),
        F.coalesce("issuers", F.lit(0)).cast("bigint").alias("issuers"),
    )


def issuing_people(e: DataFrame, prescriber: DataFrame) -> DataFrame:
    """Issuing days of prescribers that have a licence row, with the licence holder's person id.

    Documents are first reduced to distinct (day, state, prescriber) rows, so the
    join with the licences handles prescriber-days, not documents, and a
    prescriber issuing a large share of all documents contributes one row per day.
    """
    days = e.where(F.col("prescriber_id").isNotNull()).select("day", "state", "prescriber_id").distinct()
    return days.join(prescriber.select("prescriber_id", "person_id"), "prescriber_id", "inner")


def issuers_monthly(e: DataFrame, prescriber: DataFrame) -> DataFrame:
    """Distinct issuing people per month, per known document state and overall (``'**'``)."""
    base = issuing_people(e, prescriber).select(L.month_of("day").alias("month"), "state", "person_id")
    out = _state_and_overall(
        base, ["month"], "state", lambda: [F.count_distinct("person_id").alias("people")], drop_unknown=True
    )
    return out.select("month", "state", F.col("people").cast("bigint"))


def activity_span(e: DataFrame, prescriber: DataFrame) -> DataFrame:
    """First and last issuing day per person, per known document state and overall (``'**'``)."""
    base = issuing_people(e, prescriber).select("day", "state", "person_id")
    out = _state_and_overall(
        base, ["person_id"], "state",
        lambda: [F.min("day").alias("first_day"), F.max("day").alias("last_day")], drop_unknown=True,
    )
    return out.select("state", "person_id", "first_day", "last_day")


def activity_daily(e: DataFrame, item: DataFrame) -> DataFrame:
    """Documents, signatures, cancellations, distinct patients and items per day, prescriber, facility and type.

    Documents without a prescriber-facility link are left out. Items are counted per document before they
    meet it, so a document counts once however many it holds.
    """
    items = item.select("rx_item_id", "doc_id").distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("items"))
    return (
        e.where(F.col("prescriber_id").isNotNull()).join(items, "doc_id", "left")
        .groupBy("day", "prescriber_id", "facility_id", "doc_type_id")
        .agg(_count(), F.count_if("signed").alias("signed"), F.count_if("cancelled").alias("cancelled"),
             F.count_distinct("patient_id").alias("patients"), F.coalesce(F.sum("items"), F.lit(0)).alias("items"))
    )
