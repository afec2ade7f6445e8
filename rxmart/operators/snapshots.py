"""All-time snapshots that serve reports without a date window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions import labels as L

TOP_DRUGS = 100  # drugs kept for each state and type


def snap_prescriber_type(prescriber_type_daily_fact: DataFrame) -> DataFrame:
    """All-time documents per prescriber, document state and type."""
    return prescriber_type_daily_fact.groupBy("prescriber_id", "state", "doc_type_id").agg(
        F.sum("docs").cast("bigint").alias("docs")
    )


def snap_prescriber_patients(prescriber_patient_daily_fact: DataFrame) -> DataFrame:
    """All-time distinct patients per prescriber, per document state and overall (``'**'``).

    Each level is a single distinct count per group, which Spark plans as a
    partial de-duplication on (group, patient) followed by a count, so a prescriber
    with a huge patient list is spread over many tasks.
    """
    base = prescriber_patient_daily_fact.select("prescriber_id", "state", "patient_id")
    per_state = base.groupBy("prescriber_id", "state").agg(F.count_distinct("patient_id").alias("patients"))
    overall = base.groupBy("prescriber_id").agg(F.count_distinct("patient_id").alias("patients")).select(
        "prescriber_id", F.lit(L.ALL_STATES).alias("state"), "patients"
    )
    return per_state.unionByName(overall).select("prescriber_id", "state", F.col("patients").cast("bigint"))


def institution_measures(
    facility_patient_rows: DataFrame,
    facility: DataFrame,
    person: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Institution measures over facility-patient rows (all history or a slice of it).

    ``institution`` is the greatest non-empty name of the member facilities present
    in the rows; ``state`` the greatest document state; ``facilities`` and
    ``patients`` distinct counts; ``prescribers`` the distinct prescribers of
    active prescriber-facility links of the institution, whatever the rows' window.
    Facilities get their names first, so each facility's patients take part in one join
    only, which adaptive execution can split when a facility is very large.
    """
    keys = facility.select(
        "facility_id",
        L.institution_key("registry_code", "facility_id").alias("institution_key"),
        F.when(F.col("registry_code") != "", F.col("registry_code")).alias("code"),
    )
    names = person.select(F.col("person_id").alias("facility_id"), F.col("name").alias("facility_name"))
    patients = facility_patient_rows.select("facility_id", "state", "patient_id").distinct()
    per_key = (
        patients.join(keys.join(names, "facility_id", "left"), "facility_id", "inner")
        .groupBy("institution_key")
        .agg(
            F.max(F.when(F.col("facility_name") != "", F.col("facility_name"))).alias("institution"),
            F.max("code").alias("registry_code"),
            F.max("state").alias("state"),
            F.count_distinct("facility_id").alias("facilities"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    active = links.where(F.col("active")).select("prescriber_id", "facility_id")
    link_keys = active.join(keys.select("facility_id", "institution_key"), "facility_id", "inner")
    prescribers = link_keys.groupBy("institution_key").agg(F.count_distinct("prescriber_id").alias("prescribers"))
    return per_key.join(prescribers, "institution_key", "left").select(
        "institution_key", "institution", "registry_code", "state",
        F.col("facilities").cast("bigint"),
        F.coalesce("prescribers", F.lit(0)).cast("bigint").alias("prescribers"),
        F.col("patients").cast("bigint"),
    )


def snap_institution(facility_patient_daily_fact, facility, person, links) -> DataFrame:
    """All-time institution measures (see :func:`institution_measures`)."""
    return institution_measures(facility_patient_daily_fact, facility, person, links)


def snap_specialty(specialty_daily_fact: DataFrame) -> DataFrame:
    """All-time documents per document state and specialty row."""
    return specialty_daily_fact.groupBy("state", "specialty_id").agg(F.sum("docs").cast("bigint").alias("docs"))


def specialty_people(specialty_daily_rows: DataFrame, specialty: DataFrame, prescriber: DataFrame) -> DataFrame:
    """Specialty-day rows with the trimmed label and the licence holder's person id.

    Rows whose specialty's prescriber has no licence row are dropped.
    """
    spec = specialty.select("specialty_id", "prescriber_id", L.trimmed_or_unknown("specialty").alias("specialty"))
    return (
        specialty_daily_rows.join(spec, "specialty_id", "inner")
        .join(prescriber.select("prescriber_id", "person_id"), "prescriber_id", "inner")
    )


def snap_specialty_workforce(specialty_daily_fact, specialty, prescriber) -> DataFrame:
    """All-time distinct people and documents per trimmed label, per document state and overall."""
    base = specialty_people(specialty_daily_fact, specialty, prescriber)

    def measures():
        return [F.count_distinct("person_id").alias("people"), F.sum("docs").alias("docs")]

    per_state = base.groupBy("state", "specialty").agg(*measures())
    overall = base.groupBy("specialty").agg(*measures()).withColumn("state", F.lit(L.ALL_STATES))
    return per_state.unionByName(overall).select(
        "state", "specialty", F.col("people").cast("bigint"), F.col("docs").cast("bigint")
    )


def snap_drug_top(drug_monthly_fact: DataFrame, k: int = TOP_DRUGS) -> DataFrame:
    """Top ``k`` drug labels by items for each state × type, each state, each type and overall.

    Months are summed away first, then one grouping-sets aggregate yields the four levels (totals marked with
    ``'**'`` and type 0 via ``grouping``); the ranking filter lets Spark apply a
    per-group limit before the window's shuffle, so only ``k`` rows per group and
    task travel.
    """
    all_time = drug_monthly_fact.groupBy("state", "doc_type_id", "drug").agg(F.sum("items").alias("items"))
    levels = all_time.groupingSets(
        [["state", "doc_type_id", "drug"], ["state", "drug"], ["doc_type_id", "drug"], ["drug"]],
        "state", "doc_type_id", "drug",
    ).agg(
        F.sum("items").alias("items"),
        F.grouping("state").alias("gs"),
        F.grouping("doc_type_id").alias("gt"),
    )
    levels = levels.select(
        F.when(F.col("gs") == 1, F.lit(L.ALL_STATES)).otherwise(F.col("state")).alias("state"),
        F.when(F.col("gt") == 1, F.lit(L.ALL_TYPES)).otherwise(F.col("doc_type_id")).cast("int").alias("doc_type_id"),
        "drug",
        F.col("items").cast("bigint").alias("items"),
    )
    w = Window.partitionBy("state", "doc_type_id").orderBy(F.desc("items"), F.asc("drug"))
    return (
        levels.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("state", "doc_type_id", F.col("position").cast("int"), "drug", "items")
    )


def snap_serial_pool(serial: DataFrame, prescriber: DataFrame) -> DataFrame:
    """Available (``D``) and used (``U``) serials per prescriber and type, with the licence state.

    Serials of unknown prescribers are dropped; pairs with neither status are kept.
    """
    pairs = serial.groupBy("prescriber_id", "doc_type_id").agg(
        F.count_if(F.col("serial_status") == "D").alias("available"),
        F.count_if(F.col("serial_status") == "U").alias("used"),
    )
    return pairs.join(prescriber.select("prescriber_id", "state"), "prescriber_id", "inner").select(
        "prescriber_id", "doc_type_id", "state", F.col("available").cast("bigint"), F.col("used").cast("bigint")
    )
