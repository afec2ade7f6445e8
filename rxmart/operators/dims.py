"""Dimensions of the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.functions import labels as L

CALENDAR_START = dt.date(2021, 11, 1)  # first day of the service's history


def dim_date(spark: SparkSession, start: dt.date | None, end_day_source: DataFrame) -> DataFrame:
    """One row per day from ``start`` through the latest document day, without gaps.

    ``end_day_source`` is any DataFrame with an ``issued_at`` column; the range is
    generated on the executors from its maximum with ``sequence``.
    """
    start = start or CALENDAR_START
    last = end_day_source.agg(F.max(F.to_date("issued_at")).alias("last"))
    days = last.where(F.col("last") >= F.lit(start)).select(
        F.explode(F.sequence(F.lit(start), F.col("last"), F.expr("interval 1 day"))).alias("day")
    )
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month_no"),
        L.month_of("day").alias("month"),
    )


def dim_state(state: DataFrame) -> DataFrame:
    """States with name, region and population as stored."""
    return state.select("state", "state_name", "region", "population")


def dim_doc_type(document: DataFrame) -> DataFrame:
    """Document types seen in the documents; the extract carries no type names.

    ``active`` is true for every listed type: types are kept even when no longer
    issued, so historical facts always find their type.
    """
    return (
        document.select("doc_type_id").where(F.col("doc_type_id").isNotNull()).distinct()
        .select(
            "doc_type_id",
            F.concat(F.lit("TYPE_"), F.col("doc_type_id").cast("string")).alias("doc_type"),
            F.lit(True).alias("active"),
        )
    )


def dim_prescriber(prescriber: DataFrame, person: DataFrame) -> DataFrame:
    """Every licence with its holder's name (never the tax id)."""
    return prescriber.join(person.select("person_id", "name"), "person_id", "left").select(
        "prescriber_id", "licence_no", F.col("state").alias("licence_state"), "status",
        "licence_kind", "person_id", "name",
    )


def dim_specialty(specialty: DataFrame) -> DataFrame:
    """Every prescriber-specialty row, active or not, label as stored."""
    return specialty.select(
        "specialty_id", "prescriber_id", "specialty", "registration_no",
        L.is_yes("active_flag").alias("active"),
    )


def dim_facility(facility: DataFrame, person: DataFrame) -> DataFrame:
    """Every facility named by the person row sharing its id; state left raw."""
    names = person.select(F.col("person_id").alias("facility_id"), F.col("name").alias("facility_name"))
    return facility.join(names, "facility_id", "left").select(
        "facility_id", "state", "registry_code", "facility_name"
    )
