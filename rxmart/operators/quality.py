"""Data-quality checks over sources and mart tables, returned as DataFrames.

Each check is a handful of global or grouped aggregates; several checks over one
table are folded into one aggregate so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions import labels as L
from rxmart.operators.tables import union_all
from rxmart.sources.schemas import SOURCE_TABLES, key_column


class ContractViolation(RuntimeError):
    """A table breaks its key or not-null contract; the load must not be published."""


def load_summary(docs_daily_fact: DataFrame, top: int = 5) -> DataFrame:
    """The five busiest states with the fact's total, row count and date window on every row.

    Per-state totals first (one row per state), then the overall figures as
    windows over those few rows, so no row is paired by a join.
    """
    per_state = docs_daily_fact.groupBy("state").agg(
        F.sum("docs").cast("bigint").alias("state_docs"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    everything = Window.partitionBy()
    ranked = per_state.select(
        F.row_number().over(Window.orderBy(F.desc("state_docs"), F.asc("state"))).cast("int").alias("rank"),
        "state", "state_docs",
        F.sum("state_docs").over(everything).cast("bigint").alias("total_docs"),
        F.sum("rows").over(everything).cast("bigint").alias("fact_rows"),
        F.min("first").over(everything).alias("first_day"),
        F.max("last").over(everything).alias("last_day"),
    )
    return ranked.where(F.col("rank") <= top).orderBy("rank")


def table_census(tables: dict[str, DataFrame], signups_daily_fact: DataFrame) -> DataFrame:
    """Row count of each table, plus the number of sign-up days with sign-ups."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    parts.append(signups_daily_fact.agg(F.count_if(F.col("signups") > 0).cast("bigint").alias("row_count")).select(
        F.lit("signups_daily_with_signups").alias("table_name"), "row_count"))
    return union_all(parts)


def link_chain(document: DataFrame, visit: DataFrame, affiliation: DataFrame,
               facility: DataFrame, care_link: DataFrame) -> DataFrame:
    """One row per distinct document with a flag for each link of the conformance chain it reaches."""
    a = affiliation.select("affiliation_id", "facility_id", F.lit(True).alias("has_affiliation"))
    fac = facility.select("facility_id", F.lit(True).alias("has_facility"), F.col("state").alias("facility_state"))
    c = care_link.where(F.col("patient_id").isNotNull()).select("care_link_id", F.lit(True).alias("has_patient"))
    # Visits get their flags first, so the documents take part in one join only.
    visits = (
        visit.select("visit_id", "affiliation_id", "care_link_id", F.lit(True).alias("has_visit"))
        .join(a.join(fac, "facility_id", "left"), "affiliation_id", "left").join(c, "care_link_id", "left")
    )
    return document.select("doc_id", "visit_id").distinct().join(visits, "visit_id", "left").select(
        *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("has_visit", "has_affiliation", "has_facility", "has_patient")],
        (L.document_state("facility_state") == F.lit(L.UNKNOWN_STATE)).alias("unknown_state"),
    )


def document_link_coverage(document: DataFrame, visit: DataFrame, affiliation: DataFrame,
                           facility: DataFrame, care_link: DataFrame) -> DataFrame:
    """How many documents reach each link of the conformance chain (one row)."""
    chain = link_chain(document, visit, affiliation, facility, care_link)
    return chain.agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.count_if("has_visit").cast("bigint").alias("with_visit"),
        F.count_if("has_affiliation").cast("bigint").alias("with_affiliation"),
        F.count_if("has_facility").cast("bigint").alias("with_facility"),
        F.count_if("has_patient").cast("bigint").alias("with_patient"),
        F.count_if("unknown_state").cast("bigint").alias("unknown_state"),
    )


def reconcile_counts(docs_daily_fact: DataFrame, chain: DataFrame) -> DataFrame:
    """The daily fact's total against source documents and documents that reach a facility.

    ``chain`` is :func:`link_chain`'s output. Both inputs meet in one global
    aggregate over their union (fact rows carry counts, chain rows carry flags).
    """
    rows = union_all([
        docs_daily_fact.select(F.col("docs").cast("bigint").alias("mart"), F.lit(None).cast("boolean").alias("fac")),
        chain.select(F.lit(None).cast("bigint").alias("mart"), F.col("has_facility").alias("fac")),
    ])
    totals = rows.agg(
        F.coalesce(F.sum("mart"), F.lit(0)).cast("bigint").alias("mart_docs"),
        F.count("fac").cast("bigint").alias("source_docs"),
        F.count_if("fac").cast("bigint").alias("reaching_facility"),
    )
    return totals.select(
        "mart_docs", "source_docs", "reaching_facility",
        (F.col("source_docs") - F.col("mart_docs")).alias("missing"),
        (F.col("source_docs") - F.col("reaching_facility")).alias("unreached"),
    )


def specialty_attribution_gap(specialty_daily_fact: DataFrame, docs_daily_fact: DataFrame) -> DataFrame:
    """Signed difference between specialty-attributed documents and all documents (one row)."""
    parts = union_all([
        specialty_daily_fact.select(F.col("docs").alias("s"), F.lit(None).cast("bigint").alias("a")),
        docs_daily_fact.select(F.lit(None).cast("bigint").alias("s"), F.col("docs").alias("a")),
    ])
    totals = parts.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("specialty_docs"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("all_docs"),
    )
    return totals.select("specialty_docs", "all_docs", (F.col("specialty_docs") - F.col("all_docs")).alias("gap"))


def link_histogram(parent: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """How many parents have 0, 1, 2, … links: a per-parent count, then a count per count."""
    per_parent = links.groupBy(key).agg(F.count(F.lit(1)).alias("links"))
    counted = parent.select(key).distinct().join(per_parent, key, "left").select(
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))
    return counted.groupBy("links").agg(F.count(F.lit(1)).cast("bigint").alias("parents")).orderBy("links")


def visit_specialty_links(visit: DataFrame, affiliation: DataFrame, specialty: DataFrame) -> DataFrame:
    """Specialty links of each visit: the active specialty rows of its prescriber."""
    active = specialty.where(L.is_yes("active_flag")).select("prescriber_id", "specialty_id")
    return (
        visit.select("visit_id", "affiliation_id")
        .join(affiliation.select("affiliation_id", "prescriber_id"), "affiliation_id", "inner")
        .join(active, "prescriber_id", "inner")
        .select("visit_id", "specialty_id")
    )


def pool_load_totals(serial_pool: DataFrame) -> DataFrame:
    """Rows, available and used after loading the serial-pool snapshot; zeros when empty."""
    return serial_pool.agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.coalesce(F.sum("available"), F.lit(0)).cast("bigint").alias("available"),
        F.coalesce(F.sum("used"), F.lit(0)).cast("bigint").alias("used"),
    )


def check_contract(df: DataFrame, keys: list[str], not_null: list[str]) -> DataFrame:
    """One row per checked column: NULL count, duplicate keys (on the first key column's row), ok flag.

    Duplicates are rows minus distinct key values, counted for the key column only.
    One scan computes every NULL count and the row count; the distinct key count
    is a single distinct aggregate.
    """
    key = keys[0]
    columns = list(dict.fromkeys([*keys, *not_null]))
    key_expr = F.struct(*keys) if len(keys) > 1 else F.col(key)
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(key_expr).alias("_distinct"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in columns],
    )
    repeated = F.col("_rows") - F.col("_distinct") - F.col(f"n_{key}")
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("bigint").alias("nulls"),
        (repeated if c == key else F.lit(0)).cast("bigint").alias("duplicates"),
    ) for c in columns])
    return stats.select(F.inline(rows)).withColumn("ok", (F.col("nulls") == 0) & (F.col("duplicates") == 0))


ISSUANCE_CHECKED = ["doc_id", "day", "issued_at", "prescriber_id", "state", "doc_type_id"]


def check_issuance_contract(issuance_rows: DataFrame) -> DataFrame:
    """Key and not-null check of the issuance table."""
    return check_contract(issuance_rows, ["doc_id"], ISSUANCE_CHECKED)


def assert_contract(report: DataFrame, table: str) -> None:
    """Raise :class:`ContractViolation` when any checked column is not ok."""
    bad = report.where(~F.col("ok")).collect()
    if bad:
        raise ContractViolation(f"{table}: " + ", ".join(
            f"{r['column_name']} nulls={r['nulls']} duplicates={r['duplicates']}" for r in bad))


def check_source_contract(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct keys, repeated keys, repeated rows and NULL keys of one source table (one aggregate)."""
    key = key_column(table)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
    )
    return stats.select(
        F.lit(table).alias("table_name"),
        F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
        (F.col("rows") - F.col("distinct_keys") - F.col("null_keys")).cast("bigint").alias("repeated_keys"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("null_keys").cast("bigint"),
    )


def check_source_contracts(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`check_source_contract` for every source table, one row each."""
    return union_all([check_source_contract(tables[t], t) for t in SOURCE_TABLES if t in tables])



# Columns that name a row of another table by its first column.
REFERENCES = (
    ("rx_document", "visit_id", "rx_visit"),
    ("rx_visit", "affiliation_id", "rx_affiliation"),
    ("rx_visit", "care_link_id", "rx_care_link"),
    ("rx_affiliation", "prescriber_id", "rx_prescriber"),
    ("rx_affiliation", "facility_id", "rx_facility"),
    ("rx_specialty", "prescriber_id", "rx_prescriber"),
    ("rx_serial", "prescriber_id", "rx_prescriber"),
    ("rx_prescriber", "person_id", "rx_person"),
    ("rx_facility", "facility_id", "rx_person"),
    ("rx_item", "doc_id", "rx_document"),
    ("rx_item", "drug_id", "rx_drug"),
)


def rows_with_broken_reference(rows: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """The rows whose ``column`` names no row of ``target``, with the missing id. NULL refers to nothing.

    Ids are compared once each; only the few missing ones then meet the rows, so a value that many rows hold
    is no hot key.
    """
    ids = rows.select(F.col(column).alias("missing_id")).where("missing_id IS NOT NULL").distinct()
    missing = ids.join(target.select(F.col(target.columns[0]).alias("missing_id")), "missing_id", "left_anti")
    return rows.join(missing, F.col(column) == F.col("missing_id")).select(F.lit(column).alias("column_name"), "missing_id", *rows.columns)
