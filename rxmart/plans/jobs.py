"""Runnable jobs: one function per mart table, report and check, taking ``(spark, source_dir)``.

Each job reads the source tables under ``source_dir`` and returns a DataFrame.
Jobs that build a mart table also publish it as a new version under the shared
warehouse root (see :mod:`rxmart.config`) and return the published rows.

Reports run with the defaults a dashboard opens with: all history, no state and
no type. Reports that need a date window use :data:`DEFAULT_WINDOW`, and the
``*_window`` jobs one state and document type in it (:data:`FILTERED_WINDOW`). Drill-downs
open on the busiest prescriber (by documents), that prescriber's busiest signed
day, and the institution with most patients; these targets are found by Spark
over the whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from rxmart.config import warehouse_root
from rxmart.functions.slices import Slice, apply_slice
from rxmart.operators import enrich, facts, quality
from rxmart.operators.tables import TableStore
from rxmart.plans import audit, documents, drugs, invariants, loads, monitoring, pool, prescribers, publications
from rxmart.plans.mart import FACT_TABLES, Mart
from rxmart.sources import readers
from rxmart.sources.schemas import SOURCE_TABLES

ALL_TIME = Slice()
DEFAULT_WINDOW = Slice(dt.date(2025, 7, 1), dt.date(2026, 6, 30))
FILTERED_WINDOW = Slice(dt.date(2025, 7, 1), dt.date(2026, 6, 30), state="KA", doc_type=1)


def _mart(spark: SparkSession, source_dir: str) -> Mart:
    return Mart(spark, source_dir)


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_root(spark))


def _published(spark: SparkSession, name: str, df: DataFrame, partition_by=None) -> DataFrame:
    return _store(spark).replace_table(name, df, partition_by)


# drill-down targets ------------------------------------------------------------

def busiest_prescriber(m: Mart) -> int | None:
    """The licensed prescriber with most documents (lowest id on a tie)."""
    row = audit.rank_by_volume(m, ALL_TIME, k=1).first()
    return None if row is None else row["prescriber_id"]


def busiest_day(m: Mart, prescriber_id: int) -> dt.date | None:
    """The prescriber's day with most signed documents over all states (earliest on a tie)."""
    signed = (
        m.issuance.where((F.col("prescriber_id") == F.lit(prescriber_id)) & F.col("signed"))
        .groupBy("prescriber_id", "day").agg(F.count(F.lit(1)).alias("docs"))
    )
    row = facts.best_day(signed, ["prescriber_id"]).first()
    return None if row is None else row["day"]


def largest_institution(m: Mart) -> str | None:
    """The institution key with most distinct patients on signed documents."""
    row = audit.rank_institutions_all_time(m, ALL_TIME, k=1).first()
    return None if row is None else row["institution_key"]


# sources -----------------------------------------------------------------------

def read_sources(spark, source_dir):
    return readers.read_sources_report(spark, source_dir)


def read_key_ranges(spark, source_dir):
    return readers.key_ranges(_mart(spark, source_dir).src.document)


# conformance -------------------------------------------------------------------

def enrich_documents(spark, source_dir):
    return _mart(spark, source_dir).enriched.select(*enrich.ENRICHED_COLUMNS)


def conform_document_labels(spark, source_dir):
    return enrich.conform_document_labels(_mart(spark, source_dir).src.document)


def normalize_drug_text(spark, source_dir):
    return enrich.normalize_drug_text(_mart(spark, source_dir).src.drug)


def institution_keys(spark, source_dir):
    return enrich.institution_keys(_mart(spark, source_dir).src.facility)


def slice_issuance(spark, source_dir):
    cols = ["doc_id", "day", "prescriber_id", "state", "doc_type_id", "facility_id", "signed", "cancelled"]
    return apply_slice(_mart(spark, source_dir).issuance, DEFAULT_WINDOW).select(*cols)


def select_institution(spark, source_dir):
    m = _mart(spark, source_dir)
    return enrich.select_institution(m.src.facility, largest_institution(m))


# dimensions, facts and snapshots (published) ------------------------------------

def _table_job(name: str, partition_by=None):
    def job(spark, source_dir):
        return _published(spark, name, _mart(spark, source_dir).table(name), partition_by)
    job.__name__ = name
    job.__doc__ = f"Build and publish the {name} table; return its published rows."
    return job


def _plain_job(name: str):
    def job(spark, source_dir):
        return _mart(spark, source_dir).table(name)
    job.__name__ = name
    job.__doc__ = f"Build the {name} table from the sources."
    return job


dim_date = _plain_job("dim_date")
dim_state = _plain_job("dim_state")
dim_doc_type = _plain_job("dim_doc_type")
dim_prescriber = _plain_job("dim_prescriber")
dim_specialty = _plain_job("dim_specialty")
dim_facility = _plain_job("dim_facility")

docs_daily = _table_job("docs_daily")
channel_daily = _table_job("channel_daily")
version_daily = _table_job("version_daily")
specialty_daily = _table_job("specialty_daily")
prescriber_daily = _table_job("prescriber_daily")
prescriber_type_daily = _table_job("prescriber_type_daily")
prescriber_patient_daily = _table_job("prescriber_patient_daily")
facility_patient_daily = _table_job("facility_patient_daily")
affiliation_links = _table_job("affiliation_links")
drug_monthly = _table_job("drug_monthly")
peak_day = _table_job("peak_day")
registration_totals = _table_job("registration_totals")
signups_daily = _table_job("signups_daily")
issuers_monthly = _table_job("issuers_monthly")
activity_span = _table_job("activity_span")
snap_prescriber_type = _table_job("snap_prescriber_type")
snap_prescriber_patients = _table_job("snap_prescriber_patients")
snap_institution = _table_job("snap_institution")
snap_specialty = _table_job("snap_specialty")
snap_specialty_workforce = _table_job("snap_specialty_workforce")
snap_drug_top = _table_job("snap_drug_top")
snap_serial_pool = _table_job("snap_serial_pool")


def issuance(spark, source_dir):
    """Build the issuance table, check its contract, publish it bucketed by doc_id ranges."""
    return loads.publish_issuance(_store(spark), _mart(spark, source_dir).issuance_by_id, clustered=True)


# document reports --------------------------------------------------------------

def document_kpis(spark, source_dir):
    return documents.document_kpis(_mart(spark, source_dir), ALL_TIME)


def documents_by_month(spark, source_dir):
    return documents.documents_by_month(_mart(spark, source_dir), ALL_TIME)


def documents_by_type(spark, source_dir):
    return documents.documents_by_type(_mart(spark, source_dir), ALL_TIME)


def documents_by_state(spark, source_dir):
    return documents.documents_by_state(_mart(spark, source_dir), ALL_TIME)


def state_document_share(spark, source_dir):
    return documents.state_document_share(_mart(spark, source_dir), ALL_TIME)


def documents_running_total(spark, source_dir):
    return documents.documents_running_total(_mart(spark, source_dir), ALL_TIME)


def type_mix_folded(spark, source_dir):
    return documents.type_mix_folded(_mart(spark, source_dir), ALL_TIME)


def top_specialties(spark, source_dir):
    return documents.top_specialties(_mart(spark, source_dir), ALL_TIME)


def channel_by_month(spark, source_dir):
    return documents.channel_by_month(_mart(spark, source_dir), ALL_TIME)


def channel_pivot(spark, source_dir):
    return documents.channel_pivot(_mart(spark, source_dir), ALL_TIME)


def channel_share(spark, source_dir):
    return documents.channel_share(_mart(spark, source_dir), ALL_TIME)


def documents_by_version(spark, source_dir):
    return documents.documents_by_version(_mart(spark, source_dir), ALL_TIME)


def filter_options(spark, source_dir):
    return documents.filter_options(_mart(spark, source_dir))


def data_freshness(spark, source_dir):
    return documents.data_freshness(_mart(spark, source_dir))


# prescriber reports -------------------------------------------------------------

def registration_kpis(spark, source_dir):
    return prescribers.registration_kpis(_mart(spark, source_dir), ALL_TIME)


def signups_by_month(spark, source_dir):
    return prescribers.signups_by_month(_mart(spark, source_dir), ALL_TIME)


def issuers_by_state(spark, source_dir):
    return prescribers.issuers_by_state(_mart(spark, source_dir), ALL_TIME)


def issuer_density(spark, source_dir):
    return prescribers.issuer_density(_mart(spark, source_dir), ALL_TIME)


def inactivity_bands(spark, source_dir):
    return prescribers.inactivity_bands(_mart(spark, source_dir), ALL_TIME)


def issuers_by_month(spark, source_dir):
    return prescribers.issuers_by_month(_mart(spark, source_dir), ALL_TIME)


def issuer_trend(spark, source_dir):
    return prescribers.issuer_trend(_mart(spark, source_dir), DEFAULT_WINDOW)


def recent_issuers(spark, source_dir):
    return prescribers.recent_issuers(_mart(spark, source_dir), ALL_TIME)


def specialty_workforce(spark, source_dir):
    return prescribers.specialty_workforce(_mart(spark, source_dir), ALL_TIME)


def documents_per_person(spark, source_dir):
    return prescribers.documents_per_person(_mart(spark, source_dir), ALL_TIME)


# serial-pool reports --------------------------------------------------------------

def pool_by_type(spark, source_dir):
    return pool.pool_by_type(_mart(spark, source_dir), ALL_TIME)


def pool_issuers(spark, source_dir):
    return pool.pool_issuers(_mart(spark, source_dir), ALL_TIME)


def pool_gap(spark, source_dir):
    return pool.pool_gap(_mart(spark, source_dir), ALL_TIME)


def pool_coverage(spark, source_dir):
    return pool.pool_coverage(_mart(spark, source_dir), ALL_TIME)


def pool_kpis(spark, source_dir):
    return pool.pool_kpis(_mart(spark, source_dir), ALL_TIME)


def pool_rates(spark, source_dir):
    return pool.pool_rates(_mart(spark, source_dir), ALL_TIME)


def largest_pools(spark, source_dir):
    return pool.largest_pools(_mart(spark, source_dir), ALL_TIME)


def largest_consumers(spark, source_dir):
    return pool.largest_consumers(_mart(spark, source_dir), ALL_TIME)


def consumer_use_rates(spark, source_dir):
    return pool.consumer_use_rates(_mart(spark, source_dir), ALL_TIME)


# audit rankings and drill-downs -------------------------------------------------------

def rank_by_volume(spark, source_dir):
    return audit.rank_by_volume(_mart(spark, source_dir), ALL_TIME)


def rank_by_patients(spark, source_dir):
    return audit.rank_by_patients(_mart(spark, source_dir), ALL_TIME)


def rank_by_peak_day(spark, source_dir):
    return audit.rank_by_peak_day(_mart(spark, source_dir), DEFAULT_WINDOW)


def rank_by_peak_day_all_time(spark, source_dir):
    return audit.rank_by_peak_day_all_time(_mart(spark, source_dir), ALL_TIME)


def rank_institutions(spark, source_dir):
    return audit.rank_institutions(_mart(spark, source_dir), DEFAULT_WINDOW)


def rank_institutions_all_time(spark, source_dir):
    return audit.rank_institutions_all_time(_mart(spark, source_dir), ALL_TIME)


def number_positions(spark, source_dir):
    """Rank every licensed prescriber by all-time documents and number the rows from 1."""
    return audit.number_by_volume(_mart(spark, source_dir), ALL_TIME)


def prescriber_type_mix(spark, source_dir):
    m = _mart(spark, source_dir)
    return audit.prescriber_type_mix(m, busiest_prescriber(m), ALL_TIME)


def prescriber_monthly(spark, source_dir):
    m = _mart(spark, source_dir)
    return audit.prescriber_monthly(m, busiest_prescriber(m), ALL_TIME)


def prescriber_profile(spark, source_dir):
    m = _mart(spark, source_dir)
    return audit.prescriber_profile(m, busiest_prescriber(m))


def prescriber_patients(spark, source_dir):
    m = _mart(spark, source_dir)
    return audit.prescriber_patients(m, busiest_prescriber(m), ALL_TIME)


def day_summary(spark, source_dir):
    m = _mart(spark, source_dir)
    pid = busiest_prescriber(m)
    return audit.day_summary(m, pid, busiest_day(m, pid))


def day_type_mix(spark, source_dir):
    m = _mart(spark, source_dir)
    pid = busiest_prescriber(m)
    return audit.day_type_mix(m, pid, busiest_day(m, pid))


def day_documents(spark, source_dir):
    m = _mart(spark, source_dir)
    pid = busiest_prescriber(m)
    return audit.day_documents(m, pid, busiest_day(m, pid))


def institution_summary(spark, source_dir):
    m = _mart(spark, source_dir)
    return audit.institution_summary(m, largest_institution(m), DEFAULT_WINDOW)


def institution_monthly(spark, source_dir):
    m = _mart(spark, source_dir)
    return audit.institution_monthly(m, largest_institution(m), DEFAULT_WINDOW)


def institution_facilities(spark, source_dir):
    m = _mart(spark, source_dir)
    return audit.institution_facilities(m, largest_institution(m), DEFAULT_WINDOW)


def institution_type_mix(spark, source_dir):
    m = _mart(spark, source_dir)
    return audit.institution_type_mix(m, largest_institution(m), DEFAULT_WINDOW)


# checks ----------------------------------------------------------------------

def load_summary(spark, source_dir):
    return quality.load_summary(_mart(spark, source_dir).docs_daily)


def table_census(spark, source_dir):
    m = _conformed_mart(_store(spark), source_dir)
    return quality.table_census({t: m.table(t) for t in FACT_TABLES}, m.signups_daily)


def document_link_coverage(spark, source_dir):
    s = _mart(spark, source_dir).src
    return quality.document_link_coverage(s.document, s.visit, s.affiliation, s.facility, s.care_link)


def reconcile_counts(spark, source_dir):
    m = _mart(spark, source_dir)
    s = m.src
    chain = quality.link_chain(s.document, s.visit, s.affiliation, s.facility, s.care_link)
    return quality.reconcile_counts(m.docs_daily, chain)


def specialty_attribution_gap(spark, source_dir):
    m = _mart(spark, source_dir)
    return quality.specialty_attribution_gap(m.specialty_daily, m.docs_daily)


def visit_link_histogram(spark, source_dir):
    s = _mart(spark, source_dir).src
    links = quality.visit_specialty_links(s.visit, s.affiliation, s.specialty)
    return quality.link_histogram(s.visit, links, "visit_id")


def pool_load_totals(spark, source_dir):
    return quality.pool_load_totals(_mart(spark, source_dir).snap_serial_pool)


def check_issuance_contract(spark, source_dir):
    return quality.check_issuance_contract(_mart(spark, source_dir).issuance)


def check_source_contracts(spark, source_dir):
    s = _mart(spark, source_dir).src
    return quality.check_source_contracts({t: s.table(t) for t in SOURCE_TABLES})


# load jobs -------------------------------------------------------------------------

def merge_partial_counts(spark, source_dir):
    return loads.merge_partial_counts(_store(spark), _mart(spark, source_dir))


def load_issuance_incremental(spark, source_dir):
    """Run the incremental issuance load twice on a fresh table: a full load, then a look-back upsert."""
    store = TableStore(spark, _fresh_root(spark, "issuance-incremental"))
    m = _mart(spark, source_dir)
    loads.load_issuance_incremental(store, m)
    return loads.load_issuance_incremental(store, m)


def build_mart(spark, source_dir):
    return loads.build_mart(spark, source_dir, TableStore(spark, _fresh_root(spark, "mart")))


def _conformed_mart(store: TableStore, source_dir: str) -> Mart:
    """A mart whose facts all read one written copy of the conformed documents."""
    m = _mart(store.spark, source_dir)
    loads.materialise_enriched(store, m)
    return m


def refresh_document_facts(spark, source_dir):
    store = _store(spark)
    return loads._summary(spark, loads.refresh_document_facts(store, _conformed_mart(store, source_dir)))


def refresh_prescriber_facts(spark, source_dir):
    store = _store(spark)
    return loads._summary(spark, loads.refresh_prescriber_facts(store, _conformed_mart(store, source_dir)))


def refresh_snapshots(spark, source_dir):
    store = _store(spark)
    return loads._summary(spark, loads.refresh_snapshots(store, _conformed_mart(store, source_dir)))


def upsert_by_key(spark, source_dir):
    """Refresh the licence dimension by upsert on prescriber_id (insert new, overwrite changed)."""
    store = TableStore(spark, _fresh_root(spark, "upsert"))
    fresh = _mart(spark, source_dir).dim_prescriber
    loads.upsert_table(store, "dim_prescriber", fresh, ["prescriber_id"])
    return loads.upsert_table(store, "dim_prescriber", fresh, ["prescriber_id"])


def append_new_rows(spark, source_dir):
    """Load conformed document labels in two overlapping id batches; loaded keys keep their first row."""
    store = TableStore(spark, _fresh_root(spark, "append"))
    m = _mart(spark, source_dir)
    doc = m.src.document
    lo, hi = readers.id_bounds(doc)
    if lo is None:
        return enrich.conform_document_labels(doc)
    first = doc.where(F.col("doc_id") <= F.lit(lo + (hi - lo) // 2))
    second = doc.where(F.col("doc_id") >= F.lit(lo + (hi - lo) // 4))
    loads.append_table(store, "document_labels", enrich.conform_document_labels(first), ["doc_id"])
    return loads.append_table(store, "document_labels", enrich.conform_document_labels(second), ["doc_id"])


def replace_table(spark, source_dir):
    """Full refresh of the state dimension: a new version, published on success."""
    return _published(spark, "dim_state", _mart(spark, source_dir).dim_state)


def _fresh_root(spark, name: str) -> str:
    return f"{warehouse_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


# shares, running totals and laws -----------------------------------------------------

def version_share(spark, source_dir):
    return documents.version_share(_mart(spark, source_dir), ALL_TIME)


def top_specialties_share(spark, source_dir):
    return documents.top_specialties_share(_mart(spark, source_dir), ALL_TIME)


def documents_by_month_running_total(spark, source_dir):
    return documents.documents_by_month_running_total(_mart(spark, source_dir), ALL_TIME)


def issuers_by_state_share(spark, source_dir):
    return prescribers.issuers_by_state_share(_mart(spark, source_dir), ALL_TIME)


def inactivity_share(spark, source_dir):
    return prescribers.inactivity_share(_mart(spark, source_dir), ALL_TIME)


def signups_running_total(spark, source_dir):
    return prescribers.signups_running_total(_mart(spark, source_dir), ALL_TIME)


def prescriber_monthly_running_total(spark, source_dir):
    m = _mart(spark, source_dir)
    return audit.prescriber_monthly_running_total(m, busiest_prescriber(m), ALL_TIME)


def mart_invariants(spark, source_dir):
    return invariants.mart_invariants(_mart(spark, source_dir))


def ranked_prescriber_monthly(spark, source_dir):
    return audit.ranked_prescriber_monthly(_mart(spark, source_dir), ALL_TIME)


def ranked_prescriber_patients(spark, source_dir):
    return audit.ranked_prescriber_patients(_mart(spark, source_dir), ALL_TIME)


# reports on a window, a state and a document type ---------------------------------

def document_kpis_window(spark, source_dir):
    """Issued, signed and cancelled documents of one state and type in the window."""
    return documents.document_kpis(_mart(spark, source_dir), FILTERED_WINDOW)


def top_specialties_window(spark, source_dir):
    """Specialties with most documents of one state in the window, all types."""
    return documents.top_specialties(_mart(spark, source_dir), FILTERED_WINDOW)


def rank_by_volume_window(spark, source_dir):
    """Prescribers by documents of the last 30 days, in the state and type with most of them."""
    m = _mart(spark, source_dir)
    return audit.rank_by_volume(m, documents.busiest_slice(m))


def rank_by_patients_window(spark, source_dir):
    """Prescribers by distinct patients in one state in the window, all types."""
    return audit.rank_by_patients(_mart(spark, source_dir), FILTERED_WINDOW)


# published reports for every slice ------------------------------------------------------

def publish_document_reports(spark, source_dir):
    """Publish every report of the documents page for every period, state and document type."""
    return publications.publish_document_reports(_store(spark), _mart(spark, source_dir))


def publish_audit_rankings(spark, source_dir):
    """Publish the audit rankings for every period, state and document type."""
    return publications.publish_audit_rankings(_store(spark), _mart(spark, source_dir))


# monitoring -----------------------------------------------------------------------------

def issuance_bursts(spark, source_dir):
    return monitoring.issuance_bursts(_mart(spark, source_dir))


def daily_volume_anomalies(spark, source_dir):
    return monitoring.daily_volume_anomalies(_mart(spark, source_dir))


def signup_cohorts(spark, source_dir):
    return monitoring.signup_cohorts(_mart(spark, source_dir))


def folded_type_mixes(spark, source_dir):
    return monitoring.folded_type_mixes(_mart(spark, source_dir))


def issuer_trend_by_state(spark, source_dir):
    return monitoring.issuer_trend_by_state(_mart(spark, source_dir))


def pool_restock(spark, source_dir):
    return monitoring.pool_restock(_mart(spark, source_dir))


def suggest_drug_spellings(spark, source_dir):
    return monitoring.suggest_drug_spellings(_mart(spark, source_dir))


def issuer_flow(spark, source_dir):
    return monitoring.issuer_flow(_mart(spark, source_dir))


def drug_trends(spark, source_dir):
    return drugs.drug_trends(_mart(spark, source_dir))


def co_prescribed_drugs(spark, source_dir):
    return drugs.co_prescribed_drugs(_mart(spark, source_dir))


def activity_daily(spark, source_dir):
    """Build and publish the activity fact of prescribers and facilities."""
    m = _mart(spark, source_dir)
    return _published(spark, "activity_daily", facts.activity_daily(m.conformed(patient=True), m.src.item))


def broken_references(spark, source_dir):
    """Missing ids by reference; the referring rows go to quarantine tables."""
    return loads.quarantine_broken_references(_store(spark), _mart(spark, source_dir).src)
