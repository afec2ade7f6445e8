"""Invariants of the mart: totals agree across facts, keys are unique, windows agree with snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from rxmart.functions.slices import Slice
from rxmart.operators import quality
from rxmart.plans import audit, documents, pool, prescribers
from rxmart.plans.mart import Mart

KEYS = {
    "dim_date": ["day"], "dim_state": ["state"], "dim_prescriber": ["prescriber_id"],
    "dim_specialty": ["specialty_id"], "dim_facility": ["facility_id"],
    "docs_daily": ["day", "state", "doc_type_id"], "channel_daily": ["day", "state", "channel"],
    "version_daily": ["day", "state", "app_version"], "specialty_daily": ["day", "state", "specialty_id"],
    "prescriber_daily": ["day", "state", "prescriber_id"],
    "prescriber_type_daily": ["day", "state", "prescriber_id", "doc_type_id"],
    "prescriber_patient_daily": ["day", "state", "prescriber_id", "patient_id"],
    "facility_patient_daily": ["day", "state", "facility_id", "patient_id"],
    "affiliation_links": ["prescriber_id", "facility_id"], "drug_monthly": ["month", "state", "doc_type_id", "drug"],
    "issuance": ["doc_id"], "peak_day": ["prescriber_id", "state"], "registration_totals": ["state"],
    "signups_daily": ["day", "state"], "issuers_monthly": ["month", "state"], "activity_span": ["state", "person_id"],
    "snap_prescriber_type": ["prescriber_id", "state", "doc_type_id"],
    "snap_prescriber_patients": ["prescriber_id", "state"], "snap_institution": ["institution_key"],
    "snap_specialty": ["state", "specialty_id"], "snap_specialty_workforce": ["state", "specialty"],
    "snap_drug_top": ["state", "doc_type_id", "position"], "snap_serial_pool": ["prescriber_id", "doc_type_id"],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def mart(request, spark, data_root):
    return Mart(spark, os.path.join(data_root, request.param))


def _sum(df, col="docs"):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_document_facts_sum_to_documents(mart):
    documents_ = mart.src.document.select("doc_id").distinct().count()
    for name in ("docs_daily", "channel_daily", "version_daily"):
        assert _sum(mart.table(name)) == documents_, name
    issued = mart.issuance.count()
    assert _sum(mart.prescriber_daily) == issued and _sum(mart.prescriber_type_daily) == issued


@pytest.mark.parametrize("name", sorted(KEYS))
def test_tables_are_unique_on_their_keys(mart, name):
    report = quality.check_contract(mart.table(name), KEYS[name], [])
    bad = report.where(F.col("duplicates") > 0).collect()
    assert not bad, f"{name}: {bad}"


def test_window_over_all_history_equals_all_time(mart):
    first, last = mart.docs_daily.agg(F.min("day"), F.max("day")).first()
    whole = Slice(first, last)
    for report in (documents.top_specialties, prescribers.issuers_by_state, prescribers.specialty_workforce,
                   pool.pool_issuers, pool.pool_gap, audit.rank_by_volume, audit.rank_by_patients):
        a = oracle.rows_of_spark(report(mart, Slice()))
        b = oracle.rows_of_spark(report(mart, whole))
        assert oracle.diff(a, b) is None, report.__name__


def test_overall_distinct_counts_lie_between_max_and_sum(mart):
    for table, key, measure in (("snap_prescriber_patients", "prescriber_id", "patients"),
                                ("snap_specialty_workforce", "specialty", "people")):
        df = mart.table(table)
        per_state = df.where(F.col("state") != "**").groupBy(key).agg(
            F.max(measure).alias("hi"), F.sum(measure).alias("total"))
        overall = df.where(F.col("state") == "**").select(key, F.col(measure).alias("all"))
        bad = overall.join(per_state, key).where((F.col("all") < F.col("hi")) | (F.col("all") > F.col("total")))
        assert bad.count() == 0, table


def test_recent_plus_bands_equal_span_rows(mart):
    recent = prescribers.recent_issuers(mart, Slice()).first().people
    bands = sum(r.people for r in prescribers.inactivity_bands(mart, Slice()).collect())
    span = mart.activity_span.where(F.col("state") == "**").count()
    assert recent + bands == span


def test_pool_holder_counts_add_up(mart):
    for r in pool.pool_by_type(mart, Slice()).collect():
        assert r.with_stock + r.without_stock == r.never_used + r.already_used == r.holders


def test_no_patient_or_tax_id_in_report_outputs(mart):
    outputs = [mart.issuance, mart.dim_prescriber, audit.rank_by_patients(mart, Slice()),
               audit.day_documents(mart, 0, "2024-01-01")]
    for df in outputs:
        assert "patient_id" not in df.columns and "tax_id" not in df.columns


def test_mart_invariants_all_hold(mart):
    from rxmart.plans.invariants import mart_invariants
    rows = mart_invariants(mart).collect()
    assert len(rows) == 8 and all(r.ok for r in rows), [r for r in rows if not r.ok]


def test_date_windows_agree_across_facts(mart):
    def window(df):
        return tuple(df.agg(F.min("day"), F.max("day")).first())

    docs = window(mart.docs_daily)
    for name in ("channel_daily", "version_daily"):
        assert window(mart.table(name)) == docs, name
    assert mart.dim_date.agg(F.max("day")).first()[0] == docs[1]
    first, last = window(mart.prescriber_daily)
    assert docs[0] <= first and last <= docs[1]
