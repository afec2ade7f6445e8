"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

import oracle
from rxmart.operators import mart_sql as M
from rxmart.plans import jobs
from rxmart.plans import monitoring_sql as W
from rxmart.plans import publications_sql as P
from rxmart.plans import reports_sql as R
from rxmart.streaming import documents as streams

CASES = {
    "enrich_documents": (jobs.enrich_documents, M.ENRICH_DOCUMENTS_SQL),
    "conform_document_labels": (jobs.conform_document_labels, M.CONFORM_DOCUMENT_LABELS_SQL),
    "normalize_drug_text": (jobs.normalize_drug_text, M.NORMALIZE_DRUG_TEXT_SQL),
    "institution_keys": (jobs.institution_keys, M.INSTITUTION_KEYS_SQL),
    "slice_issuance": (jobs.slice_issuance, R.SLICE_ISSUANCE_SQL),
    "select_institution": (jobs.select_institution, R.SELECT_INSTITUTION_SQL),
    "dim_date": (jobs.dim_date, M.DIM_DATE_SQL),
    "dim_state": (jobs.dim_state, M.DIM_STATE_SQL),
    "dim_prescriber": (jobs.dim_prescriber, M.DIM_PRESCRIBER_SQL),
    "dim_specialty": (jobs.dim_specialty, M.DIM_SPECIALTY_SQL),
    "dim_facility": (jobs.dim_facility, M.DIM_FACILITY_SQL),
    "docs_daily": (jobs.docs_daily, M.DOCS_DAILY_SQL),
    "channel_daily": (jobs.channel_daily, M.CHANNEL_DAILY_SQL),
    "version_daily": (jobs.version_daily, M.VERSION_DAILY_SQL),
    "specialty_daily": (jobs.specialty_daily, M.SPECIALTY_DAILY_SQL),
    "prescriber_daily": (jobs.prescriber_daily, M.PRESCRIBER_DAILY_SQL),
    "prescriber_type_daily": (jobs.prescriber_type_daily, M.PRESCRIBER_TYPE_DAILY_SQL),
    "prescriber_patient_daily": (jobs.prescriber_patient_daily, M.PRESCRIBER_PATIENT_DAILY_SQL),
    "facility_patient_daily": (jobs.facility_patient_daily, M.FACILITY_PATIENT_DAILY_SQL),
    "affiliation_links": (jobs.affiliation_links, M.AFFILIATION_LINKS_SQL),
    "drug_monthly": (jobs.drug_monthly, M.DRUG_MONTHLY_SQL),
    "issuance": (jobs.issuance, M.ISSUANCE_SQL),
    "peak_day": (jobs.peak_day, M.PEAK_DAY_SQL),
    "registration_totals": (jobs.registration_totals, M.REGISTRATION_TOTALS_SQL),
    "signups_daily": (jobs.signups_daily, M.SIGNUPS_DAILY_SQL),
    "issuers_monthly": (jobs.issuers_monthly, M.ISSUERS_MONTHLY_SQL),
    "activity_span": (jobs.activity_span, M.ACTIVITY_SPAN_SQL),
    "snap_prescriber_type": (jobs.snap_prescriber_type, M.SNAP_PRESCRIBER_TYPE_SQL),
    "snap_prescriber_patients": (jobs.snap_prescriber_patients, M.SNAP_PRESCRIBER_PATIENTS_SQL),
    "snap_institution": (jobs.snap_institution, M.SNAP_INSTITUTION_SQL),
    "snap_specialty": (jobs.snap_specialty, M.SNAP_SPECIALTY_SQL),
    "snap_specialty_workforce": (jobs.snap_specialty_workforce, M.SNAP_SPECIALTY_WORKFORCE_SQL),
    "snap_drug_top": (jobs.snap_drug_top, M.SNAP_DRUG_TOP_SQL),
    "snap_serial_pool": (jobs.snap_serial_pool, M.SNAP_SERIAL_POOL_SQL),
    "pool_load_totals": (jobs.pool_load_totals, M.POOL_LOAD_TOTALS_SQL),
    "merge_partial_counts": (jobs.merge_partial_counts, M.DOCS_DAILY_SQL),
    "load_issuance_incremental": (jobs.load_issuance_incremental, M.ISSUANCE_SQL),
    "upsert_by_key": (jobs.upsert_by_key, M.DIM_PRESCRIBER_SQL),
    "append_new_rows": (jobs.append_new_rows, M.CONFORM_DOCUMENT_LABELS_SQL),
    "replace_table": (jobs.replace_table, M.DIM_STATE_SQL),
    "stream_docs_daily": (streams.stream_docs_daily_job, M.DOCS_DAILY_SQL),
    "stream_issuance_upsert": (streams.stream_issuance_upsert_job, M.ISSUANCE_SQL),
    "document_kpis": (jobs.document_kpis, R.DOCUMENT_KPIS_SQL),
    "documents_by_month": (jobs.documents_by_month, R.DOCUMENTS_BY_MONTH_SQL),
    "documents_by_type": (jobs.documents_by_type, R.DOCUMENTS_BY_TYPE_SQL),
    "documents_by_state": (jobs.documents_by_state, R.DOCUMENTS_BY_STATE_SQL),
    "state_document_share": (jobs.state_document_share, R.STATE_DOCUMENT_SHARE_SQL),
    "documents_running_total": (jobs.documents_running_total, R.DOCUMENTS_RUNNING_TOTAL_SQL),
    "type_mix_folded": (jobs.type_mix_folded, R.TYPE_MIX_FOLDED_SQL),
    "top_specialties": (jobs.top_specialties, R.TOP_SPECIALTIES_SQL),
    "channel_by_month": (jobs.channel_by_month, R.CHANNEL_BY_MONTH_SQL),
    "channel_pivot": (jobs.channel_pivot, R.CHANNEL_PIVOT_SQL),
    "channel_share": (jobs.channel_share, R.CHANNEL_SHARE_SQL),
    "documents_by_version": (jobs.documents_by_version, R.DOCUMENTS_BY_VERSION_SQL),
    "filter_options": (jobs.filter_options, R.FILTER_OPTIONS_SQL),
    "data_freshness": (jobs.data_freshness, R.DATA_FRESHNESS_SQL),
    "registration_kpis": (jobs.registration_kpis, R.REGISTRATION_KPIS_SQL),
    "signups_by_month": (jobs.signups_by_month, R.SIGNUPS_BY_MONTH_SQL),
    "issuers_by_state": (jobs.issuers_by_state, R.ISSUERS_BY_STATE_SQL),
    "issuer_density": (jobs.issuer_density, R.ISSUER_DENSITY_SQL),
    "inactivity_bands": (jobs.inactivity_bands, R.INACTIVITY_BANDS_SQL),
    "issuers_by_month": (jobs.issuers_by_month, R.ISSUERS_BY_MONTH_SQL),
    "issuer_trend": (jobs.issuer_trend, R.ISSUER_TREND_SQL),
    "recent_issuers": (jobs.recent_issuers, R.RECENT_ISSUERS_SQL),
    "specialty_workforce": (jobs.specialty_workforce, R.SPECIALTY_WORKFORCE_SQL),
    "documents_per_person": (jobs.documents_per_person, R.DOCUMENTS_PER_PERSON_SQL),
    "pool_by_type": (jobs.pool_by_type, R.POOL_BY_TYPE_SQL),
    "pool_issuers": (jobs.pool_issuers, R.POOL_ISSUERS_SQL),
    "pool_gap": (jobs.pool_gap, R.POOL_GAP_SQL),
    "pool_coverage": (jobs.pool_coverage, R.POOL_COVERAGE_SQL),
    "pool_kpis": (jobs.pool_kpis, R.POOL_KPIS_SQL),
    "pool_rates": (jobs.pool_rates, R.POOL_RATES_SQL),
    "largest_pools": (jobs.largest_pools, R.LARGEST_POOLS_SQL),
    "largest_consumers": (jobs.largest_consumers, R.LARGEST_CONSUMERS_SQL),
    "consumer_use_rates": (jobs.consumer_use_rates, R.CONSUMER_USE_RATES_SQL),
    "rank_by_volume": (jobs.rank_by_volume, R.RANK_BY_VOLUME_SQL),
    "rank_by_patients": (jobs.rank_by_patients, R.RANK_BY_PATIENTS_SQL),
    "rank_by_peak_day": (jobs.rank_by_peak_day, R.RANK_BY_PEAK_DAY_SQL),
    "rank_by_peak_day_all_time": (jobs.rank_by_peak_day_all_time, R.RANK_BY_PEAK_DAY_ALL_TIME_SQL),
    "rank_institutions": (jobs.rank_institutions, R.RANK_INSTITUTIONS_SQL),
    "rank_institutions_all_time": (jobs.rank_institutions_all_time, R.RANK_INSTITUTIONS_ALL_TIME_SQL),
    "number_positions": (jobs.number_positions, R.NUMBER_POSITIONS_SQL),
    "prescriber_type_mix": (jobs.prescriber_type_mix, R.PRESCRIBER_TYPE_MIX_SQL),
    "prescriber_monthly": (jobs.prescriber_monthly, R.PRESCRIBER_MONTHLY_SQL),
    "prescriber_profile": (jobs.prescriber_profile, R.PRESCRIBER_PROFILE_SQL),
    "prescriber_patients": (jobs.prescriber_patients, R.PRESCRIBER_PATIENTS_SQL),
    "day_summary": (jobs.day_summary, R.DAY_SUMMARY_SQL),
    "day_type_mix": (jobs.day_type_mix, R.DAY_TYPE_MIX_SQL),
    "day_documents": (jobs.day_documents, R.DAY_DOCUMENTS_SQL),
    "institution_summary": (jobs.institution_summary, R.INSTITUTION_SUMMARY_SQL),
    "institution_monthly": (jobs.institution_monthly, R.INSTITUTION_MONTHLY_SQL),
    "institution_facilities": (jobs.institution_facilities, R.INSTITUTION_FACILITIES_SQL),
    "institution_type_mix": (jobs.institution_type_mix, R.INSTITUTION_TYPE_MIX_SQL),
    "load_summary": (jobs.load_summary, R.LOAD_SUMMARY_SQL),
    "table_census": (jobs.table_census, R.TABLE_CENSUS_SQL),
    "document_link_coverage": (jobs.document_link_coverage, R.DOCUMENT_LINK_COVERAGE_SQL),
    "reconcile_counts": (jobs.reconcile_counts, R.RECONCILE_COUNTS_SQL),
    "specialty_attribution_gap": (jobs.specialty_attribution_gap, R.SPECIALTY_ATTRIBUTION_GAP_SQL),
    "visit_link_histogram": (jobs.visit_link_histogram, R.VISIT_LINK_HISTOGRAM_SQL),
    "check_issuance_contract": (jobs.check_issuance_contract, R.CHECK_ISSUANCE_CONTRACT_SQL),
    "check_source_contracts": (jobs.check_source_contracts, R.CHECK_SOURCE_CONTRACTS_SQL),
    "read_key_ranges": (jobs.read_key_ranges, R.READ_KEY_RANGES_SQL),
    "version_share": (jobs.version_share, R.VERSION_SHARE_SQL),
    "top_specialties_share": (jobs.top_specialties_share, R.TOP_SPECIALTIES_SHARE_SQL),
    "documents_by_month_running_total": (jobs.documents_by_month_running_total,
                                         R.DOCUMENTS_BY_MONTH_RUNNING_TOTAL_SQL),
    "issuers_by_state_share": (jobs.issuers_by_state_share, R.ISSUERS_BY_STATE_SHARE_SQL),
    "inactivity_share": (jobs.inactivity_share, R.INACTIVITY_SHARE_SQL),
    "signups_running_total": (jobs.signups_running_total, R.SIGNUPS_RUNNING_TOTAL_SQL),
    "prescriber_monthly_running_total": (jobs.prescriber_monthly_running_total,
                                         R.PRESCRIBER_MONTHLY_RUNNING_TOTAL_SQL),
    "ranked_prescriber_monthly": (jobs.ranked_prescriber_monthly, R.RANKED_PRESCRIBER_MONTHLY_SQL),
    "ranked_prescriber_patients": (jobs.ranked_prescriber_patients, R.RANKED_PRESCRIBER_PATIENTS_SQL),
    "document_kpis_window": (jobs.document_kpis_window, R.DOCUMENT_KPIS_WINDOW_SQL),
    "top_specialties_window": (jobs.top_specialties_window, R.TOP_SPECIALTIES_WINDOW_SQL),
    "rank_by_volume_window": (jobs.rank_by_volume_window, R.RANK_BY_VOLUME_WINDOW_SQL),
    "rank_by_patients_window": (jobs.rank_by_patients_window, R.RANK_BY_PATIENTS_WINDOW_SQL),
    "publish_document_reports": (jobs.publish_document_reports, P.DOCUMENT_REPORTS_SQL),
    "publish_audit_rankings": (jobs.publish_audit_rankings, P.AUDIT_RANKINGS_SQL),
    "issuance_bursts": (jobs.issuance_bursts, W.ISSUANCE_BURSTS_SQL),
    "daily_volume_anomalies": (jobs.daily_volume_anomalies, W.DAILY_VOLUME_ANOMALIES_SQL),
    "signup_cohorts": (jobs.signup_cohorts, W.SIGNUP_COHORTS_SQL),
    "folded_type_mixes": (jobs.folded_type_mixes, W.FOLDED_TYPE_MIXES_SQL),
    "issuer_trend_by_state": (jobs.issuer_trend_by_state, W.ISSUER_TREND_BY_STATE_SQL),
    "pool_restock": (jobs.pool_restock, W.POOL_RESTOCK_SQL),
    "issuer_flow": (jobs.issuer_flow, W.ISSUER_FLOW_SQL),
    "drug_trends": (jobs.drug_trends, W.DRUG_TRENDS_SQL),
    "co_prescribed_drugs": (jobs.co_prescribed_drugs, W.CO_PRESCRIBED_DRUGS_SQL),
    "activity_daily": (jobs.activity_daily, W.ACTIVITY_DAILY_SQL),
    "broken_references": (jobs.broken_references, W.BROKEN_REFERENCES_SQL),
}

# Reports whose row order is part of their answer.
ORDERED = {
    "documents_by_month", "documents_by_type", "documents_by_state", "state_document_share",
    "documents_running_total", "type_mix_folded", "top_specialties", "channel_by_month", "channel_pivot",
    "channel_share", "documents_by_version", "filter_options", "signups_by_month", "issuers_by_state",
    "issuer_density", "inactivity_bands", "issuers_by_month", "specialty_workforce", "documents_per_person",
    "largest_pools", "largest_consumers", "consumer_use_rates", "rank_by_volume", "rank_by_patients",
    "rank_by_peak_day", "rank_by_peak_day_all_time", "rank_institutions", "rank_institutions_all_time",
    "number_positions", "prescriber_type_mix", "prescriber_monthly", "day_type_mix", "day_documents",
    "institution_monthly", "institution_facilities", "institution_type_mix", "load_summary",
    "version_share", "top_specialties_share", "documents_by_month_running_total", "issuers_by_state_share",
    "inactivity_share", "signups_running_total", "prescriber_monthly_running_total",
    "top_specialties_window", "rank_by_volume_window", "rank_by_patients_window",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, oracle.duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, source, name):
    path, con = source
    job, sql = CASES[name]
    got = oracle.rows_of_spark(job(spark, path))
    want = oracle.rows_of_sql(con, sql)
    problem = oracle.diff(got, want, ordered=name in ORDERED)
    assert problem is None, f"{name}: {problem}"
