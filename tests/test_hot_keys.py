"""Exact results when one key holds a third of all rows, with Spark's skew handling forced on.

The extract is a rewrite of the smallest test extract, made up for this test: a
third of the documents move to one visit (so one prescriber and facility), a third
of the prescribed items name one drug, and one document is copied many times.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from rxmart.operators import mart_sql as M
from rxmart.plans import jobs
from rxmart.plans import reports_sql as R
from rxmart.sources.schemas import SOURCE_SCHEMAS

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

CASES = {
    "docs_daily": (jobs.docs_daily, M.DOCS_DAILY_SQL),
    "prescriber_patient_daily": (jobs.prescriber_patient_daily, M.PRESCRIBER_PATIENT_DAILY_SQL),
    "facility_patient_daily": (jobs.facility_patient_daily, M.FACILITY_PATIENT_DAILY_SQL),
    "drug_monthly": (jobs.drug_monthly, M.DRUG_MONTHLY_SQL),
    "peak_day": (jobs.peak_day, M.PEAK_DAY_SQL),
    "issuers_monthly": (jobs.issuers_monthly, M.ISSUERS_MONTHLY_SQL),
    "snap_institution": (jobs.snap_institution, M.SNAP_INSTITUTION_SQL),
    "snap_prescriber_patients": (jobs.snap_prescriber_patients, M.SNAP_PRESCRIBER_PATIENTS_SQL),
    "snap_drug_top": (jobs.snap_drug_top, M.SNAP_DRUG_TOP_SQL),
    "rank_by_patients": (jobs.rank_by_patients, R.RANK_BY_PATIENTS_SQL),
    "rank_by_peak_day": (jobs.rank_by_peak_day, R.RANK_BY_PEAK_DAY_SQL),
    "rank_institutions_all_time": (jobs.rank_institutions_all_time, R.RANK_INSTITUTIONS_ALL_TIME_SQL),
    "issuance": (jobs.issuance, M.ISSUANCE_SQL),
}


@pytest.fixture(scope="module")
def hot_extract(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    read = {t: spark.read.schema(s).parquet(f"{small_dir}/{t}.parquet") for t, s in SOURCE_SCHEMAS.items()}
    doc = read["rx_document"]
    hot_visit = read["rx_visit"].where(F.col("affiliation_id").isNotNull() & F.col("care_link_id").isNotNull()) \
        .agg(F.min("visit_id")).first()[0]
    doc = doc.withColumn("visit_id", F.when(F.col("doc_id") % 3 == 0, F.lit(hot_visit)).otherwise(F.col("visit_id")))
    copied = doc.where(F.col("doc_id") == doc.agg(F.min("doc_id")).first()[0])
    copies = copied.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("_n")
    doc = doc.unionByName(copies)
    item = read["rx_item"]
    hot_drug = read["rx_drug"].agg(F.min("drug_id")).first()[0]
    item = item.withColumn("drug_id", F.when(F.col("rx_item_id") % 3 == 0, F.lit(hot_drug)).otherwise(F.col("drug_id")))
    tables = dict(read, rx_document=doc, rx_item=item)
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def skew_forced(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_keys_keep_results_exact(spark, hot_extract, skew_forced, name):
    job, sql = CASES[name]
    got = oracle.rows_of_spark(job(spark, hot_extract))
    want = oracle.rows_of_sql(oracle.duck(hot_extract), sql)
    assert oracle.diff(got, want) is None, name
