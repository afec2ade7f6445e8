"""Physical plans: filters and column pruning reach the scans, no Python runs per row."""

from __future__ import annotations

from rxmart.functions.slices import Slice
from rxmart.plans import audit, documents, jobs
from rxmart.plans.mart import Mart


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_mart_and_report_plans(spark, small_dir):
    m = Mart(spark, small_dir)
    frames = [m.table(t) for t in ("docs_daily", "drug_monthly", "peak_day", "snap_institution", "snap_drug_top")]
    frames += [documents.document_kpis(m, Slice("2024-01-01", "2024-12-31")), audit.rank_by_peak_day(m, Slice(
        "2024-01-01", "2024-12-31"))]
    for df in frames:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    m = Mart(spark, small_dir)
    person_scans = [line for line in _plan(m.registration_totals).splitlines() if "rx_person" in line]
    assert person_scans and all("name#" not in line for line in person_scans)
    kpi = _plan(documents.document_kpis(m, Slice()))
    assert "qr_code" not in kpi and "channel" not in kpi


def test_selection_filters_reach_the_scan(spark, small_dir):
    m = Mart(spark, small_dir)
    plan = _plan(audit.prescriber_monthly(m, 123, Slice("2024-01-01", "2024-12-31")))
    assert "PushedFilters" in plan
    pool_plan = _plan(jobs.pool_by_type(spark, small_dir))
    assert "rx_serial" in pool_plan


def test_hot_visit_join_is_split_and_stays_exact(spark, data_root):
    import os

    import oracle
    from rxmart.operators import mart_sql

    # Force shuffle joins and a tiny skew threshold so the hot visit (a tenth of
    # all documents) takes the skew-join path, then check the counts are exact.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        path = os.path.join(data_root, "sf0.01")
        df = Mart(spark, path).docs_daily
        rows = oracle.rows_of_spark(df)
        assert "SortMergeJoin(skew=true)" in _plan(df)
        assert oracle.diff(rows, oracle.rows_of_sql(oracle.duck(path), mart_sql.DOCS_DAILY_SQL)) is None
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
