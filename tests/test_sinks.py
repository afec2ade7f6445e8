"""Table sinks and load jobs: versioned publishing, upserts, merges, incremental loads, contracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from builder import T, doc, write_sources
from rxmart.operators import enrich, quality, snapshots
from rxmart.operators.tables import TableStore, append_new, merge_partials, upsert
from rxmart.plans import loads
from rxmart.plans.mart import MART_TABLES, Mart


def test_upsert_inserts_and_overwrites(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    assert sorted(map(tuple, upsert(target, updates, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "c")]


def test_append_new_keeps_first_row_per_key(spark):
    target = spark.createDataFrame([(1, "a", 0)], "k int, v string, batch int")
    rows = spark.createDataFrame([(1, "x", 0), (2, "second", 1), (2, "first", 0)], "k int, v string, batch int")
    out = append_new(target, rows, ["k"], order=["batch"])
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "a"), (2, "first")]
    assert sorted((r.k, r.v) for r in append_new(target, rows, ["k"]).collect()) == [(1, "a"), (2, "first")]
    assert append_new(target, rows, None).count() == 4


def test_merge_partials_ignores_replayed_batches(spark):
    partials = spark.createDataFrame(
        [(0, "d1", 2), (1, "d1", 3), (1, "d2", 1), (1, "d1", 3), (1, "d2", 1)],  # batch 1 staged twice
        "batch_no int, day string, docs bigint")
    assert sorted(map(tuple, merge_partials(partials, ["day"]).collect())) == [("d1", 5), ("d2", 1)]


def test_merge_partials_takes_each_batch_from_its_latest_run(spark):
    partials = spark.createDataFrame(
        [(0, 1, "d1", 2), (1, 1, "d1", 3), (1, 1, "d2", 1), (1, 2, "d1", 4)],  # the second run of batch 1 has no d2
        "batch_no int, run int, day string, docs bigint")
    assert [tuple(r) for r in merge_partials(partials, ["day"], run_col="run").collect()] == [("d1", 6)]


@pytest.mark.parametrize("batch_size", [1, 137, 2_000_000])
def test_merged_partials_equal_single_pass(spark, small_dir, tmp_path, batch_size):
    store = TableStore(spark, str(tmp_path / "w"))
    m = Mart(spark, small_dir)
    merged = loads.merge_partial_counts(store, m, batch_size=batch_size)
    assert oracle.diff(oracle.rows_of_spark(merged), oracle.rows_of_spark(m.docs_daily)) is None


def test_publish_only_complete_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "w"))
    assert store.read_latest("t") is None
    first = store.publish("t", spark.range(3))
    # A folder without the commit marker (an interrupted write) is never read.
    (tmp_path / "w" / "t" / "v999999999999999-broken").mkdir(parents=True)
    assert store.latest_path("t") == first
    second = store.publish("t", spark.range(5))
    assert store.latest_path("t") == second and store.read_latest("t").count() == 5
    assert len(store.versions("t")) == 2


def test_incremental_load_equals_full_load_and_is_idempotent(spark, small_dir, tmp_path):
    m = Mart(spark, small_dir)
    full = oracle.rows_of_spark(m.issuance)
    store = TableStore(spark, str(tmp_path / "w"))
    # A first partial load (as if stopped after the lowest ids), then two incremental runs.
    lo = m.src.document.agg(F.min("doc_id")).first()[0]
    loads.publish_issuance(store, m.issuance.where(F.col("doc_id") < F.lit(lo + 5000)))
    for _ in range(2):
        out = loads.load_issuance_incremental(store, m, batch_size=1000, lookback=2)
        assert oracle.diff(oracle.rows_of_spark(out), full) is None


def test_incremental_load_rereads_from_lookback(spark, tmp_path):
    # Loaded ids up to 57 with batch 10: ids from 30 are re-read, so only the edit to 30 arrives.
    base = [doc(i, 1, T(2024, 1, 1), signed="N") for i in (29, 30, 57)]
    src = write_sources(spark, str(tmp_path), {
        "rx_document": base, "rx_visit": [(1, 100, None)],
        "rx_affiliation": [(100, 7, 500, "S", None)], "rx_facility": [(500, "AA", None)],
    })
    store = TableStore(spark, str(tmp_path / "w"))
    loads.load_issuance_incremental(store, Mart(spark, src), batch_size=10)
    edited = write_sources(spark, str(tmp_path), {
        "rx_document": [doc(i, 1, T(2024, 1, 1), signed="S") for i in (29, 30, 57)],
        "rx_visit": [(1, 100, None)], "rx_affiliation": [(100, 7, 500, "S", None)],
        "rx_facility": [(500, "AA", None)],
    })
    out = loads.load_issuance_incremental(store, Mart(spark, edited), batch_size=10)
    assert {r.doc_id: r.signed for r in out.collect()} == {29: False, 30: True, 57: True}


def test_contract_violation_stops_publishing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "w"))
    rows = spark.createDataFrame(
        [(1, None, None, 7, "AA", 1, 500, True, False, None)],
        "doc_id bigint, day date, issued_at timestamp_ntz, prescriber_id bigint, state string, "
        "doc_type_id int, facility_id bigint, signed boolean, cancelled boolean, qr_code string")
    with pytest.raises(quality.ContractViolation):
        loads.publish_issuance(store, rows.unionByName(rows))
    assert store.read_latest("issuance") is None


def test_a_build_keeps_neighbouring_documents_in_one_file(spark, tmp_path):
    step = enrich.ID_RANGE // 10
    src = write_sources(spark, tmp_path, {
        "rx_document": [doc(i * step, i % 7, T(2026, 1, 1 + i % 28), qr=str(i)) for i in range(200)],
        "rx_visit": [(i, 1, None) for i in range(7)], "rx_affiliation": [(1, 7, 1, "S", None)], "rx_facility": [(1, "KA", "55")],
    })
    store, m = TableStore(spark, str(tmp_path / "w")), Mart(spark, src)
    loads.materialise_enriched(store, m)
    for rows in (m.enriched, loads.publish_issuance(store, m.issuance_by_id, clustered=True)):
        ranges = rows.select(F.floor(F.col("doc_id") / enrich.ID_RANGE).alias("ids"), F.input_file_name().alias("file"))
        assert ranges.count() == 200
        assert ranges.distinct().count() == 20


def test_build_mart_publishes_every_table_twice_identically(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "w"))
    first = {r.table_name: r.rows for r in loads.build_mart(spark, small_dir, store).collect()}
    second = {r.table_name: r.rows for r in loads.build_mart(spark, small_dir, store).collect()}
    assert first == second and len(first) == 29
    docs = store.read_latest("docs_daily").agg(F.sum("docs")).first()[0]
    assert docs == Mart(spark, small_dir).src.document.select("doc_id").distinct().count()


def test_failed_build_leaves_the_whole_earlier_mart(spark, tmp_path, monkeypatch):
    def sources(ids):
        return write_sources(spark, str(tmp_path), {
            "rx_document": [doc(i, 1, T(2024, 1, 1)) for i in ids], "rx_visit": [(1, 100, None)],
            "rx_affiliation": [(100, 7, 500, "S", None)], "rx_facility": [(500, "AA", None)],
        })

    store = TableStore(spark, str(tmp_path / "w"))
    loads.build_mart(spark, sources([1, 2]), store)
    names = [*MART_TABLES, "conformed_documents"]
    before = {name: store.latest_path(name) for name in names}

    def fail(*_):
        raise RuntimeError("no space left")  # made up: one of the last tables can't be written

    with monkeypatch.context() as patched:
        patched.setattr(snapshots, "snap_specialty", fail)
        with pytest.raises(RuntimeError, match="no space left"):
            loads.build_mart(spark, sources([1, 2, 3]), store)
    assert {name: store.latest_path(name) for name in names} == before
    assert store.read_latest("issuance").count() == 2
    loads.build_mart(spark, sources([1, 2, 3]), store)
    assert store.read_latest("issuance").count() == 3
    assert store.read_latest("docs_daily").agg(F.sum("docs")).first()[0] == 3


def test_schema_mismatch_is_reported_and_stops_the_build(spark, tmp_path):
    from builder import write_sources
    from rxmart.sources import readers

    src = write_sources(spark, str(tmp_path), {})
    # Replace the state table with one whose population is stored as text.
    spark.createDataFrame([("AA", "Estado A", "Norte", "100")], "state string, state_name string, region string, "
                          "population string").write.mode("overwrite").parquet(f"{src}/rx_state.parquet")
    report = {r.table_name: r for r in readers.read_sources_report(spark, src).collect()}
    assert report["rx_state"].schema_ok is False and report["rx_state"].rows_read == 1
    assert all(r.schema_ok for name, r in report.items() if name != "rx_state")
    with pytest.raises(readers.SchemaMismatch):
        loads.build_mart(spark, src, TableStore(spark, str(tmp_path / "w")))
    with pytest.raises(readers.SchemaMismatch):
        Mart(spark, src).dim_state


def test_reports_on_the_published_mart_equal_reports_on_the_sources(spark, small_dir, tmp_path):
    import datetime as dt

    from rxmart.functions.slices import Slice
    from rxmart.plans import audit, documents, jobs, pool, prescribers

    store = TableStore(spark, str(tmp_path / "w"))
    loads.build_mart(spark, small_dir, store).collect()
    stored, fresh = Mart(spark, small_dir, stored=store), Mart(spark, small_dir)
    last = fresh.docs_daily.agg(F.max("day")).first()[0]
    window = Slice(last - dt.timedelta(days=120), last)
    busiest = jobs.busiest_prescriber(fresh)
    alias = spark.createDataFrame([], "drug string, ingredient string")
    category = spark.createDataFrame([], "ingredient string, category string")
    reports = [
        lambda m: documents.document_kpis(m, Slice.last_days(last, 30)),
        lambda m: documents.documents_by_state(m, window),
        lambda m: documents.top_specialties(m, Slice()),
        lambda m: documents.top_drugs(m, Slice(), alias, category),
        lambda m: documents.top_drugs(m, Slice(doc_type=1), alias, category),
        lambda m: prescribers.inactivity_bands(m, Slice()),
        lambda m: prescribers.issuers_by_state(m, window),
        lambda m: prescribers.specialty_workforce(m, window),
        lambda m: pool.pool_coverage(m, Slice()),
        lambda m: audit.rank_by_volume(m, Slice()),
        lambda m: audit.rank_by_patients(m, window),
        lambda m: audit.rank_by_peak_day(m, window),
        lambda m: audit.rank_institutions_all_time(m, Slice()),
        lambda m: audit.prescriber_patients(m, busiest, Slice()),
        lambda m: audit.day_documents(m, busiest, jobs.busiest_day(fresh, busiest)),
    ]
    for report in reports:
        a, b = oracle.rows_of_spark(report(stored)), oracle.rows_of_spark(report(fresh))
        assert oracle.diff(a, b, ordered=True) is None
    assert stored.issuance.count() == fresh.issuance.count()
