"""Streaming jobs: a restart neither loses nor double-counts documents; late and repeated rows are handled."""

from __future__ import annotations

import oracle
from pyspark.sql import functions as F

from rxmart.operators.enrich import conformed_visits
from rxmart.operators.tables import TableStore
from rxmart.plans import loads
from rxmart.plans.mart import Mart
from rxmart.streaming import documents as streams


def _write_parts(doc, folder, parts):
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def _run(start, store, spark, folder, visits, checkpoint):
    docs = streams.document_stream(spark, folder + "/*", max_files_per_trigger=1)
    start(store, docs, visits, checkpoint).awaitTermination()


def test_docs_daily_stream_survives_restart(spark, small_dir, tmp_path):
    m = Mart(spark, small_dir)
    doc = m.src.document
    visits = conformed_visits(m.src.visit, m.src.affiliation, m.src.facility)
    lo, hi = doc.agg(F.min("doc_id"), F.max("doc_id")).first()
    step = (hi - lo) // 3 + 1
    ranges = [doc.where((F.col("doc_id") >= lo + i * step) & (F.col("doc_id") < lo + (i + 1) * step))
              for i in range(3)]
    folder = str(tmp_path / "incoming")
    store = TableStore(spark, str(tmp_path / "w"))
    checkpoint = str(tmp_path / "checkpoint")
    _write_parts(doc, folder, ranges[:1])
    _run(streams.start_docs_daily, store, spark, folder, visits, checkpoint)
    # After a stop: the remaining ranges arrive, plus a late file repeating old documents.
    for i, part in enumerate(ranges[1:] + [ranges[0].limit(50)], start=1):
        part.coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    _run(streams.start_docs_daily, store, spark, folder, visits, checkpoint)
    got = oracle.rows_of_spark(store.read_latest("docs_daily"))
    assert oracle.diff(got, oracle.rows_of_spark(m.docs_daily)) is None


def test_issuance_stream_upserts_once_per_document(spark, small_dir, tmp_path):
    m = Mart(spark, small_dir)
    doc = m.src.document
    visits = conformed_visits(m.src.visit, m.src.affiliation, m.src.facility)
    folder = str(tmp_path / "incoming")
    _write_parts(doc, folder, [doc, doc.limit(100)])
    store = TableStore(spark, str(tmp_path / "w"))
    _run(streams.start_issuance_upsert, store, spark, folder, visits, str(tmp_path / "checkpoint"))
    got = oracle.rows_of_spark(store.read_latest("issuance"))
    assert oracle.diff(got, oracle.rows_of_spark(m.issuance)) is None


def test_streams_keep_old_repeated_and_changed_documents(spark, small_dir, tmp_path):
    m = Mart(spark, small_dir)
    visits = conformed_visits(m.src.visit, m.src.affiliation, m.src.facility)
    linked = m.issuance.select("doc_id").limit(3)
    doc = m.src.document.join(linked, "doc_id").dropDuplicates(["doc_id"]).withColumn("signed_flag", F.lit("N")).persist()
    ids = sorted(r.doc_id for r in doc.collect())
    new, old, late = (doc.where(F.col("doc_id") == i) for i in ids)
    # Made up for the test: a document years older than the newest, a repeat, and a later signature.
    parts = [new, old.withColumn("issued_at", F.expr("issued_at - INTERVAL 9 YEARS")), late.unionByName(new),
             new.withColumn("signed_flag", F.lit("S"))]
    for start, name in ((streams.start_docs_daily, "docs_daily"), (streams.start_issuance_upsert, "issuance")):
        folder, store = str(tmp_path / name), TableStore(spark, str(tmp_path / f"{name}-tables"))
        _write_parts(doc, folder, parts[:2])
        _run(start, store, spark, folder, visits, str(tmp_path / f"{name}-checkpoint"))
        for i, part in enumerate(parts[2:], start=2):
            part.coalesce(1).write.parquet(f"{folder}/part{i:02d}")
            _run(start, store, spark, folder, visits, str(tmp_path / f"{name}-checkpoint"))
        got = store.read_latest(name)
        if name == "docs_daily":
            assert got.agg(F.sum("docs"), F.sum("signed")).first() == (3, 1)
        else:
            assert sorted((r.doc_id, r.signed) for r in got.collect()) == [(ids[0], True), (ids[1], False), (ids[2], False)]


def test_incremental_load_keeps_rows_missing_from_the_extract(spark, small_dir, tmp_path):
    m = Mart(spark, small_dir)
    ids = [r.doc_id for r in m.issuance.select("doc_id").orderBy("doc_id").limit(5).collect()]
    documents = m.src.document.dropDuplicates(["doc_id"])
    store = TableStore(spark, str(tmp_path / "w"))
    for chosen in (ids[:4], [ids[1], ids[4]]):
        extract = str(tmp_path / f"extract{len(chosen)}")
        documents.where(F.col("doc_id").isin(chosen)).write.parquet(f"{extract}/rx_document.parquet")
        for name in ("rx_visit", "rx_affiliation", "rx_facility"):
            spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{extract}/{name}.parquet")
        loads.load_issuance_incremental(store, Mart(spark, extract, check=False))
    assert sorted(r.doc_id for r in loads.read_issuance(store).collect()) == ids
