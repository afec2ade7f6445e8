"""Bursts, spelling suggestions, cohorts, guarded refreshes and published reports on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from builder import D, T, doc, write_sources
from rxmart.functions import Slice
from rxmart.operators import cubes, drug_spellings
from rxmart.operators.tables import TableStore
from rxmart.plans import audit, documents, loads, monitoring, publications
from rxmart.plans.mart import Mart


def one_prescriber(times, signed="S"):
    """Documents of one prescriber at the given times, each visit with a patient of its own or none."""
    return {
        "rx_document": [doc(i, i, t, signed=signed) for i, t in enumerate(times)],
        "rx_visit": [(i, 1, None if i % 4 == 3 else i % 5) for i in range(len(times))],
        "rx_care_link": [(i, 100 + i) for i in range(5)],
        "rx_affiliation": [(1, 7, 1, "S", None)],
        "rx_facility": [(1, "KA", "55")],
    }


def fullest(times):
    counts = {t: sum(t <= u < t + dt.timedelta(seconds=300) for u in times) for t in times}
    return min(counts.items(), key=lambda c: (-c[1], c[0]))


@pytest.mark.parametrize("times", [
    [T(2026, 1, 1, 23, 58), T(2026, 1, 1, 23, 59), T(2026, 1, 2, 0, 2, 59, 999999), T(2026, 1, 2, 0, 3), T(2026, 1, 2, 9)],
    [T(2026, 1, 1, 10), T(2026, 1, 1, 10, 5), T(2026, 1, 1, 10, 10)],
    [T(2026, 1, 1, 10, 59, 59, 1)] * 3 + [T(2026, 1, 1, 11, 4, 59)] * 2 + [T(2026, 1, 1, 11, 4, 59, 1)] * 4,
], ids=["midnight", "exactly five minutes", "ties over the hour"])
def test_burst_windows_are_exact_to_the_microsecond(spark, tmp_path, times):
    row = monitoring.issuance_bursts(Mart(spark, write_sources(spark, tmp_path, one_prescriber(times)))).first()
    assert (row.window_start, row.docs) == fullest(times)


def test_a_very_busy_prescriber_has_exact_bursts(spark, tmp_path):
    rng = random.Random(2)
    times = [T(2026, 1, 1) + dt.timedelta(microseconds=rng.randrange(6 * 3600 * 10**6)) for _ in range(3000)]
    m = Mart(spark, write_sources(spark, tmp_path, one_prescriber(times)))
    row = monitoring.issuance_bursts(m).first()
    start, docs = fullest(times)
    inside = {i % 5 for i, t in enumerate(times) if start <= t < start + dt.timedelta(seconds=300) and i % 4 != 3}
    assert (row.window_start, row.docs, row.patients) == (start, docs, len(inside))


def test_unsigned_documents_start_no_burst(spark, tmp_path):
    m = Mart(spark, write_sources(spark, tmp_path, one_prescriber([T(2026, 1, 1)], signed="N")))
    assert monitoring.issuance_bursts(m).count() == 0


def test_spelling_suggestions_equal_a_comparison_of_all_texts(spark):
    rng = random.Random(6)
    texts = {"".join(rng.choice("AEÉ1 ") for _ in range(rng.randint(1, 6))) for _ in range(500)}
    texts |= {"DIPIRONA 500MG", "DIPIRONA 50MG", "DIPIRONNA 500MG", "IPIRONA 500MG", "DÍPIRONA 500MG", "DIPIRONA 500 MG", "AMOXICILINA"}
    items = {t: rng.choice([1, 2, 2, 5, 9]) for t in texts} | {"DIPIRONA 500MG": 50}
    plain = {t: "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c)[0] != "M") for t in texts}

    def near(a, b):
        if a == b or re.sub("[^0-9]", "", a) != re.sub("[^0-9]", "", b):
            return False
        a, b = sorted((plain[a], plain[b]), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    want = {}
    for text in texts:
        better = [o for o in texts if items[o] > items[text] and near(text, o)]
        if better:
            best = min(better, key=lambda o: (-items[o], o.encode()))
            want[text] = (best, items[best])
    got = drug_spellings.suggest_spellings(spark.createDataFrame(list(items.items()), "drug string, items long")).collect()
    assert {r.drug: (r.suggestion, r.suggestion_items) for r in got} == want
    assert want["DIPIRONNA 500MG"][0] == "DIPIRONA 500MG" and "DIPIRONA 50MG" not in want


def test_a_common_text_with_many_misspellings(spark):
    wrong = [f"PARACETAMOL{chr(a)}" for a in range(65, 91)] + [f"{chr(a)}PARACETAMOL" for a in range(65, 91)]
    rows = [("PARACETAMOL", 1000), *((w, 1) for w in wrong)]
    got = drug_spellings.suggest_spellings(spark.createDataFrame(rows, "drug string, items long")).collect()
    assert len(got) == len(wrong) and {r.suggestion for r in got} == {"PARACETAMOL"}


def fact(spark, rows):
    return spark.createDataFrame([(D.fromisoformat(d), "KA", 1, n, 0, 0) for d, n in rows],
                                 "day date, state string, doc_type_id int, docs long, signed long, cancelled long")


def test_a_refresh_that_lost_documents_is_refused(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = loads.guard_refresh(store, "docs_daily", fact(spark, [("2026-01-05", 3), ("2026-02-01", 4)]))
    assert all(r.ok for r in first.collect()) and store.read_latest("docs_daily").count() == 2
    refused = {r.month: (r.published_docs, r.refreshed_docs, r.lost, r.ok) for r in
               loads.guard_refresh(store, "docs_daily", fact(spark, [("2026-02-01", 9), ("2026-03-01", 1)])).collect()}
    assert refused == {"2026-01": (3, 0, 3, False), "2026-02": (4, 9, 0, True), "2026-03": (0, 1, 0, True)}
    assert sorted(r.docs for r in store.read_latest("docs_daily").collect()) == [3, 4]
    accepted = loads.guard_refresh(store, "docs_daily", fact(spark, [("2026-01-09", 3), ("2026-02-01", 5)]))
    assert all(r.ok for r in accepted.collect())
    assert sorted(r.docs for r in store.read_latest("docs_daily").collect()) == [3, 5]


def test_a_ratio_of_exactly_three_has_severity_three(spark):
    class Facts:
        prescriber_daily = spark.createDataFrame(
            [(D(2026, 1, 1), "KA", 1, 4), (D(2026, 1, 1), "ZB", 1, 5)] + [(D(2026, 1, 1), "KA", p, 3 if p == 2 else 0) for p in range(2, 5)]
            + [(D(2026, 1, 2), "KA", 1, 1)], "day date, state string, prescriber_id long, docs long")
    rows = monitoring.daily_volume_anomalies(Facts).collect()
    assert [(r.prescriber_id, r.docs, r.expected, r.ratio, r.severity) for r in rows] == [(1, 9, 3.0, 3.0, 3)]


@pytest.fixture(scope="module")
def small_mart(spark, small_dir):
    return Mart(spark, small_dir)


def test_published_rankings_equal_the_single_rankings(spark, small_mart):
    m = small_mart
    last = publications.latest_day(m)
    table = publications.audit_rankings(m).cache()
    state = documents.busiest_slice(m).state
    single = {"volume": (audit.rank_by_volume, audit.rank_by_volume, "prescriber_id", "docs"),
              "patients": (audit.rank_by_patients, audit.rank_by_patients, "prescriber_id", "patients"),
              "peak_day": (audit.rank_by_peak_day, audit.rank_by_peak_day_all_time, "prescriber_id", "docs"),
              "institutions": (audit.rank_institutions, audit.rank_institutions_all_time, "institution_key", "patients")}
    for period, where in (("all", None), ("all", state), ("120", None), ("30", state)):
        f = Slice(state=where) if period == "all" else Slice.last_days(last, int(period), state=where)
        for name, (windowed, all_time, entity, value) in single.items():
            want = [(r.position, str(r[entity]), r[value]) for r in (all_time if period == "all" else windowed)(m, f).collect()]
            got = table.where((F.col("period") == period) & (F.col("state") == (where or "**")) & (F.col("doc_type_id") == 0)
                              & (F.col("ranking") == name)).orderBy("position").collect()
            assert [(r.position, r.entity, r.value) for r in got] == want, (period, where, name)


def test_issued_documents_equal_the_sum_of_their_months(spark, small_mart):
    table = publications.document_reports(small_mart)
    issued = table.where("report = 'kpis' AND label = 'issued'").select(*publications.SLICE, "value")
    months = table.where("report = 'month'").groupBy(*publications.SLICE).agg(F.sum("value").alias("value"))
    assert issued.count() > 100 and issued.exceptAll(months).isEmpty() and months.exceptAll(issued).isEmpty()


def test_publishing_replaces_the_table_in_one_step(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    m = Mart(spark, small_dir)
    first = publications.publish_audit_rankings(store, m).count()
    assert store.read_latest("audit_rankings").count() == first > 0
    assert store.read_latest("docs_daily") is None  # the facts behind it are no part of the publication
    before = store.latest_path("audit_rankings")
    m.set("facility_patient_daily", None)
    with pytest.raises(Exception):
        publications.publish_audit_rankings(store, m)
    assert store.latest_path("audit_rankings") == before


def test_reports_on_empty_extracts_are_empty(spark, tmp_path):
    m = Mart(spark, write_sources(spark, tmp_path, {}))
    for job in (publications.audit_rankings, publications.document_reports, monitoring.issuance_bursts, monitoring.signup_cohorts,
                monitoring.daily_volume_anomalies, monitoring.folded_type_mixes, monitoring.pool_restock,
                monitoring.issuer_trend_by_state, monitoring.suggest_drug_spellings):
        assert job(m).count() == 0, job.__name__


def test_nested_periods_share_their_last_day():
    periods = cubes.periods_ending(D(2026, 3, 1), (7, 30))
    assert periods == {"all": None, "7": D(2026, 2, 22), "30": D(2026, 1, 30)}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_repaired_issuance_table_equals_its_sources(spark, small_mart, tmp_path):
    store, fresh = TableStore(spark, str(tmp_path)), small_mart.issuance
    stale = fresh.where("doc_id % 7 <> 1").withColumn("signed", F.col("signed") & (F.col("doc_id") % 7 != 2))
    loads.publish_issuance(store, stale)
    found = loads.repair_issuance(store, fresh.where("doc_id % 7 <> 3")).collect()
    assert {(r.doc_id % 7, r.problem, tuple(r.changed)) for r in found} == {(1, "missing", ()), (2, "outdated", ("signed",)), (3, "deleted", ())}
    assert rows_of(loads.read_issuance(store)) == rows_of(fresh.where("doc_id % 7 <> 3"))
    before = loads.issuance_table(store).manifest()
    assert loads.repair_issuance(store, fresh.where("doc_id % 7 <> 3")).count() == 0
    assert loads.issuance_table(store).manifest() == before


def test_a_repair_computes_the_sources_once_and_rewrites_only_ranges_with_differences(spark, tmp_path):
    store, computed = TableStore(spark, str(tmp_path)), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def code(doc_id):
        computed.add(1)
        return f"q{doc_id}"

    ids = spark.range(0, 3 * loads.BATCH_SIZE, loads.BATCH_SIZE // 4).withColumnRenamed("id", "doc_id")
    fresh = ids.selectExpr("doc_id", "date'2026-01-02' AS day", "timestamp_ntz'2026-01-02 03:04:05' AS issued_at", "7L AS prescriber_id",
                           "'KA' AS state", "1 AS doc_type_id", "1L AS facility_id", "true AS signed", "false AS cancelled").withColumn("qr_code", code("doc_id"))
    loads.publish_issuance(store, fresh.where(F.col("doc_id") != loads.BATCH_SIZE))
    before, computed.value = loads.issuance_table(store).manifest(), 0
    assert [tuple(r) for r in loads.repair_issuance(store, fresh).collect()] == [(loads.BATCH_SIZE, "missing", [])]
    assert computed.value == 12
    after = loads.issuance_table(store).manifest()
    assert [part for part in after if after[part] != before[part]] == [1]
    assert loads.read_issuance(store).count() == 12


def test_issuance_by_id_equals_issuance(spark, tmp_path):
    long_ago, tables = T(2026, 1, 2, 3, 4, 5), one_prescriber([T(2026, 1, 2, 3, i) for i in range(6)])
    tables["rx_document"] += [tables["rx_document"][2], doc(2, 3, long_ago, qr="other row of this id"), doc(5, 5, long_ago),
                              doc(600_000, 1, long_ago, qr="x"), doc(600_001, 99, long_ago)]
    m = Mart(spark, write_sources(spark, tmp_path, tables))
    assert m.issuance.count() == 9
    assert rows_of(m.issuance_by_id) == rows_of(m.issuance)
    by_id, plain = (m.conformed(("qr_code",), patient=True, by_id=by_id) for by_id in (True, False))
    assert by_id.columns == plain.columns and rows_of(by_id) == rows_of(plain)
    assert by_id.count() == 10


def test_refreshed_days_equal_a_full_build(spark, small_dir, tmp_path):
    store, m, old = TableStore(spark, str(tmp_path)), Mart(spark, small_dir), Mart(spark, small_dir)
    top = m.src.document.agg(F.max("doc_id")).first()[0]
    old.set("enriched", m.enriched.where(F.col("doc_id") < top - 50))
    loads.write_facts(store, old, loads.DAILY_FACTS)
    report = loads.refresh_changed_days(store, m, top - 50)
    again = report.where("recomputed").select("day").distinct().count()
    assert 0 < again <= 51
    full = Mart(spark, small_dir)
    for name in loads.DAILY_FACTS:
        assert rows_of(store.read_latest(name).select(full.table(name).columns)) == rows_of(full.table(name)), name
    second = loads.refresh_changed_days(store, Mart(spark, small_dir), top + 1)
    assert second.where("recomputed").isEmpty() and rows_of(second.drop("recomputed")) == rows_of(report.drop("recomputed"))


def test_broken_references_keep_their_rows_for_repair(spark, tmp_path):
    tables = one_prescriber([T(2026, 1, 1)] * 3)
    tables["rx_document"] += [doc(9, 77, T(2026, 1, 2)), doc(9, 77, T(2026, 1, 2)), doc(10, 77, T(2026, 1, 2))]
    store = TableStore(spark, str(tmp_path / "store"))
    found = loads.quarantine_broken_references(store, Mart(spark, write_sources(spark, tmp_path, tables)).src)
    assert {(r.table_name, r.column_name, r.missing_id): r.referring_rows for r in found.collect()} == {
        ("rx_document", "visit_id", 77): 2, ("rx_affiliation", "prescriber_id", 7): 1, ("rx_facility", "facility_id", 1): 1}
    assert store.read_latest("quarantine_rx_document").count() == 3
