"""Hand-built cases for the semantics that are easy to get wrong.

All rows are made up for the tests; names such as "Dr Test" or "Ana" are not real people.
"""

from __future__ import annotations

import pytest

from builder import D, T, doc, write_sources
from rxmart.functions.slices import Slice
from rxmart.operators import enrich, measures
from rxmart.plans import audit, documents, pool, prescribers
from rxmart.plans.loads import lookback_point
from rxmart.plans.mart import Mart

STATES = [("AA", "Estado A", "Norte", 100000), ("BB", "Estado B", "Sul", 200000)]


def test_orphans_and_unknown_states(spark, tmp_path):
    src = write_sources(spark, str(tmp_path), {
        "rx_document": [
            doc(1, 10, T(2024, 1, 1, 9)),            # visit 10 is missing
            doc(2, 11, T(2024, 1, 1, 10)),           # facility state NULL
            doc(3, 12, T(2024, 1, 1, 11)),           # facility state BR
            doc(4, 13, T(2024, 1, 1, 12), signed="S", cancelled="S"),
            doc(4, 13, T(2024, 1, 1, 12), signed="S", cancelled="S"),  # exact copy
        ],
        "rx_visit": [(11, 100, None), (12, 101, None), (13, 102, None)],
        "rx_affiliation": [(100, 7, 500, "S", None), (101, 7, 501, "S", None), (102, 7, 502, "S", None)],
        "rx_facility": [(500, None, None), (501, "BR", None), (502, "AA", None)],
        "rx_state": STATES,
    })
    m = Mart(spark, src)
    daily = {(r.state, r.doc_type_id): r for r in m.docs_daily.collect()}
    assert daily[("--", 1)].docs == 3
    assert daily[("AA", 1)].docs == 1 and daily[("AA", 1)].signed == 1 and daily[("AA", 1)].cancelled == 1
    assert sum(r.docs for r in m.prescriber_daily.collect()) == 3
    assert sorted(r.doc_id for r in m.issuance.collect()) == [2, 3, 4]
    assert "**" not in {r.state for r in m.docs_daily.collect()}


def test_labels_keep_channel_spaces_and_trim_versions(spark, tmp_path):
    src = write_sources(spark, str(tmp_path), {
        "rx_document": [
            doc(1, 1, T(2024, 1, 1), channel=" WEB", app_version=" 1.0 ", signed=None, qr=""),
            doc(2, 1, T(2024, 1, 1), channel="", app_version=None, signed="", cancelled=None),
        ],
    })
    rows = {r.doc_id: r for r in enrich.conform_document_labels(Mart(spark, src).src.document).collect()}
    assert rows[1].channel == " WEB" and rows[1].app_version == "1.0"
    assert rows[1].signed_flag == "N" and rows[1].qr_code is None
    assert rows[2].channel == "UNKNOWN" and rows[2].app_version == "UNKNOWN"
    assert rows[2].signed_flag == "N" and rows[2].cancelled_flag == "N"


def test_drug_labels(spark, tmp_path):
    long_text = "x" * 300
    src = write_sources(spark, str(tmp_path), {
        "rx_drug": [(1, "  ácido \t fólico "), (2, ""), (3, long_text), (4, None), (5, "a b"),
                    (6, "dipirona\n\r500mg\x0b\x0cgotas")],
    })
    out = {r.drug_id: r.drug for r in enrich.normalize_drug_text(Mart(spark, src).src.drug).collect()}
    assert out[1] == "ÁCIDO FÓLICO"
    assert out[2] == "UNKNOWN" and out[4] == "UNKNOWN"
    assert out[3] == "X" * 255
    assert out[5] == "A B"  # a no-break space is not whitespace
    assert out[6] == "DIPIRONA 500MG GOTAS"


def test_specialty_counts_once_per_active_row(spark, tmp_path):
    src = write_sources(spark, str(tmp_path), {
        "rx_document": [doc(i, 1, T(2024, 1, 1, i)) for i in range(3)],
        "rx_visit": [(1, 100, None)],
        "rx_affiliation": [(100, 7, 500, "S", None)],
        "rx_facility": [(500, "AA", "1")],
        "rx_specialty": [(1, 7, "Cardio", None, "S"), (2, 7, "Cardio", None, "S"), (3, 7, "Pedia", None, "N")],
    })
    m = Mart(spark, src)
    assert sum(r.docs for r in m.specialty_daily.collect()) == 6
    gap = m.specialty_daily.agg({"docs": "sum"}).first()[0] - m.docs_daily.agg({"docs": "sum"}).first()[0]
    assert gap == 3


def test_person_with_two_licences(spark, tmp_path):
    src = write_sources(spark, str(tmp_path), {
        "rx_prescriber": [(1, "10", "AA", "A", "P", 9), (2, "11", "BB", "A", "S", 9)],
        "rx_person": [(9, "Ana", "123", D(2024, 1, 5))],
    })
    totals = {r.state: r for r in Mart(spark, src).registration_totals.collect()}
    assert totals["**"].licences == 2 and totals["**"].signed_up_people == 1
    assert totals["AA"].signed_up_people == 1 and totals["BB"].signed_up_people == 1
    signups = {(r.day, r.state): r.signups for r in Mart(spark, src).signups_daily.collect()}
    assert signups[(D(2024, 1, 5), "**")] == 1 and signups[(D(2024, 1, 5), "AA")] == 1


def test_overall_row_exists_without_licences(spark, tmp_path):
    src = write_sources(spark, str(tmp_path), {})
    rows = Mart(spark, src).registration_totals.collect()
    assert [(r.state, r.licences, r.signed_up_people) for r in rows] == [("**", 0, 0)]


def _peak_sources(spark, tmp_path):
    # Day 1: three signed documents in AA and three in BB; day 2: four in AA.
    docs = [doc(i, 1, T(2024, 1, 1, 8, i)) for i in range(3)]
    docs += [doc(10 + i, 2, T(2024, 1, 1, 9, i)) for i in range(3)]
    docs += [doc(20 + i, 1, T(2024, 1, 2, 8, i)) for i in range(4)]
    return write_sources(spark, str(tmp_path), {
        "rx_document": docs,
        "rx_visit": [(1, 100, 1000), (2, 101, 1001)],
        "rx_care_link": [(1000, 5), (1001, 6)],
        "rx_affiliation": [(100, 7, 500, "S", None), (101, 7, 501, "S", None)],
        "rx_facility": [(500, "AA", "1"), (501, "BB", "1")],
        "rx_prescriber": [(7, "77", "AA", "A", "P", 70)],
        "rx_person": [(70, "Dr Test", "1", None)],
    })


def test_peak_day_summed_over_states_vs_single_state(spark, tmp_path):
    m = Mart(spark, _peak_sources(spark, tmp_path))
    windowed = audit.rank_by_peak_day(m, Slice("2024-01-01", "2024-01-31")).first()
    assert (windowed.day, windowed.docs, windowed.patients) == (D(2024, 1, 1), 6, 2)
    all_time = audit.rank_by_peak_day_all_time(m, Slice()).first()
    assert (all_time.state, all_time.day, all_time.docs) == ("AA", D(2024, 1, 2), 4)


def test_peak_day_tie_takes_earlier_day(spark, tmp_path):
    src = write_sources(spark, str(tmp_path), {
        "rx_document": [doc(1, 1, T(2024, 3, 2)), doc(2, 1, T(2024, 3, 1))],
        "rx_visit": [(1, 100, None)],
        "rx_affiliation": [(100, 7, 500, "S", None)],
        "rx_facility": [(500, "AA", None)],
    })
    row = Mart(spark, src).peak_day.first()
    assert (row.day, row.docs, row.patients) == (D(2024, 3, 1), 1, 0)


def test_patient_in_two_months(spark, tmp_path):
    src = write_sources(spark, str(tmp_path), {
        "rx_document": [doc(1, 1, T(2024, 1, 5)), doc(2, 1, T(2024, 2, 5))],
        "rx_visit": [(1, 100, 1000)],
        "rx_care_link": [(1000, 42)],
        "rx_affiliation": [(100, 7, 500, "S", None)],
        "rx_facility": [(500, "AA", None)],
    })
    rows = {r.month: r.patients for r in audit.prescriber_patients(Mart(spark, src), 7, Slice()).collect()}
    assert rows == {"2024-01": 1, "2024-02": 1, None: 1}


def test_institution_state_filter_before_and_after(spark, tmp_path):
    # One institution (code 9) with facilities in AA and BB; patients 1 in AA, 2 and 3 in BB.
    src = write_sources(spark, str(tmp_path), {
        "rx_document": [doc(1, 1, T(2024, 1, 1)), doc(2, 2, T(2024, 1, 1)), doc(3, 3, T(2024, 1, 1))],
        "rx_visit": [(1, 100, 1), (2, 101, 2), (3, 101, 3)],
        "rx_care_link": [(1, 1), (2, 2), (3, 3)],
        "rx_affiliation": [(100, 7, 500, "S", None), (101, 8, 501, "N", None)],
        "rx_facility": [(500, "AA", "9"), (501, "BB", "9")],
    })
    m = Mart(spark, src)
    windowed = audit.rank_institutions(m, Slice("2024-01-01", "2024-01-31", state="AA")).collect()
    assert [(r.institution_key, r.patients, r.prescribers) for r in windowed] == [("9", 1, 1)]
    assert audit.rank_institutions_all_time(m, Slice(state="AA")).collect() == []
    whole = audit.rank_institutions_all_time(m, Slice(state="BB")).first()
    assert (whole.patients, whole.facilities, whole.institution) == (3, 2, "9")


def test_inactivity_bands_and_recent(spark, tmp_path):
    idle_days = [30, 31, 60, 61, 120, 121]
    latest = D(2024, 6, 1)
    docs, visits, affs, prescribers_ = [doc(999, 999, T(2024, 6, 1))], [(999, 999, None)], \
        [(999, 99, 500, "S", None)], [(99, "99", "AA", "A", "P", 99)]
    for i, idle in enumerate(idle_days):
        day = latest.toordinal() - idle
        docs.append(doc(i, i, T.fromordinal(day)))
        visits.append((i, i, None))
        affs.append((i, i, 500, "S", None))
        prescribers_.append((i, str(i), "AA", "A", "P", i))
    src = write_sources(spark, str(tmp_path), {
        "rx_document": docs, "rx_visit": visits, "rx_affiliation": affs, "rx_facility": [(500, "AA", None)],
        "rx_prescriber": prescribers_,
    })
    m = Mart(spark, src)
    bands = [(r.band, r.people) for r in prescribers.inactivity_bands(m, Slice()).collect()]
    assert bands == [("31-60", 2), ("61-90", 1), ("91-120", 1), ("120+", 1)]
    assert prescribers.recent_issuers(m, Slice()).first().people == 2


def test_pool_gap_counts_held_pairs_without_stock(spark, tmp_path):
    src = write_sources(spark, str(tmp_path), {
        "rx_document": [doc(1, 1, T(2024, 1, 1), doc_type_id=5), doc(2, 2, T(2024, 1, 1), doc_type_id=5)],
        "rx_visit": [(1, 100, None), (2, 101, None)],
        "rx_affiliation": [(100, 7, 500, "S", None), (101, 8, 500, "S", None)],
        "rx_facility": [(500, "AA", None)],
        "rx_prescriber": [(7, "7", "BB", "A", "P", 7), (8, "8", "BB", "A", "P", 8)],
        "rx_serial": [(1, "s1", 7, 5, "U"), (2, "s2", 7, 5, "X")],
    })
    m = Mart(spark, src)
    cov = pool.pool_coverage(m, Slice()).first()
    assert (cov.holders, cov.without_stock, cov.with_stock, cov.already_used, cov.gap, cov.issuers) == \
        (1, 1, 0, 1, 1, 2)
    assert cov.with_stock + cov.without_stock == cov.never_used + cov.already_used == cov.holders


def test_issuer_trend_excludes_partial_month(spark):
    rows = spark.createDataFrame(
        [("2024-01", 10), ("2024-02", 8), ("2024-03", 5), ("2024-04", 50)], "month string, people bigint")
    out = measures.issuer_trend(rows, "2024-04").first()
    assert (out.months, out.first_people, out.last_people, out.growth, out.partial) == (3, 10, 5, -2, True)


def test_small_shares_fold_into_others(spark):
    rows = spark.createDataFrame([(1, 97), (2, 2), (3, 1)], "doc_type_id int, docs bigint")
    out = measures.fold_small_shares(rows, "doc_type_id", "docs", ["doc_type_id"]).collect()
    assert [(r.position, r.label, r.docs) for r in out] == [(1, "1", 97), (2, "2", 2), (3, "Others", 1)]


def test_empty_period_gives_one_row_of_zeros(spark, small_dir):
    m = Mart(spark, small_dir)
    rows = documents.document_kpis(m, Slice("1990-01-01", "1990-01-31")).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 0, 0.0)]


def test_lookback_point():
    assert lookback_point(57, 0, batch_size=10, lookback=2) == 30
    assert lookback_point(57, 45, batch_size=10, lookback=2) == 45


def test_institution_key_forms(spark, tmp_path):
    src = write_sources(spark, str(tmp_path), {
        "rx_facility": [(1, "AA", "123"), (2, "BB", "123"), (3, "AA", ""), (4, "AA", None)],
    })
    fac = Mart(spark, src).src.facility
    assert sorted(r.facility_id for r in enrich.select_institution(fac, "123").collect()) == [1, 2]
    assert sorted(r.facility_id for r in enrich.select_institution(fac, "CODE:123").collect()) == [1, 2]
    assert [r.facility_id for r in enrich.select_institution(fac, "UNIT:3").collect()] == [3]
    for bad in ("abc", "UNIT:x", "", "CODE:"):
        with pytest.raises(enrich.InvalidInstitutionKey):
            enrich.select_institution(fac, bad)
    keys = {r.facility_id: r.institution_key for r in enrich.institution_keys(fac).collect()}
    assert keys == {1: "123", 2: "123", 3: "UNIT:3", 4: "UNIT:4"}


def test_ingredient_ranking_is_exact_beyond_the_snapshot_top(spark, small_dir):
    # Made-up monthly drug counts: 120 texts with 1000 down to 881 items, and one
    # more text with 10 items whose ingredient (by alias) is "RARE", also the
    # ingredient of the 101st text.
    m = Mart(spark, small_dir)
    rows = [("2024-01", "AA", 1, f"DRUG{i:03d} X", 1000 - i) for i in range(120)]
    rows.append(("2024-01", "AA", 1, "RARE Y", 10))
    m.set("drug_monthly", spark.createDataFrame(rows, "month string, state string, doc_type_id int, drug string, "
                                                      "items bigint"))
    alias = spark.createDataFrame([("DRUG100 X", "RARE"), ("RARE Y", "RARE")], "drug string, ingredient string")
    category = spark.createDataFrame([("RARE", "CAT_4")], "ingredient string, category string")
    exact = {r.ingredient: r.items for r in documents.top_ingredients(m, Slice(), alias, category, k=200).collect()}
    approx = {r.ingredient: r.items for r in
              documents.top_ingredients(m, Slice(), alias, category, k=200, from_snapshot=True).collect()}
    assert exact["RARE"] == 900 + 10
    assert "RARE" not in approx
