"""Reference SQL (DuckDB dialect) for the reports, drill-downs and checks.

Each constant states what one job of :mod:`rxmart.plans.jobs` returns, with the
same parameters: all history for reports without a required window, the
2025-07-01..2026-06-30 window otherwise, the busiest licensed prescriber and the
institution with most patients for drill-downs. The tests compare both.
"""

from rxmart.operators.mart_sql import (
    ACTIVITY_SPAN_BASE,
    AFFILIATION_LINKS_BASE,
    ENRICHED_CTE,
    INSTITUTION_CTE,
    ISSUERS_MONTHLY_BASE,
    ISSUING_PEOPLE_CTE,
    PEAK_DAY_BASE,
    REGISTRATION_TOTALS_BASE,
    SERIAL_POOL_CTE,
    SIGNUPS_DAILY_BASE,
    SNAP_INSTITUTION_BASE,
    SPECIALTY_DAILY_BASE,
    SPECIALTY_PEOPLE_CTE,
    institution_rollup_sql,
)

WINDOW_START = "DATE '2025-07-01'"
WINDOW_END = "DATE '2026-06-30'"
WINDOW_END_MONTH = "'2026-06'"
WINDOW_STATE, WINDOW_TYPE = "'KA'", "1"
NUMBERED_TYPES = "(5, 6, 18, 19, 20, 22)"


def half_up_sql(num: str, den: str, scale: int, factor: int = 100, zero: str = "0.0") -> str:
    """``factor * num / den`` rounded half up to ``scale`` decimals, in exact integer arithmetic."""
    unit = 10 ** scale
    return (f"CASE WHEN {den} > 0 THEN CAST(({2 * factor * unit} * CAST({num} AS BIGINT) + {den}) "
            f"// (2 * {den}) AS DOUBLE) / {unit} ELSE {zero} END")


# documents ------------------------------------------------------------------------

DOCUMENT_KPIS_SQL = "WITH " + ENRICHED_CTE + """,
t AS (SELECT count(*) AS issued, count(*) FILTER (WHERE signed) AS signed,
             count(*) FILTER (WHERE cancelled) AS cancelled FROM enr)
SELECT issued, signed, issued - signed AS unsigned, cancelled, """ + half_up_sql("signed", "issued", 1) + """ AS pct_signed
FROM t"""

DOCUMENTS_BY_MONTH_SQL = "WITH " + ENRICHED_CTE + """
SELECT strftime(day, '%Y-%m') AS month, count(*) AS docs FROM enr GROUP BY 1 ORDER BY 1"""

DOCUMENTS_BY_TYPE_SQL = "WITH " + ENRICHED_CTE + """
SELECT doc_type_id, count(*) AS docs FROM enr GROUP BY 1 ORDER BY docs DESC, doc_type_id"""

DOCUMENTS_BY_STATE_SQL = "WITH " + ENRICHED_CTE + """
SELECT state, count(*) AS docs FROM enr GROUP BY 1 ORDER BY docs DESC, state"""

STATE_DOCUMENT_SHARE_SQL = "WITH " + ENRICHED_CTE + """,
s AS (SELECT state, count(*) AS docs FROM enr GROUP BY 1),
t AS (SELECT sum(docs) AS total FROM s)
SELECT state, docs, """ + half_up_sql("docs", "total", 1) + """ AS pct FROM s, t ORDER BY docs DESC, state"""

DOCUMENTS_RUNNING_TOTAL_SQL = "WITH " + ENRICHED_CTE + """,
s AS (SELECT state, strftime(day, '%Y-%m') AS month, count(*) AS docs FROM enr GROUP BY 1, 2)
SELECT state, month, docs,
       CAST(sum(docs) OVER (PARTITION BY state ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running
FROM s ORDER BY state, month"""

TYPE_MIX_FOLDED_SQL = "WITH " + ENRICHED_CTE + """,
t AS (SELECT doc_type_id, count(*) AS docs FROM enr GROUP BY 1),
tot AS (SELECT sum(docs) AS total FROM t),
kept AS (SELECT row_number() OVER (ORDER BY docs DESC, doc_type_id) AS position,
                CAST(doc_type_id AS VARCHAR) AS label, docs
         FROM t, tot WHERE docs * 100 >= total * 2),
oth AS (SELECT (SELECT count(*) FROM kept) + 1 AS position, 'Others' AS label,
               CAST(sum(docs) AS BIGINT) AS docs, count(*) AS n
        FROM t, tot WHERE docs * 100 < total * 2)
SELECT CAST(position AS INTEGER) AS position, label, docs FROM kept
UNION ALL SELECT CAST(position AS INTEGER), label, docs FROM oth WHERE n > 0"""

TOP_SPECIALTIES_SQL = "WITH " + SPECIALTY_DAILY_BASE + """
SELECT s.specialty, CAST(sum(sd.docs) AS BIGINT) AS docs
FROM sd JOIN rx_specialty s USING (specialty_id)
GROUP BY 1 ORDER BY docs DESC, specialty NULLS LAST LIMIT 10"""

CHANNEL_BY_MONTH_CTE = ENRICHED_CTE + """,
cbm AS (
  SELECT strftime(day, '%Y-%m') AS month, channel, count(*) AS docs FROM enr
  WHERE coalesce(channel, '') <> '' AND channel <> 'UNKNOWN' GROUP BY 1, 2
)"""

CHANNEL_BY_MONTH_SQL = "WITH " + CHANNEL_BY_MONTH_CTE + " SELECT * FROM cbm ORDER BY month, channel"

CHANNEL_PIVOT_SQL = "WITH " + CHANNEL_BY_MONTH_CTE + """
SELECT month,
  CAST(max(docs) FILTER (WHERE channel = 'WEB') AS BIGINT) AS web,
  CAST(max(docs) FILTER (WHERE channel = 'WEB-MOBILE') AS BIGINT) AS web_mobile,
  CAST(max(docs) FILTER (WHERE channel = 'IOS') AS BIGINT) AS ios,
  CAST(max(docs) FILTER (WHERE channel = 'ANDROID') AS BIGINT) AS android
FROM cbm GROUP BY month ORDER BY month"""

CHANNEL_SHARE_SQL = "WITH " + ENRICHED_CTE + """,
c AS (SELECT channel, count(*) AS docs FROM enr WHERE channel IN ('WEB', 'WEB-MOBILE', 'IOS', 'ANDROID') GROUP BY 1),
t AS (SELECT sum(docs) AS total FROM c)
SELECT channel, docs, """ + half_up_sql("docs", "total", 1) + """ AS pct FROM c, t ORDER BY docs DESC, channel"""

DOCUMENTS_BY_VERSION_SQL = "WITH " + ENRICHED_CTE + """
SELECT trim(app_version, ' ') AS app_version, count(*) AS docs FROM enr
WHERE coalesce(trim(app_version, ' '), '') <> '' AND trim(app_version, ' ') <> 'UNKNOWN'
GROUP BY 1 ORDER BY docs DESC, app_version"""

FILTER_OPTIONS_SQL = """
SELECT * FROM (
  SELECT 'state' AS kind, state AS code, state_name AS label FROM rx_state
  UNION ALL
  SELECT DISTINCT 'doc_type', CAST(doc_type_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM rx_document
  WHERE doc_type_id IS NOT NULL
) ORDER BY kind, code"""

DATA_FRESHNESS_SQL = "WITH " + ENRICHED_CTE + " SELECT max(day) AS latest_day, count(*) AS documents FROM enr"

# prescribers -------------------------------------------------------------------------

REGISTRATION_KPIS_SQL = "WITH " + REGISTRATION_TOTALS_BASE + """
SELECT CAST(coalesce(sum(licences), 0) AS BIGINT) AS licences,
       CAST(coalesce(sum(signed_up_people), 0) AS BIGINT) AS signed_up_people
FROM reg WHERE state = '**'"""

SIGNUPS_BY_MONTH_SQL = "WITH " + SIGNUPS_DAILY_BASE + """
SELECT strftime(day, '%Y-%m') AS month, CAST(sum(signups) AS BIGINT) AS signups FROM signups
WHERE state = '**' GROUP BY 1 ORDER BY 1"""

ISSUERS_BY_STATE_CTE = ISSUING_PEOPLE_CTE + """,
ibs AS (
  SELECT i.state, count(DISTINCT i.person_id) AS people, any_value(s.population) AS population
  FROM ip i LEFT JOIN rx_state s ON s.state = i.state
  WHERE i.state <> '--' GROUP BY i.state
)"""

ISSUERS_BY_STATE_SQL = "WITH " + ISSUERS_BY_STATE_CTE + " SELECT * FROM ibs ORDER BY people DESC, state"

ISSUER_DENSITY_SQL = "WITH " + ISSUERS_BY_STATE_CTE + """
SELECT state, people, population,
       CASE WHEN population > 0 THEN CAST(people AS DOUBLE) * 100000.0 / CAST(population AS DOUBLE) ELSE 0.0 END
         AS per_100k
FROM ibs ORDER BY people DESC, state"""

REFERENCE_DAY_CTE = "r AS (SELECT max(day) AS r FROM enr WHERE prescriber_id IS NOT NULL)"

INACTIVITY_BANDS_CTE = ACTIVITY_SPAN_BASE + ", " + REFERENCE_DAY_CTE + """,
spine(band, o) AS (VALUES ('31-60', 0), ('61-90', 1), ('91-120', 2), ('120+', 3)),
idle AS (SELECT (SELECT r FROM r) - last_day AS idle FROM span WHERE state = '**'),
b AS (SELECT CASE WHEN idle > 120 THEN '120+' WHEN idle > 90 THEN '91-120' WHEN idle > 60 THEN '61-90'
                  WHEN idle > 30 THEN '31-60' END AS band FROM idle),
bands AS (SELECT spine.band, o, count(b.band) AS people FROM spine LEFT JOIN b USING (band) GROUP BY spine.band, o)"""

INACTIVITY_BANDS_SQL = "WITH " + INACTIVITY_BANDS_CTE + " SELECT band, people FROM bands ORDER BY o"

ISSUERS_BY_MONTH_SQL = "WITH " + ISSUERS_MONTHLY_BASE + """
SELECT month, people FROM im WHERE state = '**' ORDER BY month"""

ISSUER_TREND_SQL = "WITH " + ISSUERS_MONTHLY_BASE + """,
series AS (SELECT month, people FROM im WHERE state = '**' AND month BETWEEN '2025-07' AND """ + WINDOW_END_MONTH + """),
closed AS (SELECT * FROM series WHERE month < """ + WINDOW_END_MONTH + """),
agg AS (
  SELECT CAST(count(*) AS INTEGER) AS months,
         arg_min(people, month) AS first_people, arg_max(people, month) AS last_people
  FROM closed
)
SELECT months, first_people, last_people,
       CASE WHEN months >= 2 THEN CAST(floor(CAST(last_people - first_people AS DOUBLE) / (months - 1) + 0.5)
            AS BIGINT) END AS growth,
       coalesce((SELECT bool_or(month >= """ + WINDOW_END_MONTH + """) FROM series), false) AS partial
FROM agg"""

RECENT_ISSUERS_SQL = "WITH " + ACTIVITY_SPAN_BASE + ", " + REFERENCE_DAY_CTE + """
SELECT count(*) AS people FROM span WHERE state = '**' AND last_day >= (SELECT r FROM r) - 30"""

SPECIALTY_WORKFORCE_CTE = SPECIALTY_PEOPLE_CTE + """,
wf AS (
  SELECT specialty, count(DISTINCT person_id) AS people, CAST(sum(docs) AS BIGINT) AS docs FROM sp GROUP BY 1
  ORDER BY people DESC, docs DESC, specialty LIMIT 15
)"""

SPECIALTY_WORKFORCE_SQL = "WITH " + SPECIALTY_WORKFORCE_CTE + " SELECT * FROM wf ORDER BY people DESC, docs DESC, specialty"

DOCUMENTS_PER_PERSON_SQL = "WITH " + SPECIALTY_WORKFORCE_CTE + """
SELECT specialty, people, docs,
       CASE WHEN people > 0 THEN CAST(floor(CAST(docs AS DOUBLE) / CAST(people AS DOUBLE) + 0.5) AS BIGINT) END
         AS per_person
FROM wf ORDER BY people DESC, docs DESC, specialty"""

# serial pool ----------------------------------------------------------------------------

POOL_BY_TYPE_CTE = SERIAL_POOL_CTE + """,
pbt AS (
  SELECT doc_type_id, count(*) AS holders,
         count(*) FILTER (WHERE available > 0) AS with_stock, count(*) FILTER (WHERE available = 0) AS without_stock,
         count(*) FILTER (WHERE used = 0) AS never_used, count(*) FILTER (WHERE used > 0) AS already_used,
         CAST(sum(available) AS BIGINT) AS available, CAST(sum(used) AS BIGINT) AS used
  FROM pool GROUP BY 1
)"""

POOL_BY_TYPE_SQL = "WITH " + POOL_BY_TYPE_CTE + " SELECT * FROM pbt"

POOL_ISSUERS_CTE = ENRICHED_CTE + """,
nis AS (SELECT prescriber_id, doc_type_id FROM enr
        WHERE prescriber_id IS NOT NULL AND doc_type_id IN """ + NUMBERED_TYPES + """),
pis AS (SELECT doc_type_id, count(DISTINCT prescriber_id) AS issuers, count(*) AS docs FROM nis GROUP BY 1)"""

POOL_ISSUERS_SQL = "WITH " + POOL_ISSUERS_CTE + " SELECT * FROM pis"

POOL_GAP_CTE = """
gap AS (
  SELECT n.doc_type_id, count(DISTINCT n.prescriber_id) AS gap FROM nis n
  WHERE NOT EXISTS (SELECT 1 FROM pool p WHERE p.prescriber_id = n.prescriber_id AND p.doc_type_id = n.doc_type_id)
  GROUP BY 1
)"""

POOL_GAP_SQL = "WITH " + POOL_ISSUERS_CTE + "," + SERIAL_POOL_CTE + "," + POOL_GAP_CTE + " SELECT * FROM gap"

POOL_COVERAGE_CTE = POOL_ISSUERS_CTE + "," + POOL_BY_TYPE_CTE + "," + POOL_GAP_CTE + """,
cov AS (
  SELECT b.*, coalesce(i.issuers, 0) AS issuers, coalesce(i.docs, 0) AS docs, coalesce(g.gap, 0) AS gap
  FROM pbt b LEFT JOIN pis i USING (doc_type_id) LEFT JOIN gap g USING (doc_type_id)
)"""

POOL_COVERAGE_SQL = "WITH " + POOL_COVERAGE_CTE + " SELECT * FROM cov ORDER BY doc_type_id"

POOL_KPIS_SQL = "WITH " + POOL_COVERAGE_CTE + """,
t AS (SELECT CAST(coalesce(sum(available), 0) AS BIGINT) AS available, CAST(coalesce(sum(used), 0) AS BIGINT) AS used,
             CAST(coalesce(sum(holders), 0) AS BIGINT) AS holders,
             CAST(coalesce(sum(never_used), 0) AS BIGINT) AS never_used, CAST(coalesce(sum(gap), 0) AS BIGINT) AS gap
      FROM cov)
SELECT available + used AS pool, used, """ + half_up_sql("used", "(available + used)", 2) + """ AS use_rate,
       holders, never_used, gap FROM t"""

POOL_RATES_SQL = "WITH " + POOL_COVERAGE_CTE + """
SELECT doc_type_id, available, used, docs,
       """ + half_up_sql("used", "(available + used)", 2) + """ AS use_rate,
       """ + half_up_sql("used", "docs", 1, zero="NULL") + """ AS adoption
FROM cov ORDER BY doc_type_id"""

DESCRIBED_POOL_CTE = SERIAL_POOL_CTE + """,
dp AS (
  SELECT pool.prescriber_id, pool.doc_type_id, p.licence_no, n.name, pool.state, pool.available, pool.used
  FROM pool JOIN rx_prescriber p ON p.prescriber_id = pool.prescriber_id
  LEFT JOIN rx_person n ON n.person_id = p.person_id
)"""

LARGEST_POOLS_SQL = "WITH " + DESCRIBED_POOL_CTE + """
SELECT * FROM dp ORDER BY available DESC, prescriber_id, doc_type_id LIMIT 15"""

LARGEST_CONSUMERS_CTE = DESCRIBED_POOL_CTE + """,
lc AS (SELECT * FROM dp WHERE used > 0 ORDER BY used DESC, prescriber_id, doc_type_id LIMIT 15)"""

LARGEST_CONSUMERS_SQL = "WITH " + LARGEST_CONSUMERS_CTE + " SELECT * FROM lc ORDER BY used DESC, prescriber_id, doc_type_id"

CONSUMER_USE_RATES_SQL = "WITH " + LARGEST_CONSUMERS_CTE + """
SELECT prescriber_id, doc_type_id, used, """ + half_up_sql("used", "(available + used)", 1) + """ AS use_rate
FROM lc ORDER BY used DESC, prescriber_id, doc_type_id"""

# audit ----------------------------------------------------------------------------------

DESCRIBE_JOIN = """
JOIN rx_prescriber p ON p.prescriber_id = x.prescriber_id LEFT JOIN rx_person n ON n.person_id = p.person_id"""


def ranked_sql(base: str, order: str, k: int | None, columns: str) -> str:
    """Top ``k`` rows, or all, of a described per-prescriber relation ``x``, numbered in ``order``."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, {columns}
FROM {base} x {DESCRIBE_JOIN}
ORDER BY {order}{f" LIMIT {k}" if k else ""}"""


VOLUME_CTE = ENRICHED_CTE + """,
vol AS (SELECT prescriber_id, count(*) AS docs FROM enr WHERE prescriber_id IS NOT NULL GROUP BY 1)"""

RANK_BY_VOLUME_SQL = "WITH " + VOLUME_CTE + ranked_sql(
    "vol", "x.docs DESC, x.prescriber_id", 20,
    "x.prescriber_id, p.licence_no, p.state AS licence_state, n.name, x.docs")

NUMBER_POSITIONS_SQL = "WITH " + VOLUME_CTE + ranked_sql(
    "vol", "x.docs DESC, x.prescriber_id", None,
    "x.prescriber_id, p.licence_no, p.state AS licence_state, n.name, x.docs")

RANK_BY_PATIENTS_SQL = "WITH " + ENRICHED_CTE + """,
pat AS (SELECT prescriber_id, count(DISTINCT patient_id) AS patients FROM enr
        WHERE prescriber_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY 1)""" + ranked_sql(
    "pat", "x.patients DESC, x.prescriber_id", 20,
    "x.prescriber_id, p.licence_no, p.state AS licence_state, n.name, x.patients")

RANK_BY_PEAK_DAY_SQL = "WITH " + ENRICHED_CTE + """,
w AS (SELECT * FROM enr WHERE day BETWEEN """ + WINDOW_START + " AND " + WINDOW_END + """),
sd AS (SELECT prescriber_id, day, count(*) AS docs FROM w WHERE signed AND prescriber_id IS NOT NULL GROUP BY 1, 2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prescriber_id ORDER BY docs DESC, day) AS rn
                        FROM sd) WHERE rn = 1),
pd AS (SELECT prescriber_id, day, count(DISTINCT patient_id) AS patients FROM w
       WHERE prescriber_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY 1, 2),
peak AS (SELECT b.prescriber_id, b.day, b.docs, coalesce(pd.patients, 0) AS patients
         FROM best b LEFT JOIN pd USING (prescriber_id, day))""" + ranked_sql(
    "peak", "x.docs DESC, x.patients DESC, x.prescriber_id", 20,
    "x.prescriber_id, p.licence_no, p.state AS licence_state, n.name, x.day, x.docs, x.patients")

RANK_BY_PEAK_DAY_ALL_TIME_SQL = "WITH " + PEAK_DAY_BASE + """,
bestp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prescriber_id ORDER BY docs DESC, day, state) AS r2
                         FROM peak) WHERE r2 = 1)""" + ranked_sql(
    "bestp", "x.docs DESC, x.patients DESC, x.prescriber_id", 20,
    "x.prescriber_id, p.licence_no, p.state AS licence_state, n.name, x.state, x.day, x.docs, x.patients")

INSTITUTION_RANK_COLUMNS = """institution_key, coalesce(institution, institution_key) AS institution, registry_code,
       state, facilities, prescribers, patients"""

RANK_INSTITUTIONS_SQL = "WITH " + ENRICHED_CTE + "," + AFFILIATION_LINKS_BASE + "," + INSTITUTION_CTE + """,
fpdw AS (SELECT DISTINCT day, state, facility_id, patient_id FROM enr
         WHERE signed AND facility_found AND patient_id IS NOT NULL
           AND day BETWEEN """ + WINDOW_START + " AND " + WINDOW_END + """),
inst AS (""" + institution_rollup_sql("fpdw") + """)
SELECT CAST(row_number() OVER (ORDER BY patients DESC, institution_key) AS INTEGER) AS position,
       """ + INSTITUTION_RANK_COLUMNS + """
FROM inst ORDER BY patients DESC, institution_key LIMIT 20"""

RANK_INSTITUTIONS_ALL_TIME_SQL = "WITH " + SNAP_INSTITUTION_BASE + """
SELECT CAST(row_number() OVER (ORDER BY patients DESC, institution_key) AS INTEGER) AS position,
       """ + INSTITUTION_RANK_COLUMNS + """
FROM snap_inst ORDER BY patients DESC, institution_key LIMIT 20"""

# drill-downs ----------------------------------------------------------------------------

TARGET_CTE = ENRICHED_CTE + """,
target AS (
  SELECT e.prescriber_id FROM enr e JOIN rx_prescriber p ON p.prescriber_id = e.prescriber_id
  GROUP BY e.prescriber_id ORDER BY count(*) DESC, e.prescriber_id LIMIT 1
),
tdocs AS (SELECT * FROM enr WHERE prescriber_id = (SELECT prescriber_id FROM target)),
tday AS (SELECT day FROM tdocs WHERE signed GROUP BY day ORDER BY count(*) DESC, day LIMIT 1)"""

PRESCRIBER_TYPE_MIX_SQL = "WITH " + TARGET_CTE + """,
t AS (SELECT doc_type_id, count(*) AS docs FROM tdocs GROUP BY 1)
SELECT doc_type_id, docs, CAST(sum(docs) OVER () AS BIGINT) AS total FROM t ORDER BY docs DESC, doc_type_id"""

PRESCRIBER_MONTHLY_SQL = "WITH " + TARGET_CTE + """
SELECT strftime(day, '%Y-%m') AS month, count(*) AS docs FROM tdocs GROUP BY 1 ORDER BY 1"""

PRESCRIBER_PROFILE_SQL = "WITH " + TARGET_CTE + """,
specs AS (SELECT list_sort(list(specialty)) AS specialties FROM rx_specialty
          WHERE prescriber_id = (SELECT prescriber_id FROM target) AND specialty IS NOT NULL)
SELECT p.prescriber_id, n.name, p.licence_no, p.state AS licence_state, p.status, p.licence_kind,
       coalesce((SELECT specialties FROM specs), CAST([] AS VARCHAR[])) AS specialties
FROM rx_prescriber p LEFT JOIN rx_person n ON n.person_id = p.person_id
WHERE p.prescriber_id = (SELECT prescriber_id FROM target)"""

PRESCRIBER_PATIENTS_SQL = "WITH " + TARGET_CTE + """,
tp AS (SELECT * FROM tdocs WHERE patient_id IS NOT NULL)
SELECT strftime(day, '%Y-%m') AS month, count(DISTINCT patient_id) AS patients FROM tp GROUP BY 1
UNION ALL
SELECT CAST(NULL AS VARCHAR), count(DISTINCT patient_id) FROM tp"""

DAY_SUMMARY_SQL = "WITH " + TARGET_CTE + """
SELECT count(*) FILTER (WHERE signed) AS signed_docs, count(DISTINCT patient_id) AS patients
FROM tdocs WHERE day = (SELECT day FROM tday)"""

DAY_TYPE_MIX_SQL = "WITH " + TARGET_CTE + """
SELECT doc_type_id, count(*) AS docs FROM tdocs WHERE signed AND day = (SELECT day FROM tday)
GROUP BY 1 ORDER BY docs DESC, doc_type_id"""

DAY_DOCUMENTS_SQL = "WITH " + TARGET_CTE + """
SELECT CAST(row_number() OVER (ORDER BY d.issued_at, d.doc_id) AS INTEGER) AS position, d.doc_id,
       nullif(d.qr_code, '') AS qr_code, strftime(d.issued_at, '%Y-%m-%d %H:%M:%S.%g') AS issued, d.doc_type_id,
       CASE WHEN n.name <> '' THEN n.name ELSE 'UNIT:' || CAST(d.facility_id AS VARCHAR) END AS facility,
       f.registry_code, d.state, d.cancelled
FROM tdocs d LEFT JOIN rx_facility f ON f.facility_id = d.facility_id
LEFT JOIN rx_person n ON n.person_id = d.facility_id
WHERE d.signed AND d.day = (SELECT day FROM tday)
ORDER BY d.issued_at, d.doc_id LIMIT 1000"""

INSTITUTION_TARGET_CTE = SNAP_INSTITUTION_BASE + """,
tkey AS (SELECT institution_key FROM snap_inst ORDER BY patients DESC, institution_key LIMIT 1),
members AS (SELECT facility_id FROM fkey WHERE institution_key = (SELECT institution_key FROM tkey)),
ib AS (SELECT f.* FROM fpd f JOIN members USING (facility_id)
       WHERE f.day BETWEEN """ + WINDOW_START + " AND " + WINDOW_END + """)"""

INSTITUTION_SUMMARY_SQL = "WITH " + INSTITUTION_TARGET_CTE + """
SELECT coalesce(max(nullif(n.name, '')), (SELECT institution_key FROM tkey)) AS institution, max(ib.state) AS state,
       count(DISTINCT ib.facility_id) AS facilities, count(DISTINCT ib.patient_id) AS patients
FROM ib LEFT JOIN rx_person n ON n.person_id = ib.facility_id"""

INSTITUTION_MONTHLY_SQL = "WITH " + INSTITUTION_TARGET_CTE + """
SELECT strftime(day, '%Y-%m') AS month, count(DISTINCT patient_id) AS patients FROM ib GROUP BY 1 ORDER BY 1"""

INSTITUTION_FACILITIES_SQL = "WITH " + INSTITUTION_TARGET_CTE + """
SELECT ib.facility_id, any_value(n.name) AS facility_name, max(ib.state) AS state,
       count(DISTINCT ib.patient_id) AS patients
FROM ib LEFT JOIN rx_person n ON n.person_id = ib.facility_id
GROUP BY ib.facility_id ORDER BY patients DESC, ib.facility_id LIMIT 50"""

INSTITUTION_TYPE_MIX_SQL = "WITH " + INSTITUTION_TARGET_CTE + """
SELECT doc_type_id, count(*) AS docs FROM enr
WHERE prescriber_id IS NOT NULL AND signed AND facility_id IN (SELECT facility_id FROM members)
  AND day BETWEEN """ + WINDOW_START + " AND " + WINDOW_END + """
GROUP BY 1 ORDER BY docs DESC, doc_type_id"""

SELECT_INSTITUTION_SQL = "WITH " + SNAP_INSTITUTION_BASE + """,
tkey AS (SELECT institution_key FROM snap_inst ORDER BY patients DESC, institution_key LIMIT 1)
SELECT facility_id, state, registry_code FROM rx_facility
WHERE CASE WHEN (SELECT institution_key FROM tkey) LIKE 'UNIT:%'
           THEN 'UNIT:' || CAST(facility_id AS VARCHAR) = (SELECT institution_key FROM tkey)
           ELSE registry_code = (SELECT institution_key FROM tkey) END"""

SLICE_ISSUANCE_SQL = "WITH " + ENRICHED_CTE + """
SELECT doc_id, day, prescriber_id, state, doc_type_id, facility_id, signed, cancelled FROM enr
WHERE prescriber_id IS NOT NULL AND day BETWEEN """ + WINDOW_START + " AND " + WINDOW_END

# checks ----------------------------------------------------------------------------------

DOCS_DAILY_CTE = ENRICHED_CTE + """,
dd AS (SELECT day, state, doc_type_id, count(*) AS docs FROM enr GROUP BY ALL)"""

LOAD_SUMMARY_SQL = "WITH " + DOCS_DAILY_CTE + """,
tot AS (SELECT CAST(sum(docs) AS BIGINT) AS total_docs, count(*) AS fact_rows, min(day) AS first_day,
               max(day) AS last_day FROM dd),
st AS (SELECT state, CAST(sum(docs) AS BIGINT) AS state_docs FROM dd GROUP BY 1 ORDER BY state_docs DESC, state LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY state_docs DESC, state) AS INTEGER) AS rank, state, state_docs,
       total_docs, fact_rows, first_day, last_day
FROM st, tot ORDER BY rank"""

COVERAGE_CTE = """
cov AS (
  SELECT count(*) AS documents, count(v.visit_id) AS with_visit, count(a.affiliation_id) AS with_affiliation,
         count(f.facility_id) AS with_facility, count(c.care_link_id) AS with_patient,
         count(*) FILTER (WHERE f.state IS NULL OR f.state = 'BR') AS unknown_state
  FROM (SELECT DISTINCT doc_id, visit_id FROM rx_document) d
  LEFT JOIN rx_visit v ON v.visit_id = d.visit_id
  LEFT JOIN rx_affiliation a ON a.affiliation_id = v.affiliation_id
  LEFT JOIN rx_facility f ON f.facility_id = a.facility_id
  LEFT JOIN (SELECT * FROM rx_care_link WHERE patient_id IS NOT NULL) c ON c.care_link_id = v.care_link_id
)"""

DOCUMENT_LINK_COVERAGE_SQL = "WITH " + COVERAGE_CTE + " SELECT * FROM cov"

RECONCILE_COUNTS_SQL = "WITH " + DOCS_DAILY_CTE + "," + COVERAGE_CTE + """
SELECT CAST((SELECT sum(docs) FROM dd) AS BIGINT) AS mart_docs, documents AS source_docs,
       with_facility AS reaching_facility, documents - CAST((SELECT sum(docs) FROM dd) AS BIGINT) AS missing,
       documents - with_facility AS unreached
FROM cov"""

SPECIALTY_ATTRIBUTION_GAP_SQL = "WITH " + SPECIALTY_DAILY_BASE + """,
t AS (SELECT CAST(coalesce((SELECT sum(docs) FROM sd), 0) AS BIGINT) AS specialty_docs,
             (SELECT count(*) FROM enr) AS all_docs)
SELECT specialty_docs, all_docs, specialty_docs - all_docs AS gap FROM t"""

VISIT_LINK_HISTOGRAM_SQL = """
WITH links AS (
  SELECT v.visit_id, count(*) AS n FROM rx_visit v
  JOIN rx_affiliation a ON a.affiliation_id = v.affiliation_id
  JOIN rx_specialty s ON s.prescriber_id = a.prescriber_id AND s.active_flag = 'S'
  GROUP BY 1
),
per AS (SELECT coalesce(l.n, 0) AS links FROM (SELECT DISTINCT visit_id FROM rx_visit) v LEFT JOIN links l USING (visit_id))
SELECT links, count(*) AS parents FROM per GROUP BY 1 ORDER BY 1"""

CHECK_ISSUANCE_CONTRACT_SQL = "WITH " + ENRICHED_CTE + """,
iss AS (SELECT * FROM enr WHERE prescriber_id IS NOT NULL),
s AS (SELECT count(*) AS n, count(DISTINCT doc_id) AS d,
             count(*) FILTER (WHERE doc_id IS NULL) AS n_doc_id, count(*) FILTER (WHERE day IS NULL) AS n_day,
             count(*) FILTER (WHERE issued_at IS NULL) AS n_issued_at,
             count(*) FILTER (WHERE prescriber_id IS NULL) AS n_prescriber_id,
             count(*) FILTER (WHERE state IS NULL) AS n_state, count(*) FILTER (WHERE doc_type_id IS NULL) AS n_doc_type_id
      FROM iss),
r AS (
  SELECT 'doc_id' AS column_name, n_doc_id AS nulls, n - d - n_doc_id AS duplicates FROM s
  UNION ALL SELECT 'day', n_day, 0 FROM s
  UNION ALL SELECT 'issued_at', n_issued_at, 0 FROM s
  UNION ALL SELECT 'prescriber_id', n_prescriber_id, 0 FROM s
  UNION ALL SELECT 'state', n_state, 0 FROM s
  UNION ALL SELECT 'doc_type_id', n_doc_type_id, 0 FROM s
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, CAST(duplicates AS BIGINT) AS duplicates,
       nulls = 0 AND duplicates = 0 AS ok FROM r"""

SOURCE_KEYS = (
    ("rx_document", "doc_id"), ("rx_visit", "visit_id"), ("rx_care_link", "care_link_id"),
    ("rx_affiliation", "affiliation_id"), ("rx_facility", "facility_id"), ("rx_prescriber", "prescriber_id"),
    ("rx_person", "person_id"), ("rx_specialty", "specialty_id"), ("rx_item", "rx_item_id"),
    ("rx_drug", "drug_id"), ("rx_serial", "serial_id"), ("rx_state", "state"),
)

CHECK_SOURCE_CONTRACTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT {k}) AS distinct_keys,
       count(*) - count(DISTINCT {k}) - count(*) FILTER (WHERE {k} IS NULL) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       count(*) FILTER (WHERE {k} IS NULL) AS null_keys FROM {t}"""
    for t, k in SOURCE_KEYS
)

READ_KEY_RANGES_SQL = """
WITH ids AS (SELECT DISTINCT doc_id FROM rx_document),
b AS (SELECT min(doc_id) AS lo, max(doc_id) AS hi FROM ids),
r AS (SELECT CAST(k AS INTEGER) AS batch_no, lo + k * 2000000 AS id_from,
             least(lo + (k + 1) * 2000000 - 1, hi) AS id_to
      FROM b, range(0, (hi - lo) // 2000000 + 1) t(k))
SELECT r.batch_no, r.id_from, r.id_to, count(ids.doc_id) AS documents
FROM r LEFT JOIN ids ON ids.doc_id BETWEEN r.id_from AND r.id_to
GROUP BY ALL"""


def _census_sql() -> str:
    from rxmart.operators import mart_sql
    tables = (
        "docs_daily", "channel_daily", "version_daily", "specialty_daily", "prescriber_daily",
        "prescriber_type_daily", "prescriber_patient_daily", "facility_patient_daily", "affiliation_links",
        "drug_monthly", "issuance", "peak_day", "registration_totals", "signups_daily", "issuers_monthly",
        "activity_span",
    )
    parts = [f"SELECT '{t}' AS table_name, count(*) AS row_count FROM ({getattr(mart_sql, t.upper() + '_SQL')})"
             for t in tables]
    parts.append(f"SELECT 'signups_daily_with_signups', count(*) FILTER (WHERE signups > 0) "
                 f"FROM ({mart_sql.SIGNUPS_DAILY_SQL})")
    return "\nUNION ALL\n".join(parts)


TABLE_CENSUS_SQL = _census_sql()

# shares and running totals ----------------------------------------------------------------

VERSION_SHARE_SQL = "WITH " + ENRICHED_CTE + """,
v AS (SELECT trim(app_version, ' ') AS app_version, count(*) AS docs FROM enr
      WHERE coalesce(trim(app_version, ' '), '') <> '' AND trim(app_version, ' ') <> 'UNKNOWN' GROUP BY 1),
t AS (SELECT sum(docs) AS total FROM v)
SELECT app_version, docs, """ + half_up_sql("docs", "total", 1) + """ AS pct FROM v, t ORDER BY docs DESC, app_version"""

TOP_SPECIALTIES_SHARE_SQL = "WITH " + SPECIALTY_DAILY_BASE + """,
top AS (SELECT s.specialty, CAST(sum(sd.docs) AS BIGINT) AS docs FROM sd JOIN rx_specialty s USING (specialty_id)
        GROUP BY 1 ORDER BY docs DESC, specialty NULLS LAST LIMIT 10),
t AS (SELECT sum(docs) AS total FROM top)
SELECT specialty, docs, """ + half_up_sql("docs", "total", 1) + """ AS pct FROM top, t
ORDER BY docs DESC, specialty NULLS LAST"""

DOCUMENTS_BY_MONTH_RUNNING_TOTAL_SQL = "WITH " + ENRICHED_CTE + """,
mo AS (SELECT strftime(day, '%Y-%m') AS month, count(*) AS docs FROM enr GROUP BY 1)
SELECT month, docs, CAST(sum(docs) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running
FROM mo ORDER BY month"""

ISSUERS_BY_STATE_SHARE_SQL = "WITH " + ISSUERS_BY_STATE_CTE + """,
t AS (SELECT sum(people) AS total FROM ibs)
SELECT state, people, population, """ + half_up_sql("people", "total", 1) + """ AS pct FROM ibs, t
ORDER BY people DESC, state"""

INACTIVITY_SHARE_SQL = "WITH " + INACTIVITY_BANDS_CTE + """,
tot AS (SELECT sum(people) AS total FROM bands)
SELECT band, people, """ + half_up_sql("people", "total", 1) + """ AS pct FROM bands, tot ORDER BY o"""

SIGNUPS_RUNNING_TOTAL_SQL = "WITH " + SIGNUPS_DAILY_BASE + """,
mo AS (SELECT strftime(day, '%Y-%m') AS month, CAST(sum(signups) AS BIGINT) AS signups FROM signups
       WHERE state = '**' GROUP BY 1)
SELECT month, signups, CAST(sum(signups) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running
FROM mo ORDER BY month"""

PRESCRIBER_MONTHLY_RUNNING_TOTAL_SQL = "WITH " + TARGET_CTE + """,
mo AS (SELECT strftime(day, '%Y-%m') AS month, count(*) AS docs FROM tdocs GROUP BY 1)
SELECT month, docs, CAST(sum(docs) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running
FROM mo ORDER BY month"""

RANKED_PRESCRIBER_MONTHLY_SQL = "WITH " + VOLUME_CTE + """,
ranking AS (""" + ranked_sql("vol", "x.docs DESC, x.prescriber_id", 20, "x.prescriber_id") + """)
SELECT r.position, e.prescriber_id, strftime(e.day, '%Y-%m') AS month, count(*) AS docs
FROM enr e JOIN ranking r ON r.prescriber_id = e.prescriber_id
GROUP BY 1, 2, 3 ORDER BY 1, 3"""

RANKED_PRESCRIBER_PATIENTS_SQL = "WITH " + ENRICHED_CTE + """,
pat AS (SELECT prescriber_id, count(DISTINCT patient_id) AS patients FROM enr
        WHERE prescriber_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY 1),
ranking AS (""" + ranked_sql("pat", "x.patients DESC, x.prescriber_id", 20, "x.prescriber_id") + """),
rows AS (SELECT r.position, e.prescriber_id, e.day, e.patient_id FROM enr e
         JOIN ranking r ON r.prescriber_id = e.prescriber_id WHERE e.patient_id IS NOT NULL)
SELECT position, prescriber_id, strftime(day, '%Y-%m') AS month, count(DISTINCT patient_id) AS patients
FROM rows GROUP BY 1, 2, 3
UNION ALL
SELECT position, prescriber_id, CAST(NULL AS VARCHAR), count(DISTINCT patient_id) FROM rows GROUP BY 1, 2"""


# one state and document type in the window --------------------------------------------

STATE_WINDOW_CTE = ENRICHED_CTE + f""",
w AS (SELECT * FROM enr WHERE day BETWEEN {WINDOW_START} AND {WINDOW_END} AND state = {WINDOW_STATE})"""

DOCUMENT_KPIS_WINDOW_SQL = "WITH " + STATE_WINDOW_CTE + f""",
t AS (SELECT count(*) AS issued, count(*) FILTER (WHERE signed) AS signed,
             count(*) FILTER (WHERE cancelled) AS cancelled FROM w WHERE doc_type_id = {WINDOW_TYPE})
SELECT issued, signed, issued - signed AS unsigned, cancelled, """ + half_up_sql("signed", "issued", 1) + """ AS pct_signed
FROM t"""

TOP_SPECIALTIES_WINDOW_SQL = "WITH " + STATE_WINDOW_CTE + """
SELECT s.specialty, count(*) AS docs
FROM w JOIN rx_specialty s ON s.prescriber_id = w.prescriber_id AND s.active_flag = 'S'
GROUP BY 1 ORDER BY docs DESC, specialty NULLS LAST LIMIT 10"""

# The last 30 days in the known state and the type with most documents then.
RANK_BY_VOLUME_WINDOW_SQL = "WITH " + ENRICHED_CTE + """,
recent AS (SELECT * FROM enr WHERE day >= (SELECT max(day) FROM enr) - 30),
pair AS (SELECT state, doc_type_id FROM recent WHERE state <> '--' GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1),
vol AS (SELECT prescriber_id, count(*) AS docs FROM recent JOIN pair USING (state, doc_type_id)
        WHERE prescriber_id IS NOT NULL GROUP BY 1)""" + ranked_sql(
    "vol", "x.docs DESC, x.prescriber_id", 20,
    "x.prescriber_id, p.licence_no, p.state AS licence_state, n.name, x.docs")

RANK_BY_PATIENTS_WINDOW_SQL = "WITH " + STATE_WINDOW_CTE + """,
pat AS (SELECT prescriber_id, count(DISTINCT patient_id) AS patients FROM w
        WHERE prescriber_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY 1)""" + ranked_sql(
    "pat", "x.patients DESC, x.prescriber_id", 20,
    "x.prescriber_id, p.licence_no, p.state AS licence_state, n.name, x.patients")
