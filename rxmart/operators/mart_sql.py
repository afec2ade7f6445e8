"""Reference SQL (DuckDB dialect) for the conformance steps, dimensions, facts and snapshots.

Each constant states, independently of the Spark code, what one mart table
contains, over views named after the source tables. The tests run both and
compare the rows.
"""

# Documents conformed to day, state, prescriber, facility and patient.
ENRICHED_CTE = """
doc AS (SELECT DISTINCT * FROM rx_document),
enr AS (
  SELECT d.doc_id, CAST(d.issued_at AS DATE) AS day, d.issued_at, d.doc_type_id,
         CASE WHEN f.state IS NULL OR f.state = 'BR' THEN '--' ELSE f.state END AS state,
         a.prescriber_id, a.facility_id, (f.facility_id IS NOT NULL) AS facility_found,
         c.patient_id,
         coalesce(d.signed_flag = 'S', false) AS signed,
         coalesce(d.cancelled_flag = 'S', false) AS cancelled,
         d.channel, d.app_version, d.qr_code
  FROM doc d
  LEFT JOIN rx_visit v ON v.visit_id = d.visit_id
  LEFT JOIN rx_affiliation a ON a.affiliation_id = v.affiliation_id
  LEFT JOIN rx_facility f ON f.facility_id = a.facility_id
  LEFT JOIN rx_care_link c ON c.care_link_id = v.care_link_id
)"""


def drug_label_sql(column: str) -> str:
    """The normalised drug label of a free-text column, as a SQL expression."""
    collapsed = f"upper(trim(regexp_replace({column}, '[ \\t\\n\\r\\x0B\\f]+', ' ', 'g'), ' '))"
    return f"substring(CASE WHEN coalesce({collapsed}, '') = '' THEN 'UNKNOWN' ELSE {collapsed} END, 1, 255)"


ITEMS_CTE = ENRICHED_CTE + """,
drug_label AS (SELECT drug_id, """ + drug_label_sql("drug_text") + """ AS drug FROM rx_drug),
item AS (SELECT DISTINCT * FROM rx_item),
items AS (
  SELECT strftime(e.day, '%Y-%m') AS month, e.state, e.doc_type_id, g.drug
  FROM item i JOIN enr e ON e.doc_id = i.doc_id JOIN drug_label g ON g.drug_id = i.drug_id
)"""

ENRICH_DOCUMENTS_SQL = "WITH " + ENRICHED_CTE + """
SELECT doc_id, day, doc_type_id, state, prescriber_id, facility_id, facility_found, patient_id, signed, cancelled
FROM enr"""

CONFORM_DOCUMENT_LABELS_SQL = """
SELECT doc_id,
  CASE WHEN coalesce(trim(app_version, ' '), '') = '' THEN 'UNKNOWN' ELSE trim(app_version, ' ') END AS app_version,
  CASE WHEN coalesce(channel, '') = '' THEN 'UNKNOWN' ELSE channel END AS channel,
  CASE WHEN coalesce(signed_flag, '') = '' THEN 'N' ELSE signed_flag END AS signed_flag,
  CASE WHEN coalesce(cancelled_flag, '') = '' THEN 'N' ELSE cancelled_flag END AS cancelled_flag,
  nullif(qr_code, '') AS qr_code
FROM (SELECT DISTINCT * FROM rx_document)"""

NORMALIZE_DRUG_TEXT_SQL = "SELECT drug_id, " + drug_label_sql("drug_text") + " AS drug FROM rx_drug"

INSTITUTION_KEYS_SQL = """
SELECT facility_id,
  CASE WHEN coalesce(registry_code, '') = '' THEN 'UNIT:' || CAST(facility_id AS VARCHAR) ELSE registry_code END
    AS institution_key
FROM rx_facility"""

DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_no,
       strftime(d, '%Y-%m') AS month
FROM (SELECT unnest(generate_series(TIMESTAMP '2021-11-01',
        CAST((SELECT max(CAST(issued_at AS DATE)) FROM rx_document) AS TIMESTAMP), INTERVAL 1 DAY)) AS d)"""

DIM_STATE_SQL = "SELECT state, state_name, region, population FROM rx_state"

DIM_PRESCRIBER_SQL = """
SELECT p.prescriber_id, p.licence_no, p.state AS licence_state, p.status, p.licence_kind, p.person_id, n.name
FROM rx_prescriber p LEFT JOIN rx_person n ON n.person_id = p.person_id"""

DIM_SPECIALTY_SQL = """
SELECT specialty_id, prescriber_id, specialty, registration_no, coalesce(active_flag = 'S', false) AS active
FROM rx_specialty"""

DIM_FACILITY_SQL = """
SELECT f.facility_id, f.state, f.registry_code, n.name AS facility_name
FROM rx_facility f LEFT JOIN rx_person n ON n.person_id = f.facility_id"""

DOCS_DAILY_SQL = "WITH " + ENRICHED_CTE + """
SELECT day, state, doc_type_id, count(*) AS docs,
       CAST(sum(CASE WHEN signed THEN 1 ELSE 0 END) AS BIGINT) AS signed,
       CAST(sum(CASE WHEN cancelled THEN 1 ELSE 0 END) AS BIGINT) AS cancelled
FROM enr GROUP BY day, state, doc_type_id"""

CHANNEL_DAILY_SQL = "WITH " + ENRICHED_CTE + """
SELECT day, state, CASE WHEN coalesce(channel, '') = '' THEN 'UNKNOWN' ELSE channel END AS channel, count(*) AS docs
FROM enr GROUP BY ALL"""

VERSION_DAILY_SQL = "WITH " + ENRICHED_CTE + """
SELECT day, state,
  CASE WHEN coalesce(trim(app_version, ' '), '') = '' THEN 'UNKNOWN' ELSE trim(app_version, ' ') END AS app_version,
  count(*) AS docs
FROM enr GROUP BY ALL"""

PRESCRIBER_DAILY_SQL = "WITH " + ENRICHED_CTE + """
SELECT day, state, prescriber_id, count(*) AS docs FROM enr WHERE prescriber_id IS NOT NULL GROUP BY ALL"""

PRESCRIBER_TYPE_DAILY_SQL = "WITH " + ENRICHED_CTE + """
SELECT day, state, prescriber_id, doc_type_id, count(*) AS docs FROM enr WHERE prescriber_id IS NOT NULL GROUP BY ALL"""

SPECIALTY_DAILY_BASE = ENRICHED_CTE + """,
sd AS (
  SELECT e.day, e.state, s.specialty_id, count(*) AS docs
  FROM enr e JOIN rx_specialty s ON s.prescriber_id = e.prescriber_id AND s.active_flag = 'S'
  GROUP BY ALL
)"""

SPECIALTY_DAILY_SQL = "WITH " + SPECIALTY_DAILY_BASE + " SELECT day, state, specialty_id, docs FROM sd"

PRESCRIBER_PATIENT_DAILY_SQL = "WITH " + ENRICHED_CTE + """
SELECT DISTINCT day, state, prescriber_id, patient_id FROM enr
WHERE prescriber_id IS NOT NULL AND patient_id IS NOT NULL"""

FACILITY_PATIENT_DAILY_SQL = "WITH " + ENRICHED_CTE + """
SELECT DISTINCT day, state, facility_id, patient_id FROM enr
WHERE signed AND facility_found AND patient_id IS NOT NULL"""

AFFILIATION_LINKS_BASE = """
links AS (
  SELECT prescriber_id, facility_id, coalesce(active_flag = 'S', false) AS active, registered_on
  FROM (SELECT *, row_number() OVER (PARTITION BY prescriber_id, facility_id ORDER BY affiliation_id) AS rn
        FROM rx_affiliation) WHERE rn = 1
)"""

AFFILIATION_LINKS_SQL = "WITH " + AFFILIATION_LINKS_BASE + " SELECT * FROM links"

DRUG_MONTHLY_SQL = "WITH " + ITEMS_CTE + """
SELECT month, state, doc_type_id, drug, count(*) AS items FROM items GROUP BY ALL"""

ISSUANCE_SQL = "WITH " + ENRICHED_CTE + """
SELECT doc_id, day, issued_at, prescriber_id, state, doc_type_id, facility_id, signed, cancelled,
       nullif(qr_code, '') AS qr_code
FROM enr WHERE prescriber_id IS NOT NULL"""

PEAK_DAY_BASE = ENRICHED_CTE + """,
signed_daily AS (
  SELECT prescriber_id, state, day, count(*) AS docs FROM enr
  WHERE signed AND prescriber_id IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prescriber_id, state ORDER BY docs DESC, day) AS rn
                 FROM signed_daily) WHERE rn = 1
),
day_patients AS (
  SELECT prescriber_id, state, day, count(DISTINCT patient_id) AS patients FROM enr
  WHERE prescriber_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL
),
peak AS (
  SELECT b.prescriber_id, b.state, b.day, b.docs, coalesce(p.patients, 0) AS patients
  FROM best b LEFT JOIN day_patients p USING (prescriber_id, state, day)
)"""

PEAK_DAY_SQL = "WITH " + PEAK_DAY_BASE + " SELECT * FROM peak"

REGISTRATION_TOTALS_BASE = """
lic AS (
  SELECT coalesce(p.state, '--') AS state, n.tax_id, n.terms_accepted_on
  FROM rx_prescriber p LEFT JOIN rx_person n ON n.person_id = p.person_id
),
reg AS (
  SELECT state, count(*) AS licences,
         count(DISTINCT CASE WHEN terms_accepted_on IS NOT NULL THEN tax_id END) AS signed_up_people
  FROM lic GROUP BY state
  UNION ALL
  SELECT '**', count(*), count(DISTINCT CASE WHEN terms_accepted_on IS NOT NULL THEN tax_id END) FROM lic
)"""

REGISTRATION_TOTALS_SQL = "WITH " + REGISTRATION_TOTALS_BASE + " SELECT * FROM reg"

SIGNUPS_DAILY_BASE = ENRICHED_CTE + """,
su AS (
  SELECT n.terms_accepted_on AS day, coalesce(p.state, '--') AS state, p.person_id
  FROM rx_prescriber p JOIN rx_person n ON n.person_id = p.person_id
  WHERE n.terms_accepted_on IS NOT NULL
),
signups AS (
  SELECT day, state, count(DISTINCT person_id) AS signups FROM su GROUP BY ALL
  UNION ALL SELECT day, '**', count(DISTINCT person_id) FROM su GROUP BY ALL
),
issuers AS (
  SELECT day, state, count(DISTINCT prescriber_id) AS issuers FROM enr WHERE prescriber_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT day, '**', count(DISTINCT prescriber_id) FROM enr WHERE prescriber_id IS NOT NULL GROUP BY ALL
),
signups_daily AS (
  SELECT s.day, s.state, s.signups, coalesce(i.issuers, 0) AS issuers
  FROM signups s LEFT JOIN issuers i USING (day, state)
)"""

SIGNUPS_DAILY_SQL = "WITH " + SIGNUPS_DAILY_BASE + " SELECT * FROM signups_daily"

ISSUING_PEOPLE_CTE = ENRICHED_CTE + """,
ip AS (
  SELECT e.day, e.state, p.person_id FROM enr e JOIN rx_prescriber p ON p.prescriber_id = e.prescriber_id
)"""

ISSUERS_MONTHLY_BASE = ISSUING_PEOPLE_CTE + """,
im AS (
  SELECT strftime(day, '%Y-%m') AS month, state, count(DISTINCT person_id) AS people FROM ip
  WHERE state <> '--' GROUP BY ALL
  UNION ALL
  SELECT strftime(day, '%Y-%m'), '**', count(DISTINCT person_id) FROM ip GROUP BY ALL
)"""

ISSUERS_MONTHLY_SQL = "WITH " + ISSUERS_MONTHLY_BASE + " SELECT month, state, people FROM im"

ACTIVITY_SPAN_BASE = ISSUING_PEOPLE_CTE + """,
span AS (
  SELECT state, person_id, min(day) AS first_day, max(day) AS last_day FROM ip WHERE state <> '--' GROUP BY ALL
  UNION ALL
  SELECT '**', person_id, min(day), max(day) FROM ip GROUP BY ALL
)"""

ACTIVITY_SPAN_SQL = "WITH " + ACTIVITY_SPAN_BASE + " SELECT * FROM span"

SNAP_PRESCRIBER_TYPE_SQL = "WITH " + ENRICHED_CTE + """
SELECT prescriber_id, state, doc_type_id, count(*) AS docs FROM enr WHERE prescriber_id IS NOT NULL GROUP BY ALL"""

SNAP_PRESCRIBER_PATIENTS_SQL = "WITH " + ENRICHED_CTE + """,
b AS (SELECT prescriber_id, state, patient_id FROM enr WHERE prescriber_id IS NOT NULL AND patient_id IS NOT NULL)
SELECT prescriber_id, state, count(DISTINCT patient_id) AS patients FROM b GROUP BY ALL
UNION ALL
SELECT prescriber_id, '**', count(DISTINCT patient_id) FROM b GROUP BY ALL"""

INSTITUTION_CTE = """
fkey AS (
  SELECT facility_id, state AS facility_state, registry_code,
         CASE WHEN coalesce(registry_code, '') = '' THEN 'UNIT:' || CAST(facility_id AS VARCHAR)
              ELSE registry_code END AS institution_key,
         nullif(registry_code, '') AS code
  FROM rx_facility
),
inst_prescribers AS (
  SELECT k.institution_key, count(DISTINCT l.prescriber_id) AS prescribers
  FROM links l JOIN fkey k ON k.facility_id = l.facility_id
  WHERE l.active GROUP BY ALL
)"""


def institution_rollup_sql(fpd: str) -> str:
    """Institution measures over a facility-patient relation named ``fpd``."""
    return f"""
SELECT k.institution_key, max(nullif(n.name, '')) AS institution, max(k.code) AS registry_code,
       max(b.state) AS state, count(DISTINCT b.facility_id) AS facilities,
       coalesce(any_value(ip.prescribers), 0) AS prescribers, count(DISTINCT b.patient_id) AS patients
FROM {fpd} b JOIN fkey k ON k.facility_id = b.facility_id
LEFT JOIN rx_person n ON n.person_id = b.facility_id
LEFT JOIN inst_prescribers ip ON ip.institution_key = k.institution_key
GROUP BY k.institution_key"""


SNAP_INSTITUTION_BASE = ENRICHED_CTE + "," + AFFILIATION_LINKS_BASE + "," + INSTITUTION_CTE + """,
fpd AS (SELECT DISTINCT day, state, facility_id, patient_id FROM enr
        WHERE signed AND facility_found AND patient_id IS NOT NULL),
snap_inst AS (""" + institution_rollup_sql("fpd") + ")"

SNAP_INSTITUTION_SQL = "WITH " + SNAP_INSTITUTION_BASE + " SELECT * FROM snap_inst"

SNAP_SPECIALTY_SQL = "WITH " + SPECIALTY_DAILY_BASE + """
SELECT state, specialty_id, CAST(sum(docs) AS BIGINT) AS docs FROM sd GROUP BY ALL"""

SPECIALTY_PEOPLE_CTE = SPECIALTY_DAILY_BASE + """,
sp AS (
  SELECT sd.day, sd.state, sd.docs, p.person_id,
         CASE WHEN coalesce(trim(s.specialty, ' '), '') = '' THEN 'UNKNOWN' ELSE trim(s.specialty, ' ') END AS specialty
  FROM sd JOIN rx_specialty s ON s.specialty_id = sd.specialty_id
  JOIN rx_prescriber p ON p.prescriber_id = s.prescriber_id
)"""

SNAP_SPECIALTY_WORKFORCE_SQL = "WITH " + SPECIALTY_PEOPLE_CTE + """
SELECT state, specialty, count(DISTINCT person_id) AS people, CAST(sum(docs) AS BIGINT) AS docs FROM sp GROUP BY ALL
UNION ALL
SELECT '**', specialty, count(DISTINCT person_id), CAST(sum(docs) AS BIGINT) FROM sp GROUP BY ALL"""

SNAP_DRUG_TOP_SQL = "WITH " + ITEMS_CTE + """,
lv AS (
  SELECT state, doc_type_id, drug, count(*) AS items FROM items GROUP BY ALL
  UNION ALL SELECT state, 0, drug, count(*) FROM items GROUP BY ALL
  UNION ALL SELECT '**', doc_type_id, drug, count(*) FROM items GROUP BY ALL
  UNION ALL SELECT '**', 0, drug, count(*) FROM items GROUP BY ALL
)
SELECT state, CAST(doc_type_id AS INTEGER) AS doc_type_id, CAST(position AS INTEGER) AS position, drug, items
FROM (SELECT *, row_number() OVER (PARTITION BY state, doc_type_id ORDER BY items DESC, drug) AS position FROM lv)
WHERE position <= 100"""

SERIAL_POOL_CTE = """
pool AS (
  SELECT s.prescriber_id, s.doc_type_id, any_value(p.state) AS state,
         count(*) FILTER (WHERE s.serial_status = 'D') AS available,
         count(*) FILTER (WHERE s.serial_status = 'U') AS used
  FROM rx_serial s JOIN rx_prescriber p ON p.prescriber_id = s.prescriber_id
  GROUP BY s.prescriber_id, s.doc_type_id
)"""

SNAP_SERIAL_POOL_SQL = "WITH " + SERIAL_POOL_CTE + " SELECT * FROM pool"

POOL_LOAD_TOTALS_SQL = "WITH " + SERIAL_POOL_CTE + """
SELECT count(*) AS pairs, CAST(coalesce(sum(available), 0) AS BIGINT) AS available,
       CAST(coalesce(sum(used), 0) AS BIGINT) AS used FROM pool"""
