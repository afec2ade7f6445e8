"""Reference SQL (DuckDB dialect) for the monitoring jobs."""

from rxmart.operators.mart_sql import ENRICHED_CTE, ISSUERS_MONTHLY_BASE, ISSUING_PEOPLE_CTE, ITEMS_CTE, SERIAL_POOL_CTE
from rxmart.operators.quality import REFERENCES

ISSUANCE_BURSTS_SQL = "WITH " + ENRICHED_CTE + """,
s AS (SELECT prescriber_id, issued_at, patient_id FROM enr WHERE signed AND prescriber_id IS NOT NULL),
w AS (
  SELECT a.prescriber_id, a.issued_at AS window_start, count(*) AS docs, count(DISTINCT b.patient_id) AS patients
  FROM (SELECT DISTINCT prescriber_id, issued_at FROM s) a
  JOIN s b ON b.prescriber_id = a.prescriber_id AND b.issued_at >= a.issued_at AND b.issued_at < a.issued_at + INTERVAL 300 SECONDS
  GROUP BY ALL
)
SELECT prescriber_id, window_start, docs, patients FROM w
QUALIFY row_number() OVER (PARTITION BY prescriber_id ORDER BY docs DESC, window_start) = 1"""

DAILY_VOLUME_ANOMALIES_SQL = "WITH " + ENRICHED_CTE + """,
d AS (SELECT day, prescriber_id, count(*) AS docs FROM enr WHERE prescriber_id IS NOT NULL GROUP BY ALL),
a AS (SELECT day, CAST(sum(docs) AS BIGINT) AS total, count(*) AS people FROM d GROUP BY day)
SELECT day, prescriber_id, docs, total / people AS expected, docs / (total / people) AS ratio,
       CASE WHEN docs * people >= 5 * total THEN 5 WHEN docs * people >= 3 * total THEN 3 ELSE 2 END AS severity
FROM d JOIN a USING (day) WHERE docs * people >= 2 * total"""

SIGNUP_COHORTS_SQL = "WITH " + ENRICHED_CTE + """,
p AS (
  SELECT person_id, date_trunc('month', terms_accepted_on) AS start FROM rx_person
  WHERE terms_accepted_on IS NOT NULL AND person_id IN (SELECT person_id FROM rx_prescriber)
),
active AS (
  SELECT DISTINCT r.person_id, date_trunc('month', e.day) AS month FROM enr e JOIN rx_prescriber r USING (prescriber_id)
),
grid AS (
  SELECT start, people, CAST(unnest(generate_series(CAST(start AS TIMESTAMP), last, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT start, count(*) AS people FROM p GROUP BY start), (SELECT CAST(max(day) AS TIMESTAMP) AS last FROM enr)
)
SELECT strftime(g.start, '%Y-%m') AS cohort, CAST(date_diff('month', g.start, g.month) AS INTEGER) AS age, any_value(g.people) AS people,
       count(a.person_id) AS issuers
FROM grid g LEFT JOIN p ON p.start = g.start LEFT JOIN active a ON a.person_id = p.person_id AND a.month = g.month
GROUP BY g.start, g.month"""

FOLDED_TYPE_MIXES_SQL = "WITH " + ENRICHED_CTE + """,
owned AS (
  SELECT 'state' AS kind, state AS owner, doc_type_id FROM enr
  UNION ALL SELECT 'prescriber', CAST(prescriber_id AS VARCHAR), doc_type_id FROM enr WHERE prescriber_id IS NOT NULL
  UNION ALL
  SELECT 'institution', CASE WHEN coalesce(f.registry_code, '') = '' THEN 'UNIT:' || CAST(f.facility_id AS VARCHAR) ELSE f.registry_code END,
         doc_type_id
  FROM enr JOIN rx_facility f USING (facility_id) WHERE signed
),
mix AS (SELECT kind, owner, doc_type_id, count(*) AS docs FROM owned GROUP BY ALL),
t AS (SELECT *, docs * 100 < 2 * sum(docs) OVER (PARTITION BY kind, owner) AS small FROM mix),
f AS (
  SELECT kind, owner, CAST(doc_type_id AS VARCHAR) AS label, docs, doc_type_id AS type, small FROM t WHERE NOT small
  UNION ALL SELECT kind, owner, 'Others', CAST(sum(docs) AS BIGINT), NULL, true FROM t WHERE small GROUP BY kind, owner
)
SELECT kind, owner, CAST(row_number() OVER (PARTITION BY kind, owner ORDER BY small, docs DESC, type) AS INTEGER) AS position, label, docs FROM f"""

ISSUER_TREND_BY_STATE_SQL = "WITH " + ISSUERS_MONTHLY_BASE + """,
e AS (SELECT strftime(max(day), '%Y-%m') AS last FROM enr),
t AS (
  SELECT state, count(*) FILTER (WHERE month < last) AS months, min_by(people, month) FILTER (WHERE month < last) AS first_people,
         max_by(people, month) FILTER (WHERE month < last) AS last_people, bool_or(month >= last) AS partial
  FROM im, e GROUP BY state
)
SELECT state, CAST(months AS INTEGER) AS months, first_people, last_people,
       CASE WHEN months >= 2 THEN CAST(floor((last_people - first_people) / (months - 1) + 0.5) AS BIGINT) END AS growth, partial
FROM t"""

POOL_RESTOCK_SQL = "WITH " + ENRICHED_CTE + "," + SERIAL_POOL_CTE + """,
need AS (
  SELECT prescriber_id, doc_type_id, count(*) AS recent_docs FROM enr WHERE day >= (SELECT max(day) FROM enr) - 30 GROUP BY ALL
)
SELECT p.prescriber_id, p.doc_type_id, p.state, p.available, p.used, coalesce(n.recent_docs, 0) AS recent_docs
FROM pool p LEFT JOIN need n USING (prescriber_id, doc_type_id)
WHERE p.available = 0 OR 10 * p.used >= 9 * (p.available + p.used)"""


ISSUER_FLOW_SQL = "WITH " + ISSUING_PEOPLE_CTE + """,
pm AS (
  SELECT DISTINCT state, person_id, date_trunc('month', day) AS month FROM ip WHERE state <> '--'
  UNION SELECT '**', person_id, date_trunc('month', day) FROM ip
),
grid AS (
  SELECT state, CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), (SELECT CAST(max(day) AS TIMESTAMP) FROM enr), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM pm GROUP BY state
),
first AS (SELECT state, person_id, min(month) AS start FROM pm GROUP BY ALL),
now AS (
  SELECT p.state, p.month, count(*) AS people, count(*) FILTER (WHERE f.start = p.month) AS newcomers, count(q.person_id) AS kept
  FROM pm p JOIN first f USING (state, person_id)
  LEFT JOIN pm q ON q.state = p.state AND q.person_id = p.person_id AND q.month = p.month - INTERVAL 1 MONTH GROUP BY ALL
),
gone AS (
  SELECT p.state, CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS lost
  FROM pm p ANTI JOIN pm q ON q.state = p.state AND q.person_id = p.person_id AND q.month = p.month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT g.state, strftime(g.month, '%Y-%m') AS month, coalesce(people, 0) AS people, coalesce(newcomers, 0) AS newcomers, coalesce(kept, 0) AS kept,
       coalesce(people - newcomers - kept, 0) AS returned, coalesce(lost, 0) AS lost
FROM grid g LEFT JOIN now USING (state, month) LEFT JOIN gone USING (state, month)"""

DRUG_TRENDS_SQL = "WITH " + ITEMS_CTE + """,
e AS (SELECT date_trunc('month', max(day)) AS open FROM enr),
t AS (
  SELECT unnest([state, '**']) AS state, drug, month >= strftime(open - INTERVAL 12 MONTH, '%Y-%m') AS newer FROM items, e
  WHERE month >= strftime(open - INTERVAL 24 MONTH, '%Y-%m') AND month < strftime(open, '%Y-%m')
),
c AS (SELECT state, drug, count(*) FILTER (WHERE newer) AS items, count(*) FILTER (WHERE NOT newer) AS items_before FROM t GROUP BY ALL)
SELECT state, drug, items, items_before, 100 * items / nullif(sum(items) OVER s, 0) AS share,
       100 * items_before / nullif(sum(items_before) OVER s, 0) AS share_before,
       CASE WHEN items > 0 THEN CAST(row_number() OVER (PARTITION BY state ORDER BY items DESC, drug) AS INTEGER) END AS position,
       CASE WHEN items_before > 0 THEN CAST(row_number() OVER (PARTITION BY state ORDER BY items_before DESC, drug) AS INTEGER) END AS position_before
FROM c WINDOW s AS (PARTITION BY state)"""

CO_PRESCRIBED_DRUGS_SQL = "WITH " + ITEMS_CTE + """,
h AS (
  SELECT DISTINCT i.doc_id, g.drug FROM rx_item i JOIN rx_document d USING (doc_id) JOIN drug_label g USING (drug_id) WHERE g.drug <> 'UNKNOWN'
),
n AS (SELECT drug, count(*) AS docs FROM h GROUP BY drug)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS docs, any_value(na.docs) AS docs_a, any_value(nb.docs) AS docs_b,
       count(*) * (SELECT count(DISTINCT doc_id) FROM h) / (any_value(na.docs) * any_value(nb.docs)) AS lift
FROM h a JOIN h b ON a.doc_id = b.doc_id AND a.drug < b.drug JOIN n na ON na.drug = a.drug JOIN n nb ON nb.drug = b.drug GROUP BY ALL"""

ACTIVITY_DAILY_SQL = "WITH " + ENRICHED_CTE + """,
i AS (SELECT doc_id, count(DISTINCT rx_item_id) AS items FROM rx_item GROUP BY doc_id)
SELECT day, prescriber_id, facility_id, doc_type_id, count(*) AS docs, count(*) FILTER (WHERE signed) AS signed,
       count(*) FILTER (WHERE cancelled) AS cancelled, count(DISTINCT patient_id) AS patients, CAST(coalesce(sum(items), 0) AS BIGINT) AS items
FROM enr LEFT JOIN i USING (doc_id) WHERE prescriber_id IS NOT NULL GROUP BY ALL"""

FIRST_COLUMNS = {"rx_document": "doc_id", "rx_item": "rx_item_id"}


def _first_column(table: str) -> str:
    return FIRST_COLUMNS.get(table, table.removeprefix("rx_") + "_id")


BROKEN_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(DISTINCT {_first_column(table)}) AS referring_rows
FROM {table} WHERE {column} NOT IN (SELECT {_first_column(target)} FROM {target}) GROUP BY {column}""" for table, column, target in REFERENCES)
