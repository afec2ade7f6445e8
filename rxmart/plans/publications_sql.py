"""Reference SQL (DuckDB dialect) for the published reports: every slice stated on its own, from the documents."""

from rxmart.operators.mart_sql import AFFILIATION_LINKS_BASE, ENRICHED_CTE, INSTITUTION_CTE, ITEMS_CTE

# Every document once for each period and state that it belongs to. ``slice`` is the state filter, '**' without one.
SLICES = """,
last AS (SELECT max(day) AS e FROM enr),
sl AS (
  SELECT p.period, unnest([d.state, '**']) AS slice, d.*
  FROM enr d CROSS JOIN last JOIN per p ON d.day >= last.e - p.days
)"""

RANKING_PERIODS = """,
per(period, days) AS (VALUES ('all', 1000000), ('120', 120), ('90', 90), ('60', 60), ('30', 30), ('7', 7))"""
REPORT_PERIODS = """,
per(period, days) AS (VALUES ('all', 1000000), ('365', 365), ('90', 90), ('30', 30), ('7', 7))"""

AUDIT_RANKINGS_SQL = "WITH " + ENRICHED_CTE + "," + AFFILIATION_LINKS_BASE + "," + INSTITUTION_CTE + RANKING_PERIODS + SLICES + """,
lic AS (SELECT * FROM sl WHERE prescriber_id IN (SELECT prescriber_id FROM rx_prescriber)),
vol AS (
  SELECT period, slice, t AS type, 'volume' AS ranking, prescriber_id, count(*) AS value, 0 AS tie
  FROM (SELECT *, unnest([doc_type_id, 0]) AS t FROM lic) GROUP BY ALL
),
pat AS (
  SELECT period, slice, 0 AS type, 'patients' AS ranking, prescriber_id, count(DISTINCT patient_id) AS value, 0 AS tie
  FROM lic WHERE patient_id IS NOT NULL GROUP BY ALL
),
days AS (  -- over all states and all history a day counts within one state
  SELECT period, slice, prescriber_id, day, CASE WHEN period = 'all' THEN state ELSE '' END AS within,
         count(*) FILTER (WHERE signed) AS docs, count(DISTINCT patient_id) AS patients
  FROM lic GROUP BY ALL HAVING count(*) FILTER (WHERE signed) > 0
),
peak AS (
  SELECT period, slice, 0 AS type, 'peak_day' AS ranking, prescriber_id, docs AS value, patients AS tie
  FROM days QUALIFY row_number() OVER (PARTITION BY period, slice, prescriber_id ORDER BY docs DESC, day, within) = 1
),
seen AS (SELECT s.*, k.institution_key FROM sl s JOIN fkey k USING (facility_id) WHERE signed AND facility_found AND patient_id IS NOT NULL),
home AS (SELECT institution_key, max(state) AS state FROM seen GROUP BY ALL),
inst AS (
  SELECT period, slice, institution_key, count(DISTINCT patient_id) AS value FROM seen WHERE period <> 'all' OR slice = '**' GROUP BY ALL
  UNION ALL
  SELECT 'all', h.state, institution_key, count(DISTINCT patient_id) FROM seen JOIN home h USING (institution_key) GROUP BY ALL
),
people AS (
  SELECT *, row_number() OVER (PARTITION BY period, slice, type, ranking ORDER BY value DESC, tie DESC, prescriber_id) AS position
  FROM (SELECT * FROM vol UNION ALL SELECT * FROM pat UNION ALL SELECT * FROM peak)
)
SELECT period, slice AS state, CAST(type AS INTEGER) AS doc_type_id, ranking, CAST(position AS INTEGER) AS position,
       CAST(prescriber_id AS VARCHAR) AS entity, value
FROM people WHERE position <= 20
UNION ALL
SELECT period, slice, 0, 'institutions', CAST(position AS INTEGER), institution_key, value
FROM (SELECT *, row_number() OVER (PARTITION BY period, slice ORDER BY value DESC, institution_key) AS position FROM inst)
WHERE position <= 20"""

DOCUMENT_REPORTS_SQL = "WITH " + ITEMS_CTE + REPORT_PERIODS + SLICES + """,
typed AS (SELECT *, unnest([doc_type_id, 0]) AS type FROM sl),
kpis AS (
  SELECT period, slice, type, count(*) AS issued, count(*) FILTER (WHERE signed) AS signed,
         count(*) FILTER (WHERE NOT signed) AS unsigned, count(*) FILTER (WHERE cancelled) AS cancelled
  FROM typed GROUP BY ALL
),
spec AS (
  SELECT period, slice, s.specialty, count(*) AS value
  FROM sl JOIN rx_specialty s ON s.prescriber_id = sl.prescriber_id AND s.active_flag = 'S' GROUP BY period, slice, s.specialty
  QUALIFY row_number() OVER (PARTITION BY period, slice ORDER BY count(*) DESC, s.specialty NULLS LAST) <= 10
),
it AS (
  SELECT p.period, unnest([i.state, '**']) AS slice, i.doc_type_id, i.drug
  FROM items i CROSS JOIN last JOIN per p ON p.period = 'all' OR i.month >= strftime(last.e - p.days, '%Y-%m')
),
drugs AS (
  SELECT period, slice, type, drug, count(*) AS value FROM (SELECT *, unnest([doc_type_id, 0]) AS type FROM it) GROUP BY period, slice, type, drug
  QUALIFY row_number() OVER (PARTITION BY period, slice, type ORDER BY count(*) DESC, drug) <= 15
),
reports AS (
  SELECT period, slice, type, 'kpis' AS report, '' AS month, label, value
  FROM kpis UNPIVOT (value FOR label IN (issued, signed, unsigned, cancelled))
  UNION ALL SELECT period, slice, type, 'month', strftime(day, '%Y-%m'), '', count(*) FROM typed GROUP BY ALL
  UNION ALL SELECT period, slice, type, 'state', '', state, count(*) FROM typed GROUP BY ALL
  UNION ALL SELECT period, slice, type, 'drug', '', drug, value FROM drugs
  UNION ALL SELECT period, slice, 0, 'type', '', CAST(doc_type_id AS VARCHAR), count(*) FROM sl GROUP BY ALL
  UNION ALL SELECT period, slice, 0, 'specialty', '', specialty, value FROM spec
  UNION ALL SELECT period, slice, 0, 'channel', strftime(day, '%Y-%m'), channel, count(*) FROM sl WHERE channel <> '' GROUP BY ALL
  UNION ALL SELECT period, slice, 0, 'version', '', trim(app_version, ' '), count(*) FROM sl WHERE trim(app_version, ' ') <> '' GROUP BY ALL
)
SELECT period, slice AS state, CAST(type AS INTEGER) AS doc_type_id, report, month, label, value FROM reports"""
