"""Drop-folder jobs: manifests, header checks, availability, arrivals, projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sagebrush.operators import manifest as M
from sagebrush.operators.dictionary import CURRENT_VERSION, declared_fields
from sagebrush.operators.projects import skip_repeat_projects as first_project_records
from sagebrush.plans.cell_sql import date as cell_date
from sagebrush.plans.dictionary_jobs import DICTIONARY_FIELDS_SQL
from sagebrush.plans.params import DEFAULT_CUTOFF
from sagebrush.zone import SURVEY_TABLES, RawZone


def packet_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Data files of every packet mapped to table names, with clash flags."""
    return M.packet_manifest(RawZone(spark, root).packet_files)


def width_gate(spark: SparkSession, root: str) -> DataFrame:
    """Label each delivered CSV file by its header width."""
    return M.width_gate(RawZone(spark, root).packet_files)


def missing_columns(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Declared fields missing from each delivered CSV header line."""
    zone = RawZone(spark, root)
    return M.missing_columns(zone.packet_files, declared_fields(zone.dictionary, version))


def raw_counts(zone: RawZone) -> DataFrame:
    """``(packet_id, table_name, rows)`` of the raw survey tables."""
    parts = [zone.survey(t).groupBy("packet_id").agg(F.count(F.lit(1)).alias("rows"))
             .select("packet_id", F.lit(t).alias("table_name"), "rows") for t in SURVEY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per packet: which expected tables were delivered and hold rows."""
    zone = RawZone(spark, root)
    return M.table_availability(zone.packet_files, raw_counts(zone))


def new_arrivals(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Files arrived since ``cutoff`` that are new or changed."""
    return M.new_arrivals(RawZone(spark, root).packet_files, cutoff)


def skip_repeat_projects(spark: SparkSession, root: str) -> DataFrame:
    """One stored project record per key; the earliest packet wins."""
    zone = RawZone(spark, root)
    return first_project_records(zone.project_sheets, M.packet_arrival(zone.packet_files))


# Reference SQL (DuckDB) over the raw-zone tables, used to test the jobs above.

_KEPT = ("SELECT * FROM packet_files WHERE NOT (suffix(file_name, '.xlsx') OR suffix(file_name, '.ldb') "
         "OR starts_with(file_name, '~$'))")
_STEM = r"CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) ELSE file_name END"


def _latest(src: str) -> str:
    return f"""SELECT * EXCLUDE (_rn, _n) FROM (
        SELECT *, row_number() OVER (PARTITION BY packet_id, file_path
                                     ORDER BY arrived_at DESC, content_sha256 DESC) AS _rn,
               count(*) OVER (PARTITION BY packet_id, file_path) AS _n
        FROM ({src})) WHERE _rn = 1"""


def _latest_with_deliveries(src: str) -> str:
    return f"""SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY packet_id, file_path
                                     ORDER BY arrived_at DESC, content_sha256 DESC) AS _rn,
               CAST(count(*) OVER (PARTITION BY packet_id, file_path) AS INTEGER) AS deliveries
        FROM ({src})) WHERE _rn = 1"""


PACKET_MANIFEST_SQL = f"""
WITH m AS (SELECT packet_id, file_path, {_STEM} AS table_name, arrived_at, content_sha256, deliveries
           FROM ({_latest_with_deliveries(_KEPT)}))
SELECT *, count(*) OVER (PARTITION BY packet_id, table_name) > 1 AS clash FROM m
"""

WIDTH_GATE_SQL = f"""
WITH f AS (SELECT packet_id, file_path,
                  CAST(length(regexp_replace(regexp_replace(header_line, '"[^"]*"', '', 'g'), '[^,]', '', 'g')) + 1
                       AS INTEGER) AS columns
           FROM ({_latest('SELECT * FROM packet_files')}) WHERE header_line IS NOT NULL)
SELECT *, CASE WHEN columns > 8 THEN 'accurate' ELSE 'inaccurate' END AS label FROM f
"""

MISSING_COLUMNS_SQL = f"""
WITH files AS (
  SELECT packet_id, file_path, {_STEM} AS tbl,
         list_transform(string_split(header_line, ','),
           lambda s: CASE WHEN regexp_replace(s, '^"(.*)"$', '\\1') = 'EcologicalSiteId' THEN 'EcologicalSiteID'
                          ELSE regexp_replace(s, '^"(.*)"$', '\\1') END) AS names
  FROM ({_latest('SELECT * FROM packet_files')}) WHERE header_line IS NOT NULL),
declared AS (SELECT "Table", Field FROM ({DICTIONARY_FIELDS_SQL}) WHERE Version = '2023.1')
SELECT packet_id, file_path, Field AS field, Field IN ('ProjectKey', 'DateLoadedInDb') AS optional
FROM files JOIN declared ON files.tbl = declared."Table"
WHERE NOT list_contains(names, Field)
"""

TABLE_AVAILABILITY_SQL = f"""
WITH p AS (SELECT DISTINCT packet_id FROM packet_files),
t AS (SELECT unnest(['dataHeader', 'dataLPI', 'dataSoilStability', 'geoIndicators', 'dataGap']) AS table_name),
present AS (SELECT DISTINCT packet_id, {_STEM} AS table_name FROM ({_KEPT})),
counts AS (
  SELECT packet_id, 'dataHeader' AS table_name, count(*) AS n FROM plot_headers GROUP BY ALL UNION ALL
  SELECT packet_id, 'dataLPI', count(*) FROM lpi_points GROUP BY ALL UNION ALL
  SELECT packet_id, 'dataSoilStability', count(*) FROM soil_stability GROUP BY ALL UNION ALL
  SELECT packet_id, 'geoIndicators', count(*) FROM indicator_rows GROUP BY ALL)
SELECT p.packet_id, t.table_name, pr.packet_id IS NOT NULL AS present, coalesce(c.n, 0) AS rows,
       pr.packet_id IS NOT NULL AND coalesce(c.n, 0) > 0 AS available
FROM p CROSS JOIN t
LEFT JOIN present pr ON pr.packet_id = p.packet_id AND pr.table_name = t.table_name
LEFT JOIN counts c ON c.packet_id = p.packet_id AND c.table_name = t.table_name
"""

NEW_ARRIVALS_SQL = f"""
WITH k AS ({_KEPT}),
ledger AS (SELECT DISTINCT file_path, content_sha256 FROM k WHERE arrived_at < TIMESTAMP '{DEFAULT_CUTOFF}'),
arr AS (SELECT DISTINCT packet_id, file_path, content_sha256 FROM k WHERE arrived_at >= TIMESTAMP '{DEFAULT_CUTOFF}')
SELECT packet_id, file_path, content_sha256,
       CASE WHEN file_path IN (SELECT file_path FROM ledger) THEN 'changed' ELSE 'new' END AS status
FROM arr WHERE (file_path, content_sha256) NOT IN (SELECT (file_path, content_sha256) FROM ledger)
"""

SKIP_REPEAT_PROJECTS_SQL = """
WITH rec AS (SELECT packet_id, arg_min_null(project_key, row_no) AS project_key,
                    arg_min_null(project_name, row_no) AS project_name,
                    arg_min_null(design_type, row_no) AS design_type,
                    arg_min_null(start_date, row_no) AS start_date
             FROM project_sheets GROUP BY packet_id),
arr AS (SELECT packet_id, min(arrived_at) AS first_arrival FROM packet_files GROUP BY packet_id),
r AS (SELECT rec.*, arr.first_arrival FROM rec LEFT JOIN arr USING (packet_id) WHERE project_key IS NOT NULL)
SELECT project_key AS ProjectKey,
       arg_min(packet_id, (first_arrival IS NULL, first_arrival, packet_id)) AS packet_id,
       arg_min(project_name, (first_arrival IS NULL, first_arrival, packet_id)) AS project_name,
       arg_min(design_type, (first_arrival IS NULL, first_arrival, packet_id)) AS design_type,
       arg_min(start_date, (first_arrival IS NULL, first_arrival, packet_id)) AS start_date,
       count(*) AS packets
FROM r GROUP BY project_key
"""


def packet_load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per packet: first and last file arrival, the span of its plot visits
    (visit dates as the header rows give them, unparseable ones ignored) and
    how many days after the last visit its first file arrived."""
    from sagebrush.functions.casts import to_date
    from sagebrush.functions.text import na_to_null
    zone = RawZone(spark, root)
    arrivals = zone.packet_files.groupBy("packet_id").agg(
        F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival"))
    visit, _ = to_date(na_to_null(F.col("DateVisited")))
    visits = zone.survey("dataHeader").groupBy("packet_id").agg(
        F.min(visit).alias("first_visit"), F.max(visit).alias("last_visit"))
    out = arrivals.join(visits, "packet_id", "left")
    return out.select("packet_id", "first_arrival", "last_arrival", "first_visit", "last_visit",
                      F.datediff(F.to_date("first_arrival"), F.col("last_visit")).alias("days_after_visit"))


PACKET_LOAD_LATENCY_SQL = f"""
WITH a AS (SELECT packet_id, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
           FROM packet_files GROUP BY packet_id),
v AS (SELECT packet_id, min(DateVisited) AS first_visit, max(DateVisited) AS last_visit
      FROM (SELECT packet_id, {cell_date('DateVisited')} AS DateVisited FROM plot_headers) GROUP BY packet_id)
SELECT a.packet_id, first_arrival, last_arrival, first_visit, last_visit,
       CAST(date_diff('day', last_visit, CAST(first_arrival AS DATE)) AS INTEGER) AS days_after_visit
FROM a LEFT JOIN v USING (packet_id)
"""
