"""Dictionary jobs: cleaning, field lists, version differences, schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sagebrush.functions.text import OUTER_WS_SQL
from sagebrush.operators import dictionary as D
from sagebrush.zone import SURVEY_TABLES, RawZone


def clean_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary rows with U+00A0 deleted and outer white space stripped."""
    return D.clean_whitespace(RawZone(spark, root).dictionary)


def dictionary_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each table's fields in order, with the last declared type and length."""
    return D.dictionary_fields(RawZone(spark, root).dictionary)


def dictionary_version_diff(spark: SparkSession, root: str, old: str = "2022.1",
                            new: str = D.CURRENT_VERSION) -> DataFrame:
    """Fields added, removed or changed between two dictionary versions."""
    return D.dictionary_version_diff(RawZone(spark, root).dictionary, old, new)


def schema_drift(spark: SparkSession, root: str, version: str = D.CURRENT_VERSION) -> DataFrame:
    """Column names found only in the dictionary or only in the delivered
    tables (``packet_id`` ignored); names compare exactly."""
    zone = RawZone(spark, root)
    declared = (D.declared_fields(zone.dictionary, version)
                .where(F.col("Table").isin(*SURVEY_TABLES))
                .select(F.col("Table").alias("table_name"), F.col("Field").alias("field")))
    delivered = spark.createDataFrame(
        [(t, c) for t in SURVEY_TABLES for c in zone.survey(t).columns if c != "packet_id"],
        "table_name string, field string")
    return (declared.exceptAll(delivered).distinct().withColumn("side", F.lit("dictionary_only"))
            .unionByName(delivered.exceptAll(declared).distinct()
                         .withColumn("side", F.lit("stored_only"))))


# Reference SQL (DuckDB) over the raw-zone tables, used to test the jobs above.

def _clean_sql(c: str) -> str:
    return f"""regexp_replace(replace("{c}", chr(160), ''), {OUTER_WS_SQL}, '', 'g')"""


CLEAN_WHITESPACE_SQL = f"""
SELECT Version, row_no, {_clean_sql('Table')} AS "Table", {_clean_sql('Field')} AS Field,
       {_clean_sql('DataType')} AS DataType, Length, {_clean_sql('Uploaded')} AS Uploaded
FROM dictionary_rows
"""

DICTIONARY_FIELDS_SQL = f"""
WITH c AS ({CLEAN_WHITESPACE_SQL}),
g AS (SELECT Version, "Table", Field, min(row_no) AS first_row,
             arg_max_null(DataType, row_no) AS DataType, arg_max_null(Length, row_no) AS Length
      FROM c GROUP BY Version, "Table", Field)
SELECT Version, "Table", Field,
       CAST(row_number() OVER (PARTITION BY Version, "Table" ORDER BY first_row) AS INTEGER) AS position,
       DataType, CAST(Length AS BIGINT) AS Length
FROM g
"""

DICTIONARY_VERSION_DIFF_SQL = f"""
WITH f AS ({DICTIONARY_FIELDS_SQL}),
a AS (SELECT "Table", Field, lower(DataType) AS t, Length AS l FROM f WHERE Version = '2022.1'),
b AS (SELECT "Table", Field, lower(DataType) AS t, Length AS l FROM f WHERE Version = '2023.1')
SELECT coalesce(a."Table", b."Table") AS table_name, coalesce(a.Field, b.Field) AS field,
       CASE WHEN a.Field IS NULL THEN 'added' WHEN b.Field IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.t AS old_type, b.t AS new_type, a.l AS old_length, b.l AS new_length
FROM a FULL OUTER JOIN b ON a."Table" = b."Table" AND a.Field = b.Field
WHERE a.Field IS NULL OR b.Field IS NULL OR a.t IS DISTINCT FROM b.t OR a.l IS DISTINCT FROM b.l
"""

SCHEMA_DRIFT_SQL = f"""
WITH d AS (SELECT "Table" AS t, Field AS f FROM ({DICTIONARY_FIELDS_SQL})
           WHERE Version = '2023.1' AND "Table" IN ('dataHeader', 'dataLPI', 'dataSoilStability', 'geoIndicators')),
s AS (SELECT CASE table_name WHEN 'plot_headers' THEN 'dataHeader' WHEN 'lpi_points' THEN 'dataLPI'
                             WHEN 'soil_stability' THEN 'dataSoilStability' ELSE 'geoIndicators' END AS t,
             column_name AS f
      FROM information_schema.columns
      WHERE table_name IN ('plot_headers', 'lpi_points', 'soil_stability', 'indicator_rows')
        AND column_name <> 'packet_id')
SELECT t AS table_name, f AS field, 'dictionary_only' AS side FROM (SELECT * FROM d EXCEPT SELECT * FROM s)
UNION ALL
SELECT t, f, 'stored_only' FROM (SELECT * FROM s EXCEPT SELECT * FROM d)
"""
