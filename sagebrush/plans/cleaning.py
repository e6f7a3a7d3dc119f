"""Cleaning jobs over the raw zone: one function per report or table.

Each job takes a session and the raw-zone folder and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sagebrush.functions import bits
from sagebrush.functions.casts import cast_cell, to_date
from sagebrush.functions import geometry
from sagebrush.functions.text import na_to_null, strip_control
from sagebrush.operators import assemble as A
from sagebrush.operators import integrity as I
from sagebrush.operators.dictionary import CURRENT_VERSION, table_specs
from sagebrush.plans.cell_sql import (TYPED_SQL, HEADERS_TYPED, INDICATORS_TYPED, LPI_TYPED,
                                      SOIL_TYPED, bigint, bit, bit_flags, date, double,
                                      failed, PROJECT_KEYS)
from sagebrush.plans.load import SurveyLoad, parallel
from sagebrush.plans.params import DEFAULT_LOADED_AT, DEFAULT_LOADED_ON, utc_instant
from sagebrush.session import scratch_path
from sagebrush.zone import SURVEY_TABLES, RawZone


def _assembled(spark: SparkSession, root: str, table: str, loaded_on: dt.date,
               version: str = CURRENT_VERSION) -> DataFrame:
    return SurveyLoad(RawZone(spark, root), loaded_on, version).assembled(table).clean


def assemble_headers(spark: SparkSession, root: str,
                     loaded_on: dt.date = DEFAULT_LOADED_ON) -> DataFrame:
    """Clean typed plot header table with its point geometry."""
    return _assembled(spark, root, "dataHeader", loaded_on)


def assemble_lpi(spark: SparkSession, root: str,
                 loaded_on: dt.date = DEFAULT_LOADED_ON) -> DataFrame:
    """Clean typed line-point intercept table."""
    return _assembled(spark, root, "dataLPI", loaded_on)


def assemble_soil_stability(spark: SparkSession, root: str,
                            loaded_on: dt.date = DEFAULT_LOADED_ON) -> DataFrame:
    """Clean typed soil-stability table."""
    return _assembled(spark, root, "dataSoilStability", loaded_on)


def assemble_indicators(spark: SparkSession, root: str,
                        loaded_on: dt.date = DEFAULT_LOADED_ON) -> DataFrame:
    """Clean typed plot indicator table, ready for spatial enrichment."""
    return _assembled(spark, root, "geoIndicators", loaded_on)


def cast_declared(spark: SparkSession, root: str, table: str = "dataLPI",
                  version: str = CURRENT_VERSION) -> DataFrame:
    """Cast a table's declared numeric fields; ``rejected`` lists, in declared
    order, the fields whose cell could not be cast."""
    zone = RawZone(spark, root)
    raw = zone.survey(table)
    spec = table_specs(zone.dictionary, version)[table]
    numeric = [f for f in spec.fields if f.spark_type in ("double", "bigint")
               and f.name in raw.columns]
    schema = {f.name: f.dataType for f in raw.schema.fields}
    values, failed = {}, []
    for f in numeric:
        v, bad = cast_cell(na_to_null(F.col(f.name)), schema[f.name], f.spark_type)
        values[f.name] = v.alias(f.name)
        failed.append(F.when(bad, F.array(F.lit(f.name))).otherwise(F.array().cast("array<string>")))
    keys = [c for c in ("PrimaryKey", "LineKey") if c in raw.columns]
    rejected = F.concat(*failed)
    return raw.select("packet_id", *keys, *values.values(), rejected.alias("rejected"))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parse plot visit dates written the several ways crews type them."""
    raw = RawZone(spark, root).survey("dataHeader")
    value, failed = to_date(na_to_null(F.col("DateVisited")))
    return raw.select("packet_id", "PrimaryKey", F.col("DateVisited").alias("raw"),
                      value.alias("DateVisited"), failed.alias("failed"))


def conform_columns(spark: SparkSession, root: str, table: str = "dataLPI",
                    version: str = CURRENT_VERSION) -> DataFrame:
    """Keep the dictionary's columns in dictionary order; absent ones skipped."""
    zone = RawZone(spark, root)
    return A.conform_columns(zone.survey(table), table_specs(zone.dictionary, version)[table])


def rename_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Header table with alias columns renamed to their dictionary spelling."""
    return A.rename_aliases(RawZone(spark, root).survey("dataHeader"))


def _bit_fields(zone: RawZone, version: str = CURRENT_VERSION) -> dict[str, list[str]]:
    specs = table_specs(zone.dictionary, version)
    out = {}
    for table in SURVEY_TABLES:
        cols = set(zone.survey(table).columns)
        found = [f.name for f in specs[table].fields if f.is_bit and f.name in cols]
        if found:
            out[table] = found
    return out


def bit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Per packet and bit column: does it hold TRUE/FALSE, Y/N, a bare 0?"""
    zone = RawZone(spark, root)
    parts = []
    for table, fields in _bit_fields(zone).items():
        flags = bits.vocabulary_flags(zone.survey(table), fields)
        stack = F.explode(F.array(*[F.struct(
            F.lit(f).alias("field"), *[c.alias(n) for c, n in zip(
                bits.flag_columns(f), ("has_true_false", "has_yes_no", "has_zero"))])
            for f in fields]))
        parts.append(flags.select("packet_id", F.lit(table).alias("table_name"),
                                  stack.alias("s")).select("packet_id", "table_name", "s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bit_cells(zone: RawZone, vocabulary: str) -> DataFrame:
    parts = []
    for table, fields in _bit_fields(zone).items():
        raw = zone.survey(table)
        flagged = raw.join(bits.vocabulary_flags(raw, fields), "packet_id")
        for f in fields:
            tf, yn, zero = bits.flag_columns(f)
            cell = na_to_null(F.col(f))
            value, failed = bits.bit_value(cell, tf, yn, zero)
            chosen = tf if vocabulary == "true_false" else (~tf & yn)
            parts.append(flagged.where(chosen).select(
                F.lit(table).alias("table_name"), "packet_id", "PrimaryKey",
                F.lit(f).alias("field"), F.col(f).alias("raw"),
                value.alias("value"), failed.alias("rejected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bit_true_false(spark: SparkSession, root: str) -> DataFrame:
    """Bit cells of packets whose column uses TRUE/FALSE, as 0/1."""
    return (_bit_cells(RawZone(spark, root), "true_false")
            .where(F.col("table_name") == "dataLPI").drop("table_name"))


def bit_yes_no(spark: SparkSession, root: str) -> DataFrame:
    """Bit cells of packets whose column uses Y/N and not TRUE/FALSE, as 0/1."""
    return _bit_cells(RawZone(spark, root), "yes_no")


def reject_report(spark: SparkSession, root: str, loaded_on: dt.date = DEFAULT_LOADED_ON,
                  quarantine: str | None = None) -> DataFrame:
    """Every failing cell of the survey tables, counted by packet, field and
    raw value.  Rejected rows are first written whole to a quarantine table
    (partitioned by table and packet); the counts are read from it."""
    load = SurveyLoad(RawZone(spark, root), loaded_on)
    quarantine = quarantine or scratch_path(spark, "quarantine")
    load.specs

    def write(table: str) -> None:
        # One output folder per table: concurrent jobs never share a folder.
        (load.assembled(table).rejects.repartitionByRange("packet_id")
         .write.mode("errorifexists").partitionBy("packet_id")
         .parquet(f"{quarantine}/table_name={table}"))

    parallel(write, SURVEY_TABLES)
    # With a schema of its own, a quarantine without any row can be read as well.
    failures = load.assembled("dataHeader").rejects.schema["failures"]
    schema = StructType([failures, StructField("table_name", StringType()), StructField("packet_id", LongType())])
    stored = spark.read.schema(schema).option("basePath", quarantine).parquet(quarantine)
    return (stored.select("table_name", "packet_id", F.explode("failures").alias("f"))
            .groupBy("table_name", "packet_id", F.col("f.field").alias("field"),
                     F.col("f.raw_value").alias("raw_value"), F.col("f.reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw line-point rows (nulls equal, text exact)."""
    return I.dedupe_rows(RawZone(spark, root).survey("dataLPI"))


def strip_control_chars(spark: SparkSession, root: str) -> DataFrame:
    """Soil-stability notes without backslash, LF, CR or TAB."""
    raw = RawZone(spark, root).survey("dataSoilStability")
    return raw.select("packet_id", "PrimaryKey", "RecKey", strip_control(F.col("Notes")).alias("Notes"))


def stamp_load_time(spark: SparkSession, root: str,
                    loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Stamp every survey row with one load time, to the second; per table the
    row count, the number of distinct stamps and the stamp."""
    zone = RawZone(spark, root)
    stamp = F.date_trunc("second", utc_instant(loaded_at))
    parts = []
    for table in SURVEY_TABLES:
        stamped = zone.survey(table).withColumn("DateLoadedInDb", stamp)
        parts.append(stamped.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("DateLoadedInDb").alias("distinct_stamps"),
            F.max("DateLoadedInDb").alias("stamp")).select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stamp_project_key(spark: SparkSession, root: str) -> DataFrame:
    """Per packet: the stamped project key, rows, and rows whose key changed."""
    zone = RawZone(spark, root)
    keys = A.packet_project_keys(zone.project_sheets)
    lpi = zone.survey("dataLPI").join(keys, "packet_id", "left")
    changed = ~F.col("ProjectKey").eqNullSafe(F.col("project_key"))
    return lpi.groupBy("packet_id").agg(
        F.first("project_key").alias("project_key"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(changed).alias("rows_changed"))


def make_point(spark: SparkSession, root: str) -> DataFrame:
    """Each header row's point (EPSG:4326 label, no datum change) and EWKT."""
    raw = RawZone(spark, root).survey("dataHeader")
    point = geometry.make_point(F.col("Longitude_NAD83"), F.col("Latitude_NAD83"))
    return raw.select("packet_id", "PrimaryKey", point.alias("point"),
                      geometry.to_ewkt(point).alias("ewkt"))


def set_srid(spark: SparkSession, root: str) -> DataFrame:
    """Geometry text read as SRID 4326 points; other shapes rejected."""
    raw = RawZone(spark, root).survey("dataHeader").where(F.col("wkb_geometry").isNotNull())
    geom, rejected = geometry.parse_wkt_point(F.col("wkb_geometry"))
    return raw.select("packet_id", "PrimaryKey", geom.alias("geom"), rejected.alias("rejected"))


def schema_describe(spark: SparkSession, root: str,
                    loaded_on: dt.date = DEFAULT_LOADED_ON) -> DataFrame:
    """Every column of the assembled survey tables with its type and count of
    non-null values; one aggregation pass per table."""
    load = SurveyLoad(RawZone(spark, root), loaded_on)
    parts = []
    for table in SURVEY_TABLES:
        df = load.assembled(table).clean
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
        stack = F.explode(F.array(*[F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("field"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null")) for i, f in enumerate(fields)]))
        parts.append(counts.select(F.lit(table).alias("table_name"), stack.alias("s"),
                                   F.col("_rows").alias("rows"))
                     .select("table_name", "s.*", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over the raw-zone tables, used to test the jobs above.

def _assembled_sql(typed: str, hidden: str = "") -> str:
    return f"SELECT DISTINCT * EXCLUDE (failures{hidden}) FROM ({typed}) WHERE len(failures) = 0"


ASSEMBLE_HEADERS_SQL = _assembled_sql(HEADERS_TYPED, ", _geometry_text")
ASSEMBLE_LPI_SQL = _assembled_sql(LPI_TYPED)
ASSEMBLE_SOIL_STABILITY_SQL = _assembled_sql(SOIL_TYPED)
ASSEMBLE_INDICATORS_SQL = _assembled_sql(INDICATORS_TYPED)

REJECT_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, packet_id, f.field AS field, f.raw_value AS raw_value,
               f.reason AS reason, count(*) AS rows
        FROM (SELECT packet_id, unnest(failures) AS f FROM ({sql}))
        GROUP BY ALL""" for t, sql in TYPED_SQL.items())

CAST_DECLARED_SQL = f"""
SELECT packet_id, PrimaryKey, LineKey, {double('PointLoc')} AS PointLoc, {bigint('PointNbr')} AS PointNbr,
       {double('HeightWoody')} AS HeightWoody, {double('HeightHerbaceous')} AS HeightHerbaceous,
       list_filter([
         CASE WHEN {failed('PointLoc', double('PointLoc'))} THEN 'PointLoc' END,
         CASE WHEN {failed('PointNbr', bigint('PointNbr'))} THEN 'PointNbr' END,
         CASE WHEN {failed('HeightWoody', double('HeightWoody'))} THEN 'HeightWoody' END,
         CASE WHEN {failed('HeightHerbaceous', double('HeightHerbaceous'))} THEN 'HeightHerbaceous' END
       ], lambda x: x IS NOT NULL) AS rejected
FROM lpi_points
"""

PARSE_DATES_SQL = f"""
SELECT packet_id, PrimaryKey, DateVisited AS raw, {date('DateVisited')} AS DateVisited,
       {failed('DateVisited', date('DateVisited'))} AS failed
FROM plot_headers
"""

CONFORM_COLUMNS_SQL = """
SELECT packet_id, PrimaryKey, ProjectKey, LineKey, RecKey, PointLoc, PointNbr, TopCanopy, Lower1,
       Lower2, SoilSurface, HeightWoody, HeightHerbaceous, ChkboxTop, ShowCheckbox, DateLoadedInDb
FROM lpi_points
"""

RENAME_ALIASES_SQL = """
SELECT packet_id, PrimaryKey, PlotID, ProjectKey, EcologicalSiteId AS EcologicalSiteID,
       Longitude_NAD83, Latitude_NAD83, Elevation, DateVisited, DateLoadedInDb, Notes, wkb_geometry
FROM plot_headers
"""

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM lpi_points"

STRIP_CONTROL_CHARS_SQL = r"""
SELECT packet_id, PrimaryKey, RecKey, regexp_replace(Notes, '[\\\n\r\t]', '', 'g') AS Notes
FROM soil_stability
"""

MAKE_POINT_SQL = """
SELECT packet_id, PrimaryKey,
       CASE WHEN Longitude_NAD83 IS NOT NULL AND Latitude_NAD83 IS NOT NULL
            THEN {'x': Longitude_NAD83, 'y': Latitude_NAD83, 'srid': 4326::INTEGER} END AS point,
       CASE WHEN Longitude_NAD83 IS NOT NULL AND Latitude_NAD83 IS NOT NULL
            THEN 'SRID=4326;POINT(' || CAST(Longitude_NAD83 AS VARCHAR) || ' '
                 || CAST(Latitude_NAD83 AS VARCHAR) || ')' END AS ewkt
FROM plot_headers
"""

_WKT = r"'(?i)\s*POINT\s*\(\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s+([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\)\s*'"
SET_SRID_SQL = f"""
SELECT packet_id, PrimaryKey,
       CASE WHEN regexp_full_match(wkb_geometry, {_WKT})
            THEN {{'x': CAST(regexp_extract(wkb_geometry, {_WKT}, 1) AS DOUBLE),
                   'y': CAST(regexp_extract(wkb_geometry, {_WKT}, 2) AS DOUBLE),
                   'srid': 4326::INTEGER}} END AS geom,
       NOT regexp_full_match(wkb_geometry, {_WKT}) AS rejected
FROM plot_headers WHERE wkb_geometry IS NOT NULL
"""

BIT_VOCABULARY_SQL = " UNION ALL ".join(
    f"""SELECT packet_id, '{t}' AS table_name, '{f}' AS field, tf_{f} AS has_true_false,
               yn_{f} AS has_yes_no, z_{f} AS has_zero
        FROM ({bit_flags(src, [f])})"""
    for t, src, f in [("dataLPI", "lpi_points", "ChkboxTop"), ("dataLPI", "lpi_points", "ShowCheckbox"),
                      ("dataSoilStability", "soil_stability", "Hydro")])


def _bit_rows(t: str, src: str, f: str, which: str) -> str:
    cond = f"tf_{f}" if which == "tf" else f"NOT tf_{f} AND yn_{f}"
    return (f"SELECT '{t}' AS table_name, packet_id, PrimaryKey, '{f}' AS field, {f} AS raw, "
            f"{bit(f)} AS value, {failed(f, bit(f))} AS rejected "
            f"FROM {src} JOIN ({bit_flags(src, [f])}) USING (packet_id) WHERE {cond}")


BIT_TRUE_FALSE_SQL = ("SELECT * EXCLUDE (table_name) FROM (" + " UNION ALL ".join(
    _bit_rows("dataLPI", "lpi_points", f, "tf") for f in ("ChkboxTop", "ShowCheckbox")) + ")")

BIT_YES_NO_SQL = " UNION ALL ".join(
    _bit_rows(t, src, f, "yn") for t, src, f in [
        ("dataLPI", "lpi_points", "ChkboxTop"), ("dataLPI", "lpi_points", "ShowCheckbox"),
        ("dataSoilStability", "soil_stability", "Hydro")])

STAMP_PROJECT_KEY_SQL = f"""
SELECT packet_id, any_value(pk.project_key) AS project_key, count(*) AS rows,
       count(*) FILTER (WHERE ProjectKey IS DISTINCT FROM pk.project_key) AS rows_changed
FROM lpi_points LEFT JOIN ({PROJECT_KEYS}) pk USING (packet_id)
GROUP BY packet_id
"""

STAMP_LOAD_TIME_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, 1::BIGINT AS distinct_stamps, "
    f"date_trunc('second', TIMESTAMP '{DEFAULT_LOADED_AT}') AS stamp FROM {src}"
    for t, src in SURVEY_TABLES.items())
