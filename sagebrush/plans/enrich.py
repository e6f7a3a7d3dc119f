"""Spatial enrichment of plots: polygon layers and the land-cover raster.

Each indicator plot takes its point from the same packet's header rows with
that key (the smallest non-null point by longitude, then latitude, when the
rows differ).  The land-resource area, ecoregion and state strictly
containing the point are attached (lowest ``polygon_id`` when polygons
overlap), and the land-cover class of the raster pixel under it is saved as
``modis_values``.  No plot rows are collected to the driver: every step is a
join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sagebrush.operators import spatial as S
from sagebrush.operators.integrity import bound_limits, check_bounds as bounds_of
from sagebrush.plans.load import SurveyLoad
from sagebrush.plans.params import DEFAULT_LOADED_ON
from sagebrush.session import scratch_path
from sagebrush.sources.tables import path_exists
from sagebrush.zone import RawZone

#: Layer label, attributes taken from it, and their names on the plot.
LAYER_ATTRIBUTES = {
    "mlra": (["mlra_name", "mlrarsym"], {}),
    "ecoregion": (["na_l1name", "na_l2name", "us_l3name", "us_l4name"], {}),
    "state": (["stusps"], {"stusps": "State"}),
}

#: Declared widths of the enrichment columns of the indicator table.
ENRICHMENT_WIDTHS = {
    "mlra_name": 200, "mlrarsym": 4,
    "na_l1name": 100, "na_l2name": 100, "us_l3name": 100, "us_l4name": 100,
}

#: Georeference of the land-cover raster: top-left corner (-125, 49),
#: 0.05-degree square pixels, 480 columns by 360 rows.
LANDCOVER_GRID = S.RasterGrid(x0="-125", y0="49", pixel="0.05", cols=480, rows=360)


def plot_points(headers: DataFrame) -> DataFrame:
    """``(packet_id, PrimaryKey, x, y)``: one point per packet and key."""
    has_point = (F.col("PrimaryKey").isNotNull() & F.col("Longitude_NAD83").isNotNull()
                 & F.col("Latitude_NAD83").isNotNull())
    return (headers.where(has_point).groupBy("packet_id", "PrimaryKey")
            .agg(F.min(F.struct(F.col("Longitude_NAD83").alias("x"),
                                F.col("Latitude_NAD83").alias("y"))).alias("p"))
            .select("packet_id", "PrimaryKey", "p.x", "p.y"))


def indicator_plots(zone: RawZone) -> DataFrame:
    """Distinct ``(packet_id, PrimaryKey)`` of indicator rows, with their point."""
    plots = (zone.survey("geoIndicators").where(F.col("PrimaryKey").isNotNull())
             .select("packet_id", "PrimaryKey").distinct())
    return plots.join(plot_points(zone.survey("dataHeader")), ["packet_id", "PrimaryKey"], "left")


def _layers(zone: RawZone, labels):
    return [(zone.layer(label), *LAYER_ATTRIBUTES[label]) for label in labels]


def enrich_layer(spark: SparkSession, root: str, label: str) -> DataFrame:
    zone = RawZone(spark, root)
    attrs, renames = LAYER_ATTRIBUTES[label]
    out = S.enrich_points(indicator_plots(zone), _layers(zone, [label]))
    return out.select("packet_id", "PrimaryKey", *[renames.get(a, a) for a in attrs])


def enrich_mlra(spark: SparkSession, root: str) -> DataFrame:
    """Land-resource area name and symbol of each indicator plot."""
    return enrich_layer(spark, root, "mlra")


def enrich_ecoregion(spark: SparkSession, root: str) -> DataFrame:
    """The four ecoregion level names of each indicator plot."""
    return enrich_layer(spark, root, "ecoregion")


def enrich_state(spark: SparkSession, root: str) -> DataFrame:
    """State code of each indicator plot."""
    return enrich_layer(spark, root, "state")


def point_in_polygon(spark: SparkSession, root: str) -> DataFrame:
    """Every polygon of the three layers strictly containing each plot point."""
    zone = RawZone(spark, root)
    h = zone.survey("dataHeader")
    points = (h.where(F.col("PrimaryKey").isNotNull() & F.col("Longitude_NAD83").isNotNull()
                      & F.col("Latitude_NAD83").isNotNull())
              .select("PrimaryKey", F.col("Longitude_NAD83").alias("x"),
                      F.col("Latitude_NAD83").alias("y")).distinct())
    parts = []
    for label in ("state", "mlra", "ecoregion"):
        hits = S.containing_polygons(points, zone.layer(label))
        parts.append(points.join(hits, ["x", "y"])
                     .select("PrimaryKey", "x", "y", F.lit(label).alias("layer"), "polygon_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def raster_sample(spark: SparkSession, root: str) -> DataFrame:
    """Land-cover raster value under each indicator plot's point."""
    zone = RawZone(spark, root)
    sampled = S.sample_raster(indicator_plots(zone), zone.table("landcover_pixels"), LANDCOVER_GRID)
    return sampled.select("packet_id", "PrimaryKey", "row", "col", "modis_val")


def landcover_classes(sampled: DataFrame, classes: DataFrame) -> DataFrame:
    """``(PrimaryKey, Name)`` for sampled plots whose value has a class."""
    return (sampled.join(classes, sampled["modis_val"] == classes["Value"])
            .select("PrimaryKey", "Name"))


def landcover_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Land-cover class name of each sampled plot that has one."""
    return landcover_classes(raster_sample(spark, root),
                             RawZone(spark, root).table("landcover_classes"))


def save_new_table(df: DataFrame, path: str) -> bool:
    """Save ``df`` at ``path``; return False, changing nothing, if it exists."""
    try:
        df.write.mode("errorifexists").parquet(path)
    except AnalysisException:
        return False
    return True


def save_modis_values(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save ``modis_values`` as a new table, then try again under the same
    name (which fails and changes nothing); return the saved table."""
    path = path or scratch_path(spark, "modis_values")
    derived = landcover_lookup(spark, root)
    first = save_new_table(derived, path)
    second = save_new_table(derived, path)
    if not first or second:
        raise RuntimeError("saving a new table must succeed once and then fail")
    return spark.read.parquet(path)


def write_new_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as the next version ``<table_root>/v=<n>`` of a table and
    return its path; earlier versions are never touched."""
    spark = df.sparkSession
    n = 1
    while path_exists(spark, f"{table_root}/v={n}"):
        n += 1
    path = f"{table_root}/v={n}"
    df.write.mode("errorifexists").parquet(path)
    return path


def update_from(target: DataFrame, source: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Add ``column`` to ``target`` from ``source`` (largest non-null value per
    key); unmatched rows get null, all target rows are kept."""
    values = (source.where(F.col(keys[-1]).isNotNull())
              .groupBy(*keys).agg(F.max(column).alias(column)))
    return target.join(values, keys, "left")


def update_elevation(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Indicator rows with the plot's elevation added, stored as a new version."""
    zone = RawZone(spark, root)
    updated = update_from(zone.survey("geoIndicators"), zone.survey("dataHeader"),
                          ["packet_id", "PrimaryKey"], "Elevation")
    path = write_new_version(updated, table_root or scratch_path(spark, "geoIndicators"))
    return spark.read.parquet(path)


def enrich_loaded_indicators(load: SurveyLoad) -> DataFrame:
    """Loaded indicator rows with the three layers' attributes."""
    zone = load.zone
    rows = load.loaded("geoIndicators")
    points = plot_points(zone.survey("dataHeader"))
    located = rows.join(points, ["packet_id", "PrimaryKey"], "left")
    enriched = S.enrich_points(located, _layers(zone, ["mlra", "ecoregion", "state"]))
    cols = [c for c in rows.columns if c != "DateLoadedInDb"]
    extra = [n for label in ("mlra", "ecoregion", "state")
             for n in [LAYER_ATTRIBUTES[label][1].get(a, a) for a in LAYER_ATTRIBUTES[label][0]]]
    return enriched.select(*cols, *extra)


def enrich_indicators(spark: SparkSession, root: str, loaded_on: dt.date = DEFAULT_LOADED_ON,
                      target: str | None = None) -> DataFrame:
    """Enrich the loaded indicator rows, store them as a new version of
    ``geoIndicators`` and save each plot's land-cover class as a new
    ``modis_values`` table.  Returns the stored indicator version."""
    load = SurveyLoad(RawZone(spark, root), loaded_on)
    target = target or scratch_path(spark, "enrich")
    if path_exists(spark, f"{target}/modis_values"):
        raise RuntimeError(f"{target}/modis_values already exists")
    enriched = enrich_loaded_indicators(load)
    path = write_new_version(enriched, f"{target}/geoIndicators")
    stored = spark.read.parquet(path)
    plots = stored.select("packet_id", "PrimaryKey").distinct().join(
        plot_points(load.zone.survey("dataHeader")), ["packet_id", "PrimaryKey"], "left")
    sampled = S.sample_raster(plots, load.zone.table("landcover_pixels"), LANDCOVER_GRID)
    save_new_table(landcover_classes(sampled, load.zone.table("landcover_classes")), f"{target}/modis_values")
    return stored


def check_bounds(spark: SparkSession, root: str, loaded_on: dt.date = DEFAULT_LOADED_ON) -> DataFrame:
    """Values beyond their declared width or integer range in the loaded
    tables, the enrichment columns included."""
    load = SurveyLoad(RawZone(spark, root), loaded_on)
    tables = {}
    for table in ("dataHeader", "dataLPI", "dataSoilStability"):
        tables[table] = (load.assembled(table).clean, bound_limits(load.specs[table]))
    limits = bound_limits(load.specs["geoIndicators"]) + [
        (c, "width", n, None) for c, n in ENRICHMENT_WIDTHS.items()]
    tables["geoIndicators"] = (enrich_loaded_indicators(load), limits)
    return bounds_of(tables)


# Reference SQL (DuckDB) over the raw-zone tables, used to test the jobs above.
# Containment is tested by brute force: every point against every edge of
# every polygon of a layer, with the same even-odd and boundary rules.

def _edges_sql(layer: str) -> str:
    return f"""SELECT polygon_id, ring[i].x AS x1, ring[i].y AS y1,
                      ring[i % len(ring) + 1].x AS x2, ring[i % len(ring) + 1].y AS y2
               FROM (SELECT polygon_id, ring, generate_subscripts(ring, 1) AS i
                     FROM (SELECT polygon_id, unnest(rings) AS ring FROM {layer}))"""


def _inside_sql(points: str, layer: str) -> str:
    cross = "((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1))"
    return f"""SELECT p.x, p.y, e.polygon_id FROM (SELECT DISTINCT x, y FROM ({points})) p, ({_edges_sql(layer)}) e
        GROUP BY p.x, p.y, e.polygon_id
        HAVING sum(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y) AND {cross} <> 0
                        AND ({cross} > 0) = (e.y2 > e.y1) THEN 1 ELSE 0 END) % 2 = 1
           AND NOT bool_or({cross} = 0 AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                           AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))"""


_HEADER_POINTS_SQL = """SELECT DISTINCT PrimaryKey, Longitude_NAD83 AS x, Latitude_NAD83 AS y FROM plot_headers
    WHERE PrimaryKey IS NOT NULL AND Longitude_NAD83 IS NOT NULL AND Latitude_NAD83 IS NOT NULL"""

POINT_IN_POLYGON_SQL = " UNION ALL ".join(
    f"""SELECT p.PrimaryKey, p.x, p.y, '{label}' AS layer, i.polygon_id
        FROM ({_HEADER_POINTS_SQL}) p JOIN ({_inside_sql(_HEADER_POINTS_SQL, table)}) i USING (x, y)"""
    for label, table in [("state", "state_areas"), ("mlra", "mlra_areas"), ("ecoregion", "eco_regions")])

_PLOT_POINTS_SQL = """SELECT packet_id, PrimaryKey, min({'x': Longitude_NAD83, 'y': Latitude_NAD83}) AS p
    FROM plot_headers WHERE PrimaryKey IS NOT NULL AND Longitude_NAD83 IS NOT NULL AND Latitude_NAD83 IS NOT NULL
    GROUP BY packet_id, PrimaryKey"""

_PLOTS_SQL = f"""SELECT i.packet_id, i.PrimaryKey, pp.p.x AS x, pp.p.y AS y
    FROM (SELECT DISTINCT packet_id, PrimaryKey FROM indicator_rows WHERE PrimaryKey IS NOT NULL) i
    LEFT JOIN ({_PLOT_POINTS_SQL}) pp USING (packet_id, PrimaryKey)"""


def _first_sql(points: str, table: str, attrs: list[str]) -> str:
    cols = ", ".join(f"l.{a}" for a in attrs)
    return f"""SELECT f.x, f.y, {cols} FROM (SELECT x, y, min(polygon_id) AS polygon_id
               FROM ({_inside_sql(points, table)}) GROUP BY x, y) f JOIN {table} l USING (polygon_id)"""


def _enrich_sql(table: str, attrs: list[str], names: list[str]) -> str:
    cols = ", ".join(f"f.{a} AS {n}" for a, n in zip(attrs, names))
    return f"""SELECT p.packet_id, p.PrimaryKey, {cols} FROM ({_PLOTS_SQL}) p
               LEFT JOIN ({_first_sql(_PLOTS_SQL, table, attrs)}) f ON p.x = f.x AND p.y = f.y"""


ENRICH_MLRA_SQL = _enrich_sql("mlra_areas", ["mlra_name", "mlrarsym"], ["mlra_name", "mlrarsym"])
ENRICH_ECOREGION_SQL = _enrich_sql("eco_regions", *[["na_l1name", "na_l2name", "us_l3name", "us_l4name"]] * 2)
ENRICH_STATE_SQL = _enrich_sql("state_areas", ["stusps"], ["State"])


def _raster_sql(plots: str) -> str:
    xd = "CAST(CAST(x AS VARCHAR) AS DECIMAL(38,18))"
    yd = "CAST(CAST(y AS VARCHAR) AS DECIMAL(38,18))"
    return f"""WITH p AS (SELECT *, CAST(floor(({xd} + 125) * 20) AS BIGINT) AS c0,
                                    CAST(floor((49 - {yd}) * 20) AS BIGINT) AS r0 FROM ({plots})),
               q AS (SELECT *, CASE WHEN c0 BETWEEN 0 AND 479 AND r0 BETWEEN 0 AND 359 THEN CAST(r0 AS INTEGER) END AS "row",
                               CASE WHEN c0 BETWEEN 0 AND 479 AND r0 BETWEEN 0 AND 359 THEN CAST(c0 AS INTEGER) END AS col
                     FROM p)
               SELECT q.packet_id, q.PrimaryKey, q."row", q.col, px.value AS modis_val
               FROM q LEFT JOIN landcover_pixels px ON px."row" = q."row" AND px.col = q.col"""


RASTER_SAMPLE_SQL = _raster_sql(_PLOTS_SQL)

LANDCOVER_LOOKUP_SQL = f"""SELECT s.PrimaryKey, c.Name FROM ({RASTER_SAMPLE_SQL}) s
    JOIN landcover_classes c ON s.modis_val = c.Value"""

UPDATE_FROM_SQL = """SELECT i.*, e.Elevation FROM indicator_rows i LEFT JOIN
    (SELECT packet_id, PrimaryKey, max(Elevation) AS Elevation FROM plot_headers
     WHERE PrimaryKey IS NOT NULL GROUP BY ALL) e USING (packet_id, PrimaryKey)"""


def _enrich_indicators_sql() -> str:
    from sagebrush.plans.checks import _loaded_sql
    from sagebrush.plans.cleaning import ASSEMBLE_INDICATORS_SQL
    rows = f"""SELECT r.* EXCLUDE (DateLoadedInDb), pp.p.x AS x, pp.p.y AS y
               FROM ({_loaded_sql(ASSEMBLE_INDICATORS_SQL)}) r
               LEFT JOIN ({_PLOT_POINTS_SQL}) pp USING (packet_id, PrimaryKey)"""
    layers = [("mlra_areas", ["mlra_name", "mlrarsym"], ["mlra_name", "mlrarsym"]),
              ("eco_regions", ["na_l1name", "na_l2name", "us_l3name", "us_l4name"],
               ["na_l1name", "na_l2name", "us_l3name", "us_l4name"]),
              ("state_areas", ["stusps"], ["State"])]
    sel = ", ".join(f"f{k}.{a} AS {n}" for k, (_, attrs, names) in enumerate(layers)
                    for a, n in zip(attrs, names))
    joins = " ".join(f"LEFT JOIN ({_first_sql(rows, t, attrs)}) f{k} ON r.x = f{k}.x AND r.y = f{k}.y"
                     for k, (t, attrs, _) in enumerate(layers))
    return f"SELECT r.* EXCLUDE (x, y), {sel} FROM ({rows}) r {joins}"


ENRICH_INDICATORS_SQL = _enrich_indicators_sql()


def _check_bounds_sql() -> str:
    from sagebrush.plans.cleaning import (ASSEMBLE_HEADERS_SQL, ASSEMBLE_LPI_SQL,
                                          ASSEMBLE_SOIL_STABILITY_SQL)
    from sagebrush.plans.dictionary_jobs import DICTIONARY_FIELDS_SQL

    def cells(name: str, sql: str, exclude: str) -> str:
        return f"""SELECT '{name}' AS table_name, field, val FROM (UNPIVOT (
                     SELECT COLUMNS(* EXCLUDE ({exclude}))::VARCHAR FROM ({sql}))
                   ON COLUMNS(*) INTO NAME field VALUE val)"""

    widths = ", ".join(f"('{c}', {n})" for c, n in ENRICHMENT_WIDTHS.items())
    return f"""
    WITH d AS (SELECT "Table", Field, lower(DataType) AS dt, Length FROM ({DICTIONARY_FIELDS_SQL})
               WHERE Version = '2023.1'),
    limits AS (
      SELECT "Table" AS table_name, Field AS field, 'width' AS kind, Length AS lim, NULL::BIGINT AS lo
      FROM d WHERE Length IS NOT NULL AND dt IN ('text', 'varchar')
      UNION ALL SELECT "Table", Field, 'range', 32767, -32768 FROM d WHERE dt = 'smallint'
      UNION ALL SELECT "Table", Field, 'range', 2147483647, -2147483648 FROM d WHERE dt = 'integer'
      UNION ALL SELECT 'geoIndicators', c, 'width', n, NULL FROM (VALUES {widths}) v(c, n)),
    cells AS (
      {cells('dataHeader', ASSEMBLE_HEADERS_SQL, 'packet_id, point')} UNION ALL
      {cells('dataLPI', ASSEMBLE_LPI_SQL, 'packet_id')} UNION ALL
      {cells('dataSoilStability', ASSEMBLE_SOIL_STABILITY_SQL, 'packet_id')} UNION ALL
      {cells('geoIndicators', ENRICH_INDICATORS_SQL, 'packet_id')})
    SELECT table_name, field, CAST(lim AS BIGINT) AS "limit", count(*) AS violations
    FROM cells JOIN limits USING (table_name, field)
    WHERE val IS NOT NULL AND ((kind = 'width' AND length(val) > lim)
          OR (kind = 'range' AND (CAST(val AS BIGINT) > lim OR CAST(val AS BIGINT) < lo)))
    GROUP BY ALL"""


CHECK_BOUNDS_SQL = _check_bounds_sql()


#: Indicators averaged per area in the summary.
SUMMARY_INDICATORS = ("BareSoilCover", "TotalFoliarCover", "GapCover_200_plus",
                      "Hgt_Woody_Avg", "Hgt_Herbaceous_Avg", "SpeciesRichness")


def indicator_summary_by_area(spark: SparkSession, root: str,
                              loaded_on: dt.date = DEFAULT_LOADED_ON) -> DataFrame:
    """Per land-resource area and state of the loaded indicator rows: the
    number of rows and distinct plots, and the mean of each indicator (nulls
    ignored).  Rows outside every area or state form their own null group."""
    load = SurveyLoad(RawZone(spark, root), loaded_on)
    enriched = enrich_loaded_indicators(load)
    return enriched.groupBy("mlrarsym", "mlra_name", "State").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("PrimaryKey").alias("plots"),
        *[F.avg(c).alias(f"mean_{c}") for c in SUMMARY_INDICATORS])


INDICATOR_SUMMARY_BY_AREA_SQL = f"""
SELECT mlrarsym, mlra_name, State, count(*) AS rows, count(DISTINCT PrimaryKey) AS plots,
       {', '.join(f'avg({c}) AS mean_{c}' for c in SUMMARY_INDICATORS)}
FROM ({ENRICH_INDICATORS_SQL}) GROUP BY mlrarsym, mlra_name, State
"""
