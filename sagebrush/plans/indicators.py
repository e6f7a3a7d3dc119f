"""Plot indicators calculated from raw samples: cover, heights, species, gaps, soil.

Line-point hits and soil samples are taken as loaded: typed, without repeats, and with a
plot of their own packet.  Every line-point row is one point; a plant hit there in several
layers counts once.  Codes compare without outer white space and with a-z as A-Z.

One plot may hold much of all rows, so hits are first summed up per plot and species, or per
place on a line, which Spark does before it shuffles; only these sums are brought together
per plot.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sagebrush.functions.text import OUTER_WS_SQL, strip_unicode
from sagebrush.plans.checks import _loaded_sql
from sagebrush.plans.cleaning import ASSEMBLE_LPI_SQL, ASSEMBLE_SOIL_STABILITY_SQL
from sagebrush.plans.load import SurveyLoad
from sagebrush.plans.params import DEFAULT_LOADED_ON
from sagebrush.zone import RawZone

PLOT = ["packet_id", "PrimaryKey"]
#: Layers of a point in which plants are hit.
PLANT_LAYERS = ("TopCanopy", "Lower1", "Lower2")
NO_PLANT = "NONE"
BARE_SOIL = "S"
#: Ground without canopy over this many metres counts as a gap.
LEAST_GAP = 2.0
#: Vegetation code of a soil sample in the open.
NO_CANOPY = "NC"


def clean_code(c: Column) -> Column:
    """A code without outer white space, a-z written as A-Z."""
    return F.translate(strip_unicode(c), string.ascii_lowercase, string.ascii_uppercase)


def plant_codes(layers: tuple[str, ...] = PLANT_LAYERS) -> Column:
    """The different plants hit at a point."""
    found = F.array(*[clean_code(F.col(c)) for c in layers])
    return F.array_except(found, F.array(F.lit(None).cast("string"), F.lit(""), F.lit(NO_PLANT)))


def loaded_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    return SurveyLoad(RawZone(spark, root), DEFAULT_LOADED_ON).loaded(table)


def species_hits(points: DataFrame) -> DataFrame:
    """Per plot and plant, and for points without plants under a null ``species``: the
    ``hits``, and sums over points.  A point with several plants is summed up under one."""
    rows = points.select(*PLOT, "SoilSurface", "HeightWoody", "HeightHerbaceous",
                         F.posexplode_outer(plant_codes()).alias("place", "species"))
    counted, planted = F.coalesce("place", F.lit(0)) == 0, F.col("species").isNotNull()
    bare = clean_code(F.col("SoilSurface")) == BARE_SOIL
    heights = [total(F.when(counted, F.col(c))).alias(f"{c}_{name}") for c in ("HeightWoody", "HeightHerbaceous")
               for name, total in (("sum", F.sum), ("count", F.count))]
    return rows.groupBy(*PLOT, "species").agg(
        F.count("species").alias("hits"), F.count_if(counted).alias("points"),
        F.count_if(counted & planted).alias("covered"), F.count_if(~planted & bare).alias("bare"), *heights)


def plot_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Each plot's cover, heights and number of species from its line-point hits."""
    points = F.sum("points")
    mean = [(F.sum(f"{c}_sum") / F.nullif(F.sum(f"{c}_count"), F.lit(0))).alias(name) for c, name in
            (("HeightWoody", "Hgt_Woody_Avg"), ("HeightHerbaceous", "Hgt_Herbaceous_Avg"))]
    return species_hits(loaded_rows(spark, root, "dataLPI")).groupBy(*PLOT).agg(
        points.alias("points"), (100 * F.sum("covered") / points).alias("TotalFoliarCover"),
        (100 * F.sum("bare") / points).alias("BareSoilCover"), *mean, F.count("species").alias("SpeciesRichness"))


def species_cover(spark: SparkSession, root: str) -> DataFrame:
    """Each plant's hits on each plot, and their share of all the plot's points."""
    # A plot has a row per plant here, however many points it has.
    points = F.sum("points").over(Window.partitionBy(*PLOT))
    hits = species_hits(loaded_rows(spark, root, "dataLPI")).select(
        *PLOT, "species", "hits", (100 * F.col("hits") / points).alias("cover"))
    return hits.where(F.col("species").isNotNull())


def canopy_gaps(spark: SparkSession, root: str, least_gap: float = LEAST_GAP) -> DataFrame:
    """Each plot's length of lines, the share of it in gaps of at least ``least_gap`` metres,
    and its longest gap.

    Points at one place of a line count as one.  A gap reaches from the last place with canopy
    before it to the next one after it, or to the line's end.
    """
    line = [*PLOT, "LineKey"]
    places = (loaded_rows(spark, root, "dataLPI").where("LineKey is not null and PointLoc is not null")
              .groupBy(*line, F.col("PointLoc").alias("at")).agg(F.bool_or(F.size(plant_codes()) > 0).alias("canopy")))
    along, whole = Window.partitionBy(*line).orderBy("at"), Window.partitionBy(*line)
    canopy_at = F.when(F.col("canopy"), F.col("at"))
    before = F.max(canopy_at).over(along)
    after = F.min(canopy_at).over(along.rowsBetween(0, Window.unboundedFollowing))
    first, last = F.min("at").over(whole), F.max("at").over(whole)
    spans = places.select(*line, "canopy", first.alias("first"), last.alias("last"),
                          (F.coalesce(after, last) - F.coalesce(before, first)).alias("gap"),
                          before.alias("before"))
    gaps = spans.groupBy(*line, "before").agg(
        F.max(F.when(~F.col("canopy"), F.col("gap"))).alias("gap"), F.first("first").alias("first"), F.first("last").alias("last"))
    lines = gaps.groupBy(*line).agg(
        F.first(F.col("last") - F.col("first")).alias("length"), F.max("gap").alias("longest"),
        F.sum(F.when(F.col("gap") >= least_gap, F.col("gap"))).alias("open"))
    length = F.sum("length")
    return lines.where("length > 0").groupBy(*PLOT).agg(
        length.alias("line_length"), (100 * F.coalesce(F.sum("open"), F.lit(0.0)) / length).alias("GapCover_200_plus"),
        F.coalesce(F.max("longest"), F.lit(0.0)).alias("longest_gap"))


def soil_stability_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean stability rating of each plot's soil samples: of all, of those under plants and of
    those in the open."""
    veg = clean_code(F.col("Veg"))
    samples = loaded_rows(spark, root, "dataSoilStability").where(F.col("Rating").between(1, 6))
    return samples.groupBy(*PLOT).agg(
        F.count("Rating").alias("samples"), F.avg("Rating").alias("rating_all"),
        F.avg(F.when((veg != "") & (veg != NO_CANOPY), F.col("Rating"))).alias("rating_protected"),
        F.avg(F.when(veg == NO_CANOPY, F.col("Rating"))).alias("rating_open"))


# Reference SQL (DuckDB) over the raw-zone tables, used to test the jobs above.

def _code_sql(c: str) -> str:
    letters = f"'{string.ascii_lowercase}', '{string.ascii_uppercase}'"
    return f"translate(regexp_replace({c}, {OUTER_WS_SQL}, '', 'g'), {letters})"


_POINTS_SQL = f"""SELECT packet_id, PrimaryKey, LineKey, PointLoc, HeightWoody, HeightHerbaceous,
    {_code_sql('SoilSurface')} AS soil,
    list_distinct(list_filter([{', '.join(map(_code_sql, PLANT_LAYERS))}],
                              lambda c: c IS NOT NULL AND c NOT IN ('', '{NO_PLANT}'))) AS plants
    FROM ({_loaded_sql(ASSEMBLE_LPI_SQL)})"""

PLOT_INDICATORS_SQL = f"""
WITH p AS ({_POINTS_SQL}),
s AS (SELECT packet_id, PrimaryKey, count(DISTINCT plant) AS n
      FROM (SELECT packet_id, PrimaryKey, unnest(plants) AS plant FROM p) GROUP BY ALL)
SELECT packet_id, PrimaryKey, count(*) AS points,
       100.0::DOUBLE * count(*) FILTER (WHERE len(plants) > 0) / count(*) AS TotalFoliarCover,
       100.0::DOUBLE * count(*) FILTER (WHERE len(plants) = 0 AND soil = '{BARE_SOIL}') / count(*) AS BareSoilCover,
       avg(HeightWoody) AS Hgt_Woody_Avg, avg(HeightHerbaceous) AS Hgt_Herbaceous_Avg,
       coalesce(any_value(s.n), 0) AS SpeciesRichness
FROM p LEFT JOIN s USING (packet_id, PrimaryKey) GROUP BY packet_id, PrimaryKey
"""

SPECIES_COVER_SQL = f"""
WITH p AS ({_POINTS_SQL}),
n AS (SELECT packet_id, PrimaryKey, count(*) AS points FROM p GROUP BY ALL),
h AS (SELECT packet_id, PrimaryKey, unnest(plants) AS species FROM p)
SELECT packet_id, PrimaryKey, species, count(*) AS hits, 100.0::DOUBLE * count(*) / any_value(points) AS cover
FROM h JOIN n USING (packet_id, PrimaryKey) GROUP BY packet_id, PrimaryKey, species
"""

CANOPY_GAPS_SQL = f"""
WITH p AS ({_POINTS_SQL}),
places AS (SELECT packet_id, PrimaryKey, LineKey, PointLoc AS loc, bool_or(len(plants) > 0) AS canopy FROM p
           WHERE LineKey IS NOT NULL AND PointLoc IS NOT NULL GROUP BY ALL),
runs AS (SELECT *, count(*) FILTER (WHERE canopy) OVER (PARTITION BY packet_id, PrimaryKey, LineKey ORDER BY loc) AS run
         FROM places),
ends AS (SELECT packet_id, PrimaryKey, LineKey, run, min(loc) AS start, bool_or(NOT canopy) AS gap,
                coalesce(lead(min(loc)) OVER (PARTITION BY packet_id, PrimaryKey, LineKey ORDER BY run), max(loc)) AS stop,
         FROM runs GROUP BY packet_id, PrimaryKey, LineKey, run),
lines AS (SELECT packet_id, PrimaryKey, LineKey, max(loc) - min(loc) AS length FROM places GROUP BY ALL HAVING count(*) > 1),
open AS (SELECT packet_id, PrimaryKey, sum(stop - start) FILTER (WHERE stop - start >= {LEAST_GAP}) AS total,
                max(stop - start) AS longest
         FROM ends WHERE gap GROUP BY ALL),
plots AS (SELECT packet_id, PrimaryKey, sum(length) AS line_length FROM lines GROUP BY ALL)
SELECT packet_id, PrimaryKey, line_length, 100.0::DOUBLE * coalesce(total, 0) / line_length AS GapCover_200_plus,
       coalesce(longest, 0) AS longest_gap
FROM plots LEFT JOIN open USING (packet_id, PrimaryKey)
"""

_VEG = _code_sql("Veg")
SOIL_STABILITY_RATINGS_SQL = f"""
SELECT packet_id, PrimaryKey, count(*) AS samples, avg(Rating) AS rating_all,
       avg(Rating) FILTER (WHERE {_VEG} NOT IN ('', '{NO_CANOPY}')) AS rating_protected,
       avg(Rating) FILTER (WHERE {_VEG} = '{NO_CANOPY}') AS rating_open
FROM ({_loaded_sql(ASSEMBLE_SOIL_STABILITY_SQL)}) WHERE Rating BETWEEN 1 AND 6 GROUP BY packet_id, PrimaryKey
"""
