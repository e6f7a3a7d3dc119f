"""Plots over the years: revisits, and how indicators changed between them.

A ``PrimaryKey`` is the plot's 15 digits and the date of a visit.  Rows with any other key
cannot be placed and do not count.  One plot may be delivered by every packet; visits are
numbered on distinct dates, of which a plot has few however many packets deliver them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sagebrush.plans.checks import _loaded_sql
from sagebrush.plans.cleaning import ASSEMBLE_INDICATORS_SQL
from sagebrush.plans.load import SurveyLoad
from sagebrush.plans.params import DEFAULT_LOADED_ON
from sagebrush.zone import RawZone

VISIT_KEY = r"\A([0-9]{15})([0-9]{4}-[0-9]{2}-[0-9]{2})\z"
INDICATORS = ("BareSoilCover", "TotalFoliarCover", "GapCover_200_plus", "Hgt_Woody_Avg", "Hgt_Herbaceous_Avg",
              "SpeciesRichness")


def visit(key: Column) -> tuple[Column, Column]:
    """The plot and the visit date in a key; both null if it is no such key."""
    date = F.when(key.rlike(VISIT_KEY), F.try_to_date(F.substring(key, 16, 10), "yyyy-MM-dd"))
    return F.when(date.isNotNull(), F.substring(key, 1, 15)), date


def visits_of(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """``plot``, ``visit_date`` and ``columns`` of the rows whose key tells a visit."""
    plot, date = visit(F.col("PrimaryKey"))
    return rows.select(plot.alias("plot"), date.alias("visit_date"), *columns).where(F.col("visit_date").isNotNull())


def plot_revisits(spark: SparkSession, root: str) -> DataFrame:
    """Plots visited in more than one year, with each visit's number and packets."""
    zone = RawZone(spark, root)
    visits = (visits_of(zone.survey("dataHeader"), "packet_id")
              .union(visits_of(zone.table("plot_followups"), "packet_id")).distinct())
    dates = visits.select("plot", "visit_date").distinct()
    of_plot = Window.partitionBy("plot")
    numbered = dates.select(
        "plot", "visit_date", F.row_number().over(of_plot.orderBy("visit_date")).alias("visit_no"),
        F.size(F.collect_set(F.year("visit_date")).over(of_plot)).alias("years")).where("years > 1")
    return visits.join(numbered, ["plot", "visit_date"]).select("plot", "visit_date", "packet_id", "visit_no", "years")


def plot_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each indicator's first and last value on the plots that have it in several years.

    A value is the mean over all rows of a plot and date, whichever packets delivered them.
    """
    zone = RawZone(spark, root)
    followups = zone.table("plot_followups").distinct()
    loaded = SurveyLoad(zone, DEFAULT_LOADED_ON).loaded("geoIndicators")
    rows = visits_of(loaded, *INDICATORS).union(visits_of(followups, *INDICATORS))
    cells = F.array(*[F.struct(F.lit(name).alias("indicator"), F.col(name).cast("double").alias("value"))
                      for name in INDICATORS])
    values = (rows.select("plot", "visit_date", F.inline(cells))
              .where(F.col("value").isNotNull() & ~F.isnan("value"))
              .groupBy("plot", "indicator", "visit_date").agg(F.avg("value").alias("value")))
    trends = values.groupBy("plot", "indicator").agg(
        F.count(F.lit(1)).alias("visits"), F.min("visit_date").alias("first_date"), F.max("visit_date").alias("last_date"),
        F.min_by("value", "visit_date").alias("first_value"), F.max_by("value", "visit_date").alias("last_value"))
    return (trends.where(F.year("first_date") < F.year("last_date"))
            .withColumn("change", F.col("last_value") - F.col("first_value")))


# Reference SQL (DuckDB) over the raw-zone tables, used to test the jobs above.

_VISIT_SQL = """regexp_extract(PrimaryKey, '^[0-9]{15}') AS plot,
    CAST(try_strptime(substr(PrimaryKey, 16), '%Y-%m-%d') AS DATE) AS visit_date"""
_IS_VISIT_SQL = """regexp_full_match(PrimaryKey, '[0-9]{15}[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(substr(PrimaryKey, 16), '%Y-%m-%d') IS NOT NULL"""

PLOT_REVISITS_SQL = f"""
WITH v AS (SELECT DISTINCT {_VISIT_SQL}, packet_id
           FROM (SELECT packet_id, PrimaryKey FROM plot_headers UNION ALL SELECT packet_id, PrimaryKey FROM plot_followups)
           WHERE {_IS_VISIT_SQL}),
y AS (SELECT plot, count(DISTINCT year(visit_date)) AS years FROM v GROUP BY plot HAVING years > 1)
SELECT plot, visit_date, packet_id,
       CAST(dense_rank() OVER (PARTITION BY plot ORDER BY visit_date) AS INTEGER) AS visit_no, CAST(years AS INTEGER) AS years
FROM v JOIN y USING (plot)
"""

_TREND_ROWS = " UNION ALL ".join(
    f"SELECT plot, visit_date, '{name}' AS indicator, avg({name}) FILTER (WHERE NOT isnan({name}::DOUBLE)) AS value "
    "FROM r GROUP BY plot, visit_date" for name in INDICATORS)
PLOT_TRENDS_SQL = f"""
WITH r AS (SELECT {_VISIT_SQL}, {', '.join(INDICATORS)}
           FROM (SELECT PrimaryKey, {', '.join(INDICATORS)} FROM ({_loaded_sql(ASSEMBLE_INDICATORS_SQL)})
                 UNION ALL SELECT PrimaryKey, {', '.join(INDICATORS)} FROM (SELECT DISTINCT * FROM plot_followups))
           WHERE {_IS_VISIT_SQL}),
v AS (SELECT * FROM ({_TREND_ROWS}) WHERE value IS NOT NULL)
SELECT plot, indicator, count(*) AS visits, min(visit_date) AS first_date, max(visit_date) AS last_date,
       arg_min(value, visit_date) AS first_value, arg_max(value, visit_date) AS last_value,
       arg_max(value, visit_date) - arg_min(value, visit_date) AS change
FROM v GROUP BY plot, indicator HAVING count(DISTINCT year(visit_date)) > 1
"""
