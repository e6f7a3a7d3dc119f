"""Point geometry as a plain struct ``<x double, y double, srid int>``.

Coordinates are planar degrees; NAD83 values are labelled EPSG:4326 without
a datum shift, as the survey loader always has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sagebrush.functions.text import format_double

WGS84 = 4326
POINT_TYPE = "struct<x:double,y:double,srid:int>"

_NUM = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
WKT_POINT_PATTERN = rf"(?i)^\s*POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"


def make_point(x: Column, y: Column, srid: int = WGS84) -> Column:
    """Point from two coordinates; null when either is null."""
    point = F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"),
                     F.lit(srid).cast("int").alias("srid"))
    return F.when(x.isNotNull() & y.isNotNull(), point)


def to_ewkt(point: Column) -> Column:
    """``SRID=4326;POINT(x y)`` with shortest round-trip numbers."""
    return F.when(point.isNotNull(), F.concat(
        F.lit("SRID="), point["srid"].cast("string"), F.lit(";POINT("),
        format_double(point["x"]), F.lit(" "), format_double(point["y"]), F.lit(")")))


def parse_wkt_point(text: Column, srid: int = WGS84) -> tuple[Column, Column]:
    """``(point, rejected)`` for WKT text; only ``POINT (x y)`` is accepted."""
    ok = text.rlike(WKT_POINT_PATTERN)
    x = F.regexp_extract(text, WKT_POINT_PATTERN, 1).try_cast("double")
    y = F.regexp_extract(text, WKT_POINT_PATTERN, 2).try_cast("double")
    point = F.when(ok, make_point(x, y, srid))
    return point, text.isNotNull() & point.isNull()
