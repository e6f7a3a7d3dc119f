"""Point-in-polygon, layer enrichment and raster sampling as equi-joins.

Polygons are ``(polygon_id, rings array<array<struct<x,y>>>)``; a point is
inside when it lies on no edge or vertex of any ring and an odd number of
rings enclose it, so holes and multi-part shapes need no special case.
Coordinates are planar.

Spark has no spatial join, and a bare predicate join would be a nested loop.
The join is built from equi-joins on a regular grid:

1. each polygon's bounding box is cut into grid cells; a point has exactly
   one cell, so joining on the cell gives candidate (point, polygon) pairs
   without duplicates;
2. only the polygon's edges that reach the point's grid row (y band) and
   lie at least partly right of the point are attached: a horizontal ray to
   the right crosses no other edge;
3. with ``cross = (x2-x1)*(y-y1) - (y2-y1)*(x-x1)`` an edge is crossed when
   ``(y1>y) != (y2>y)`` and ``(cross>0) = (y2>y1)``; a point with
   ``cross = 0`` inside an edge's bounding box is on the boundary;
4. pairs are aggregated per point and polygon: odd crossings and no boundary
   contact mean inside.

The polygon side (cells, band edges) is written once, so Spark picks the joins
by its real size.  The geometry test runs once per distinct coordinate pair, so
repeated plots cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagebrush.session import materialize

#: Grid cell size in coordinate units (degrees).
DEFAULT_CELL = 0.25


def polygon_edges(layer: DataFrame, id_col: str = "polygon_id") -> DataFrame:
    """``(polygon_id, x1, y1, x2, y2)``: every edge of every ring.  A ring's
    last vertex is joined to its first, which adds nothing for closed rings."""
    rings = layer.select(F.col(id_col).alias("polygon_id"), F.explode("rings").alias("ring"))
    edge = F.expr("""explode(transform(sequence(0, size(ring) - 1), i -> named_struct(
        'x1', ring[i].x, 'y1', ring[i].y,
        'x2', ring[(i + 1) % size(ring)].x, 'y2', ring[(i + 1) % size(ring)].y)))""")
    return (rings.where(F.size("ring") > 0)
            .select("polygon_id", edge.alias("e")).select("polygon_id", "e.*"))


def _band(v, cell: float):
    return F.floor(v / F.lit(cell)).cast("bigint")


def polygon_cells(edges: DataFrame, cell: float) -> DataFrame:
    """``(polygon_id, ix, iy)``: grid cells covering each polygon's box."""
    box = edges.groupBy("polygon_id").agg(
        F.min(F.least("x1", "x2")).alias("minx"), F.max(F.greatest("x1", "x2")).alias("maxx"),
        F.min(F.least("y1", "y2")).alias("miny"), F.max(F.greatest("y1", "y2")).alias("maxy"))
    return (box.select("polygon_id",
                       F.explode(F.sequence(_band(F.col("minx"), cell), _band(F.col("maxx"), cell))).alias("ix"),
                       _band(F.col("miny"), cell).alias("iy0"), _band(F.col("maxy"), cell).alias("iy1"))
            .select("polygon_id", "ix", F.explode(F.sequence("iy0", "iy1")).alias("iy")))


def band_edges(edges: DataFrame, cell: float) -> DataFrame:
    """Edges repeated for every grid row (y band) they reach."""
    return edges.select(
        "*", F.explode(F.sequence(_band(F.least("y1", "y2"), cell),
                                  _band(F.greatest("y1", "y2"), cell))).alias("iy"))


@dataclass(frozen=True)
class PreparedLayer:
    """Grid tables of one polygon layer."""

    cells: DataFrame
    edges: DataFrame


def prepare_layer(layer: DataFrame, cell: float = DEFAULT_CELL) -> PreparedLayer:
    """Both tables are written once, so Spark knows their sizes when it picks joins."""
    edges = polygon_edges(layer)
    cells = polygon_cells(edges, cell)
    banded = band_edges(edges, cell)
    return PreparedLayer(materialize(cells, "polygon-cells"),
                         materialize(banded, "polygon-edges"))


def containing_polygons(points: DataFrame, layer: DataFrame | PreparedLayer,
                        cell: float = DEFAULT_CELL) -> DataFrame:
    """``(x, y, polygon_id)`` for every distinct point ``(x, y)`` of ``points``
    (non-null) and every polygon strictly containing it."""
    prepared = layer if isinstance(layer, PreparedLayer) else prepare_layer(layer, cell)
    pts = (points.select("x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull())
           .distinct()
           .withColumn("ix", _band(F.col("x"), cell)).withColumn("iy", _band(F.col("y"), cell)))
    cand = pts.join(prepared.cells, ["ix", "iy"])
    pairs = (cand.join(prepared.edges, ["polygon_id", "iy"])
             .where(F.greatest("x1", "x2") >= F.col("x")))
    x, y = F.col("x"), F.col("y")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    crosses = ((y1 > y) != (y2 > y)) & ((cross > 0) == (y2 > y1)) & (cross != 0)
    on_edge = ((cross == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2))
               & y.between(F.least(y1, y2), F.greatest(y1, y2)))
    tested = pairs.groupBy("x", "y", "polygon_id").agg(
        F.sum(crosses.cast("int")).alias("_crossings"),
        F.bool_or(on_edge).alias("_on_edge"))
    return (tested.where((F.col("_crossings") % 2 == 1) & ~F.col("_on_edge"))
            .select("x", "y", "polygon_id"))


def first_containing(points: DataFrame, layer: DataFrame, attributes: Sequence[str],
                     cell: float = DEFAULT_CELL) -> DataFrame:
    """``(x, y, *attributes)`` of the lowest-id polygon containing each point;
    points inside none are absent."""
    hits = containing_polygons(points, layer, cell)
    lowest = hits.groupBy("x", "y").agg(F.min("polygon_id").alias("polygon_id"))
    attrs = layer.select("polygon_id", *attributes)
    return lowest.join(attrs, "polygon_id").select("x", "y", *attributes)


def enrich_points(points: DataFrame, layers: Sequence[tuple[DataFrame, Sequence[str], dict]],
                  cell: float = DEFAULT_CELL) -> DataFrame:
    """Left-join each point ``(x, y)`` of ``points`` with the attributes of
    the lowest-id containing polygon of every layer.  ``layers`` holds
    ``(layer, attributes, renames)``.  Rows without a match keep nulls."""
    out = points
    for layer, attributes, renames in layers:
        found = first_containing(points, layer, attributes, cell)
        found = found.select("x", "y", *[F.col(a).alias(renames.get(a, a)) for a in attributes])
        out = out.join(found, ["x", "y"], "left")
    return out


@dataclass(frozen=True)
class RasterGrid:
    """North-up raster georeference: top-left corner, pixel size, extent.
    Values are decimal text so cell arithmetic is exact."""

    x0: str
    y0: str
    pixel: str
    cols: int
    rows: int


def pixel_of(x, y, grid: RasterGrid):
    """``(row, col)`` of the pixel under ``(x, y)``, computed in decimal; null
    outside the raster.  A pixel covers ``[x0+w*col, x0+w*(col+1))`` in x and
    ``(y0-w*(row+1), y0-w*row]`` in y."""
    dec = "decimal(28,15)"
    w = F.lit(grid.pixel).cast(dec)

    def whole(distance):
        # A quotient would be rounded first; without the remainder it is exact.
        return F.round((distance - F.pmod(distance, w)) / w).cast("long")

    col = whole(x.cast(dec) - F.lit(grid.x0).cast(dec))
    row = whole(F.lit(grid.y0).cast(dec) - y.cast(dec))
    inside = col.between(0, grid.cols - 1) & row.between(0, grid.rows - 1)
    return (F.when(inside, row).cast("int"), F.when(inside, col).cast("int"))


def sample_raster(points: DataFrame, pixels: DataFrame, grid: RasterGrid,
                  value_name: str = "modis_val") -> DataFrame:
    """Add ``row``, ``col`` and the pixel value under each point ``(x, y)``."""
    row, col = pixel_of(F.col("x"), F.col("y"), grid)
    located = points.withColumn("row", row).withColumn("col", col)
    px = pixels.select("row", "col", F.col("value").alias(value_name))
    return located.join(px, ["row", "col"], "left")
