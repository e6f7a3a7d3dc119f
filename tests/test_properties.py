"""Property tests: the grid join equals a brute-force test, and load counts
add up."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sagebrush.operators.spatial import containing_polygons
from sagebrush.plans.load import SurveyLoad
from sagebrush.zone import RawZone

# Coordinates on a half-unit lattice, so points often fall exactly on edges
# and vertices.
coord = st.integers(min_value=-8, max_value=8).map(lambda v: v / 2)
ring = st.lists(st.tuples(coord, coord), min_size=3, max_size=7)
polygon = st.lists(ring, min_size=1, max_size=2)


def brute_force(points, polygons):
    found = set()
    for x, y in points:
        for pid, rings in polygons:
            crossings, on_edge = 0, False
            for r in rings:
                closed = r + [r[0]]
                for (x1, y1), (x2, y2) in zip(closed, closed[1:]):
                    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                    if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                        on_edge = True
                    if (y1 > y) != (y2 > y) and cross != 0 and (cross > 0) == (y2 > y1):
                        crossings += 1
            if crossings % 2 == 1 and not on_edge:
                found.add((x, y, pid))
    return found


@settings(max_examples=8, deadline=None)
@given(polygons=st.lists(polygon, min_size=1, max_size=3),
       points=st.lists(st.tuples(coord, coord), min_size=1, max_size=25),
       cell=st.sampled_from([0.25, 1.0, 3.0]))
def test_grid_join_equals_brute_force(spark, polygons, points, cell):
    rows = [(i, [[{"x": x, "y": y} for x, y in r] for r in rings]) for i, rings in enumerate(polygons)]
    layer = spark.createDataFrame(rows, "polygon_id bigint, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame(points, "x double, y double")
    got = {(r.x, r.y, r.polygon_id) for r in containing_polygons(pts, layer, cell).collect()}
    expected = brute_force(set(points), [(i, [list(r) for r in rings]) for i, rings in enumerate(polygons)])
    assert got == expected


def test_load_counts_add_up(spark, odd):
    report = SurveyLoad(RawZone(spark, odd), dt.date(2024, 1, 1)).full_report()
    bad = report.where(F.col("rows_read") != F.col("rows_rejected") + F.col("rows_duplicate")
                       + F.col("rows_orphan") + F.col("rows_loaded"))
    assert bad.count() == 0
    raw = sum(RawZone(spark, odd).survey(t).count() for t in
              ("dataHeader", "dataLPI", "dataSoilStability", "geoIndicators"))
    assert report.agg(F.sum("rows_read")).first()[0] == raw
