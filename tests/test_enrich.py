import pytest

from sagebrush.plans import enrich as E
from tests.compare import assert_same, duckdb_rows

CASES = [
    ("point_in_polygon", E.point_in_polygon, E.POINT_IN_POLYGON_SQL),
    ("enrich_mlra", E.enrich_mlra, E.ENRICH_MLRA_SQL),
    ("enrich_ecoregion", E.enrich_ecoregion, E.ENRICH_ECOREGION_SQL),
    ("enrich_state", E.enrich_state, E.ENRICH_STATE_SQL),
    ("raster_sample", E.raster_sample, E.RASTER_SAMPLE_SQL),
    ("landcover_lookup", E.landcover_lookup, E.LANDCOVER_LOOKUP_SQL),
    ("save_new_table", E.save_modis_values, E.LANDCOVER_LOOKUP_SQL),
    ("update_from", E.update_elevation, E.UPDATE_FROM_SQL),
    ("enrich_indicators", E.enrich_indicators, E.ENRICH_INDICATORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_boundary_hole_and_overlap(spark):
    """Hand-built square with a hole and an overlapping square: points on an
    edge, on a vertex, in the hole, outside, and inside both."""
    from sagebrush.operators.spatial import containing_polygons
    sq = lambda x0, y0, s: [{"x": x0, "y": y0}, {"x": x0 + s, "y": y0},
                            {"x": x0 + s, "y": y0 + s}, {"x": x0, "y": y0 + s}, {"x": x0, "y": y0}]
    layer = spark.createDataFrame(
        [(1, [sq(0.0, 0.0, 4.0), sq(1.0, 1.0, 1.0)]), (2, [sq(3.0, 3.0, 2.0)])],
        "polygon_id bigint, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame(
        [(0.5, 0.5), (4.0, 2.0), (0.0, 0.0), (1.5, 1.5), (9.0, 9.0), (3.5, 3.5), (2.0, 1.0),
         (None, 1.0)], "x double, y double")
    got = sorted((r.x, r.y, r.polygon_id) for r in containing_polygons(pts, layer, cell=0.5).collect())
    assert got == [(0.5, 0.5, 1), (3.5, 3.5, 1), (3.5, 3.5, 2)]


def test_second_save_fails_and_changes_nothing(spark, sf001, scratch):
    from sagebrush.plans.enrich import landcover_lookup, save_new_table
    df = landcover_lookup(spark, sf001)
    path = f"{scratch}/modis_values"
    assert save_new_table(df, path)
    n = spark.read.parquet(path).count()
    assert not save_new_table(df.limit(1), path)
    assert spark.read.parquet(path).count() == n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_added_domain_queries(spark, request, which):
    from sagebrush.plans.manifest_jobs import PACKET_LOAD_LATENCY_SQL, packet_load_latency
    root = request.getfixturevalue(which)
    assert_same(packet_load_latency(spark, root), root, PACKET_LOAD_LATENCY_SQL)
    got = {(r.mlrarsym, r.State): r for r in E.indicator_summary_by_area(spark, root).collect()}
    _, rows = duckdb_rows(root, E.INDICATOR_SUMMARY_BY_AREA_SQL)
    assert len(got) == len(rows)
    for r in rows:
        g = got[(r[0], r[2])]
        assert (g.rows, g.plots) == (r[3], r[4])
        for a, b in zip(list(g)[5:], r[5:]):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))
