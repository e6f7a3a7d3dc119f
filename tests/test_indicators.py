"""Indicators and trends against reference SQL, and on a few made-up rows."""

import pytest
from pyspark.sql import functions as F

from sagebrush.plans import indicators, monitoring
from tests.compare import assert_same

JOBS = [(indicators, name) for name in ("plot_indicators", "species_cover", "canopy_gaps", "soil_stability_ratings")]
JOBS += [(monitoring, name) for name in ("plot_revisits", "plot_trends")]


@pytest.mark.parametrize("module, name", JOBS, ids=[name for _, name in JOBS])
def test_equals_reference(spark, odd, module, name):
    assert_same(getattr(module, name)(spark, odd), odd, getattr(module, f"{name.upper()}_SQL"), exact=False)


@pytest.fixture
def zone(spark, sf001, tmp_path):
    """A folder with one plot's points; the dictionary is the usual one."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    spark.read.parquet(f"{sf001}/dictionary_rows.parquet").write.parquet(f"{tmp_path}/dictionary_rows.parquet")
    write("project_sheets", [(1, 1, "p")], "packet_id long, row_no int, project_key string")
    write("plot_headers", [(1, "k")], "packet_id long, PrimaryKey string")
    points = [
        ("k", "l1", "0", "ab", "AB ", None, "S", "1"), ("k", "l1", "1", "None", "", "none", " s", "3"),
        ("k", "l1", "2", None, None, None, "R", None), ("k", "l1", "2.5", "AB", " cd", None, "S", None),
        ("k", "l1", "2.5", "AB", " cd", None, "S", None), ("k", "l1", "6", None, None, None, "S", None),
        ("k", "l2", "5", None, None, None, "S", None), ("other", "l1", "9", "XY", None, None, "S", None),
    ]
    columns = "PrimaryKey LineKey PointLoc TopCanopy Lower1 Lower2 SoilSurface HeightWoody HeightHerbaceous"
    write("lpi_points", [(1, *row, None) for row in points],
          "packet_id long, " + ", ".join(f"{c} string" for c in columns.split()))
    return str(tmp_path)


def test_cover_of_one_plot(spark, zone):
    row = indicators.plot_indicators(spark, zone).first()
    assert tuple(row) == (1, "k", 6, 100 * 2 / 6, 50.0, 2.0, None, 2)
    found = indicators.species_cover(spark, zone).orderBy("species").collect()
    assert [tuple(r)[2:] for r in found] == [("AB", 2, 100 * 2 / 6), ("CD", 1, 100 / 6)]


def test_gaps_of_one_plot(spark, zone):
    # Gaps reach from 0 to 2.5 and from 2.5 to the line's end at 6; a line of one place has no length.
    assert [tuple(r) for r in indicators.canopy_gaps(spark, zone).collect()] == [(1, "k", 6.0, 100.0, 3.5)]


@pytest.mark.parametrize("key, found", [
    ("001234567890123" "2020-02-29", "001234567890123"), ("001234567890123" "2021-02-29", None),
    ("001234567890123" "2020-02-29\n", None), ("001234567890123" "2020-02-29 ", None), ("x", None), (None, None)])
def test_keys_of_visits(spark, key, found):
    plot, date = monitoring.visit(F.col("k"))
    row = spark.createDataFrame([(key,)], "k string").select(plot, date).first()
    assert row[0] == found and (row[1] is None) == (found is None)
