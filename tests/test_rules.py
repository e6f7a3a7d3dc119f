"""Cell rules on small hand-built rows, odd values included."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from sagebrush.functions import bits
from sagebrush.functions.casts import cast_cell, to_date
from sagebrush.functions.geometry import make_point, parse_wkt_point, to_ewkt
from sagebrush.functions.text import clean_cell, format_double, na_to_null, strip_control
from sagebrush.operators.assemble import rename_aliases
from sagebrush.operators.integrity import drop_orphans, exclude_keys
from sagebrush.operators.spatial import RasterGrid, pixel_of
from sagebrush.sources.workbook import first_sheet_rows
from pyspark.sql.types import StringType


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_integer_cast(spark):
    df = one_col(spark, ["1", "1.0", "1.5", "", " 7 ", "1e3", "NaN", "0x10", "-2", None, "1d"])
    value, failed = cast_cell(na_to_null(F.col("v")), StringType(), "bigint")
    got = [(r.a, r.b) for r in df.select(value.alias("a"), failed.alias("b")).collect()]
    assert got == [(1, False), (1, False), (None, True), (None, False), (7, False), (1000, False),
                   (None, False), (None, True), (-2, False), (None, False), (None, True)]


def test_double_cast(spark):
    df = one_col(spark, ["39.5", "<1", ".5", "-1e-2", "Infinity", "5."])
    value, failed = cast_cell(F.col("v"), StringType(), "double")
    got = [(r.a, r.b) for r in df.select(value.alias("a"), failed.alias("b")).collect()]
    assert got == [(39.5, False), (None, True), (0.5, False), (-0.01, False), (None, True), (5.0, False)]


def test_dates(spark):
    df = one_col(spark, ["2022-09-16", "9/16/2022", "soon", "2023-02-30", "2022-09-16 13:45:00",
                         " 3/2/2023 ", "NA", "2022-9-16"])
    value, failed = to_date(na_to_null(F.col("v")))
    got = [(r.a, r.b) for r in df.select(value.alias("a"), failed.alias("b")).collect()]
    d = dt.date
    assert got == [(d(2022, 9, 16), False), (d(2022, 9, 16), False), (None, True), (None, True),
                   (d(2022, 9, 16), False), (d(2023, 3, 2), False), (None, False), (None, True)]


@pytest.mark.parametrize("cells,expected", [
    (["TRUE", "FALSE", "0", None], [(1, False), (0, False), (0, False), (None, False)]),
    (["TRUE", "true", "Y"], [(1, False), (None, True), (None, True)]),
    (["Y", "N", "YES", "NO", "0"], [(1, False), (0, False), (1, False), (0, False), (0, False)]),
    (["Y", "N", "10"], [(1, False), (0, False), (None, True)]),
    (["Y", "10", "0"], [(1, False), (0, False), (0, False)]),
    (["1", "0", "2"], [(1, False), (0, False), (None, True)]),
])
def test_bit_rule(spark, cells, expected):
    df = spark.createDataFrame([(1, i, c) for i, c in enumerate(cells)], "packet_id long, i int, v string")
    flagged = df.join(bits.vocabulary_flags(df, ["v"]), "packet_id")
    value, failed = bits.bit_value(na_to_null(F.col("v")), *bits.flag_columns("v"))
    got = [(r.a, r.b) for r in flagged.orderBy("i").select(value.alias("a"), failed.alias("b")).collect()]
    assert got == expected


def test_text_rules(spark):
    df = one_col(spark, ["\tdata Gap ", "double precision", "a\\b\nc\r\td", None, "  "])
    got = df.select(clean_cell(F.col("v")).alias("c"), strip_control(F.col("v")).alias("s")).collect()
    assert [r.c for r in got] == ["dataGap", "double precision", "a\\b\nc\r\td", None, ""]
    assert [r.s for r in got] == ["data Gap ", "double precision", "abcd", None, "  "]


def test_format_double(spark):
    df = spark.createDataFrame([(1240.7,), (-113.21875,), (0.0,), (1e7,), (1e-5,), (None,)], "d double")
    assert [r[0] for r in df.select(format_double(F.col("d"))).collect()] == [
        "1240.7", "-113.21875", "0.0", "10000000.0", "0.00001", None]


def test_points_and_wkt(spark):
    df = spark.createDataFrame([(-113.21875, 40.40625, "POINT (1 2)"), (None, 1.0, "point(1e2 -3.5)"),
                                (0.0, 0.0, "POLYGON ((0 0, 1 0, 1 1, 0 0))")], "x double, y double, w string")
    p = make_point(F.col("x"), F.col("y"))
    g, rej = parse_wkt_point(F.col("w"))
    rows = df.select(to_ewkt(p).alias("e"), g.alias("g"), rej.alias("r")).collect()
    assert [r.e for r in rows] == ["SRID=4326;POINT(-113.21875 40.40625)", None, "SRID=4326;POINT(0.0 0.0)"]
    assert [(r.g.x, r.g.y, r.g.srid) if r.g else None for r in rows] == [(1.0, 2.0, 4326), (100.0, -3.5, 4326), None]
    assert [r.r for r in rows] == [False, False, True]


def test_aliases_are_exact_case(spark):
    df = spark.createDataFrame([(1, "a", "b")], "packet_id long, EcologicalSiteId string, ecologicalsiteid string")
    assert rename_aliases(df).columns == ["packet_id", "EcologicalSiteID", "ecologicalsiteid"]


def test_null_keys_and_exclusion(spark):
    child = spark.createDataFrame([(1, "k1"), (1, None), (1, "k2 "), (2, "k1")], "packet_id long, PrimaryKey string")
    header = spark.createDataFrame([(1, "k1"), (1, None)], "packet_id long, PrimaryKey string")
    assert sorted(drop_orphans(child, header).collect()) == [(1, "k1")]
    assert sorted(drop_orphans(child, header, any_packet=True).collect()) == [(1, "k1"), (2, "k1")]
    with_null = spark.createDataFrame([("k1",), (None,)], "PrimaryKey string")
    without = spark.createDataFrame([("k1",)], "PrimaryKey string")
    assert sorted(exclude_keys(child, with_null).collect(), key=repr) == [(1, "k2 ")]
    assert sorted(exclude_keys(child, without).collect(), key=repr) == sorted([(1, None), (1, "k2 ")], key=repr)
    empty = spark.createDataFrame([], "PrimaryKey string")
    assert exclude_keys(child, empty).count() == 4


def test_workbook_with_shared_strings():
    """A workbook laid out as spreadsheet programs write it: shared strings,
    a gap between cells, a number and a boolean."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="/xl/worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t xml:space="preserve"> a </t></si>'
                   '<si><r><t>b</t></r><r><t>c</t></r></si></sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="B2"><v>50</v></c><c r="C2" t="b"><v>1</v></c></row>'
                   '</sheetData></worksheet>')
    assert first_sheet_rows(buf.getvalue()) == [[" a ", None, "bc"], [None, "50", "TRUE"]]


def test_hot_key_holding_a_third_of_rows(spark):
    """One plot key carries a third of the child rows; orphan filtering and
    key counts stay exact."""
    from sagebrush.operators.integrity import check_primary_key, orphan_keys
    n = 3000
    rows = [(1, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(n)]
    child = spark.createDataFrame(rows, "packet_id long, PrimaryKey string").repartition(9)
    header = spark.createDataFrame([(1, "hot"), (1, "k1"), (2, "hot")], "packet_id long, PrimaryKey string")
    kept = drop_orphans(child, header)
    assert kept.where(F.col("PrimaryKey") == "hot").count() == n // 3
    assert kept.count() == n // 3 + sum(1 for _, k in rows if k == "k1")
    orphans = {(r.PrimaryKey, r.rows) for r in orphan_keys({"dataLPI": child}, header).collect()}
    assert ("hot", n // 3) not in orphans and ("k2", sum(1 for _, k in rows if k == "k2")) in orphans
    dup = {(r.PrimaryKey, r.reason, r.rows, r.packets) for r in check_primary_key(header).collect()}
    assert dup == {("hot", "duplicate_key", 2, 2)}


def test_pixel_just_below_an_edge(spark):
    grid = RasterGrid(x0="-125", y0="49", pixel="0.05", cols=480, rows=360)
    points = [(-112.95000000001, 40.0, 240), (-112.95, 40.0, 241), (-125.0, 40.0, 0), (-125.01, 40.0, None)]
    df = spark.createDataFrame([p[:2] for p in points], "x double, y double")
    row, col = pixel_of(F.col("x"), F.col("y"), grid)
    found = df.select(row.alias("row"), col.alias("col")).collect()
    assert [r.col for r in found] == [p[2] for p in points]
    assert found[0].row == 180
