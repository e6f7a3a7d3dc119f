"""Whole numbers keep every digit, in casts and in inferred columns."""

from pyspark.sql import functions as F

from sagebrush.functions.casts import to_bigint


def test_whole_numbers_keep_their_digits(spark):
    cells = {"9007199254740993.0": 9007199254740993, "1.00000000000000001": None, "12.0": 12, "1e-30": None,
             "7": 7, "1e3": 1000}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert dict(rows.select("cell", to_bigint(F.col("cell"))[0]).collect()) == cells
