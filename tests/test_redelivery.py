"""Changed and late files.  The listing is made up; the packets are those of the test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sagebrush.functions.text import format_double
from sagebrush.sources.tables import read_restored, restore_dictionary
from sagebrush.zone import RawZone


@pytest.fixture(scope="module")
def changed_root(spark, tmp_path_factory):
    """The smallest tables with a listing in which two packets' files come again changed."""
    import os
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    folder = str(tmp_path_factory.mktemp("changed"))
    for name in ("project_sheets", "plot_headers", "lpi_points", "soil_stability", "indicator_rows", "dictionary_rows"):
        spark.read.parquet(f"{source}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    listing = RawZone(spark, source).packet_files
    some = listing.where("file_name = 'dataLPI.csv'").orderBy("packet_id").limit(2)
    later = F.col("arrived_at") + F.expr("interval 400 days")
    again = some.withColumns({"arrived_at": later, "content_sha256": F.lit("changed")})
    listing.unionByName(again).coalesce(1).write.parquet(f"{folder}/packet_files.parquet")
    return folder


def as_files(root, tmp_path):
    """Folders of part files under the names that DuckDB's views look for."""
    import glob
    import os
    for path in glob.glob(f"{root}/*.parquet"):
        os.symlink(glob.glob(f"{path}/part-*")[0], tmp_path / os.path.basename(path))
    return str(tmp_path)


@pytest.mark.parametrize("value, text", [
    (1.2345678901234568e-5, "0.000012345678901234568"), (1e21, "1" + "0" * 21 + ".0"), (-12345678.5, "-12345678.5"),
    (1.5e-3, "0.0015"), (-1e-4, "-0.0001"), (1e7, "10000000.0"), (1240.7, "1240.7"), (0.0, "0.0"), (None, None)])
def test_numbers_keep_all_digits(spark, value, text):
    assert spark.createDataFrame([(value,)], "v double").select(format_double(F.col("v"))).first()[0] == text


def test_only_two_forms_of_upload_dates(spark, scratch):
    dates = {"2022-09-16": dt.date(2022, 9, 16), "3/2/2023": dt.date(2023, 3, 2), "2022-09-16 10:00:00": None, "soon": None}
    rows = [("v", i, "t", f"f{i}", "text", None, given) for i, given in enumerate(dates)]
    backup = spark.createDataFrame(rows, "Version string, row_no int, Table string, Field string, DataType string, "
                                   "Length long, Uploaded string")
    restore_dictionary(backup, f"{scratch}/h")
    assert [r["Uploaded"] for r in read_restored(spark, f"{scratch}/h").orderBy("row_no").collect()] == list(dates.values())
