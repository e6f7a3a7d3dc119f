import pytest

from sagebrush.operators import integrity
from tests.compare import assert_same


def test_repeats_are_found_in_all_ranges(spark, monkeypatch):
    monkeypatch.setattr(integrity, "ROWS_PER_RANGE", 2)
    rows = [(1, "a"), (1, "a "), (1, "a\u00a0"), (1, None), (None, None), (2, "b")]
    found = integrity.dedupe_rows(spark.createDataFrame(rows * 3, "packet_id long, name string"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)
    assert integrity.dedupe_rows(found.where("false")).isEmpty()


def test_load_report_matches_reference_sql(spark, sf001, scratch):
    from sagebrush.plans.load import LOAD_PACKETS_SQL, load_packets
    assert_same(load_packets(spark, sf001, target=f"{scratch}/t"), sf001, LOAD_PACKETS_SQL)


def test_load_report_odd_rows(spark, odd, scratch):
    from sagebrush.plans.load import LOAD_PACKETS_SQL, load_packets
    assert_same(load_packets(spark, odd, target=f"{scratch}/t"), odd, LOAD_PACKETS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_check_bounds_matches_reference_sql(spark, request, which):
    from sagebrush.plans.enrich import CHECK_BOUNDS_SQL, check_bounds
    root = request.getfixturevalue(which)
    assert_same(check_bounds(spark, root), root, CHECK_BOUNDS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_schema_drift_and_load_stamp(spark, request, which):
    from sagebrush.plans.cleaning import STAMP_LOAD_TIME_SQL, stamp_load_time
    from sagebrush.plans.dictionary_jobs import SCHEMA_DRIFT_SQL, schema_drift
    root = request.getfixturevalue(which)
    assert_same(schema_drift(spark, root), root, SCHEMA_DRIFT_SQL)
    assert_same(stamp_load_time(spark, root), root, STAMP_LOAD_TIME_SQL)
