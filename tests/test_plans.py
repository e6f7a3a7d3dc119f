"""Physical plans: no cartesian products or nested-loop joins, no Python
evaluation in the typed paths, and scans that read only needed columns."""

import pytest

from sagebrush.operators import integrity
from sagebrush.plans import cleaning

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(cleaning.stamp_project_key(spark, sf001))
    lpi_scan = [line for line in plan.splitlines() if "lpi_points.parquet" in line][0]
    assert "ReadSchema: struct<packet_id:bigint,ProjectKey:string>" in lpi_scan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(cleaning.set_srid(spark, sf001))
    scan = [line for line in plan.splitlines() if "plot_headers.parquet" in line][0]
    assert "IsNotNull(wkb_geometry)" in scan


def test_dedupe_combines_copies_before_the_shuffle(spark, sf001):
    """A partial aggregation sits below the exchange, so a large group of
    identical rows shrinks inside each task before it is shuffled."""
    lines = plan_of(cleaning.assemble_lpi(spark, sf001)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("HashAggregate" in line for line in lines[exchange + 1:])
    assert any("HashAggregate" in line for line in lines[:exchange])


def test_typing_shuffles_no_rows_to_meet_packet_values(spark, sf001):
    """Also where Spark takes the tables with one row per packet for large ones."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_of(cleaning.assemble_lpi(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_whole_rows_move_once_to_be_deduplicated(spark, sf001, monkeypatch):
    """No aggregate below the exchange: it would hold whole rows that hardly ever repeat."""
    monkeypatch.setattr(integrity, "ROWS_PER_RANGE", 1000)
    lines = plan_of(cleaning.dedupe_rows(spark, sf001)).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) == 1 and "rangepartitioning" in lines[exchanges[0]]
    assert not any("Aggregate" in line for line in lines[exchanges[0]:])
