"""Loading: reruns change nothing; reloading some packets leaves the rest."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sagebrush.operators import integrity
from sagebrush.plans import load as load_plan
from sagebrush.plans.load import SurveyLoad, load_ledger, run_load, stored_rows
from sagebrush.zone import SURVEY_TABLES, RawZone

LOADED_AT = "2024-01-01 12:00:00"


def stored(spark, target):
    return {t: sorted(stored_rows(spark, target, t).collect(), key=repr) for t in SURVEY_TABLES}


def test_rerun_is_idempotent(spark, sf001, scratch):
    zone = RawZone(spark, sf001)
    target = f"{scratch}/t"
    first = sorted(run_load(SurveyLoad(zone, dt.date(2024, 1, 1)), target, LOADED_AT).collect())
    state = stored(spark, target)
    second = sorted(run_load(SurveyLoad(zone, dt.date(2024, 1, 1)), target, LOADED_AT).collect())
    assert first == second
    assert stored(spark, target) == state
    ledger = load_ledger(spark, target)
    assert ledger.count() == ledger.select("packet_id", "table_name").distinct().count() == len(first)
    lpi = stored_rows(spark, target, "dataLPI")
    assert lpi.agg(F.min("rid"), F.max("rid"), F.count_distinct("rid")).first() == (1, lpi.count(), lpi.count())


def test_reloading_some_packets_keeps_the_others(spark, sf001, scratch):
    zone = RawZone(spark, sf001)
    target = f"{scratch}/t"
    run_load(SurveyLoad(zone, dt.date(2024, 1, 1)), target, LOADED_AT)
    before = stored(spark, target)
    some = zone.packet_files.select("packet_id").distinct().orderBy("packet_id").limit(3)
    ids = {r.packet_id for r in some.collect()}
    run_load(SurveyLoad(zone, dt.date(2024, 1, 1), packets=some), target, LOADED_AT)
    after = stored(spark, target)
    for t in SURVEY_TABLES:
        keep = lambda rows: [r for r in rows if r.packet_id not in ids]
        assert keep(after[t]) == keep(before[t])
        drop_rid = lambda rows: sorted((tuple(v for k, v in r.asDict().items() if k != "rid")
                                        for r in rows if r.packet_id in ids), key=repr)
        assert drop_rid(after[t]) == drop_rid(before[t])
    lpi = stored_rows(spark, target, "dataLPI")
    assert lpi.select("rid").distinct().count() == lpi.count()


def test_rows_move_once_to_their_plot(spark, sf001, monkeypatch):
    """Also where the header keys are too many to be sent to every task."""
    monkeypatch.setattr(integrity, "ROWS_PER_RANGE", 1000)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staged = SurveyLoad(RawZone(spark, sf001), dt.date(2024, 1, 1)).staged("dataLPI")
        plan = staged._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = [i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line and "REPARTITION_BY_NUM" in line]
    assert len(moved) == 1
    # Above it rows are only compared, sorted and joined.
    depth = plan[moved[0]].index("Exchange")
    above = [line for line in plan[:moved[0]] if "Exchange" in line and line.index("Exchange") < depth]
    assert not above


class WithoutSoil(RawZone):
    """A delivery that has no soil rows."""

    def survey(self, table):
        rows = super().survey(table)
        return rows.where("false") if table == "dataSoilStability" else rows


def test_redelivery_without_a_table_leaves_no_old_rows(spark, sf001, scratch, monkeypatch):
    target, tables = f"{scratch}/t", ("dataHeader", "dataSoilStability")

    def load(zone, packets=None):
        run_load(SurveyLoad(zone, dt.date(2024, 1, 1), tables=tables, packets=packets), target, LOADED_AT)

    def stored():
        return {t: sorted(stored_rows(spark, target, t).collect(), key=repr) for t in tables}

    # The first load has no row at all for one table; the next one still works.
    load(WithoutSoil(spark, sf001))
    assert stored_rows(spark, target, "dataSoilStability").isEmpty()
    zone = RawZone(spark, sf001)
    load(zone)
    before = stored()
    soil = {r.packet_id for r in before["dataSoilStability"]}
    again = spark.createDataFrame([(min(soil),)], "packet_id bigint")
    load(WithoutSoil(spark, sf001), again)
    after = stored()
    assert {r.packet_id for r in after["dataSoilStability"]} == soil - {min(soil)}
    assert len(after["dataHeader"]) == len(before["dataHeader"])

    def fail(*_):
        raise RuntimeError("stopped before the end")

    monkeypatch.setattr(load_plan, "utc_instant", fail)
    with pytest.raises(RuntimeError):
        load(zone)
    assert stored() == after
