import pytest


def test_schema_describe_counts(spark, sf001):
    from sagebrush.plans.cleaning import assemble_lpi, schema_describe
    rows = {(r.table_name, r.field): r for r in schema_describe(spark, sf001).collect()}
    lpi = assemble_lpi(spark, sf001)
    n = lpi.count()
    for i, f in enumerate(lpi.schema.fields, start=1):
        r = rows[("dataLPI", f.name)]
        assert (r.position, r.data_type, r.rows) == (i, f.dataType.simpleString(), n)
        assert r.non_null == lpi.where(lpi[f.name].isNotNull()).count()
    assert rows[("dataHeader", "point")].data_type == "struct<x:double,y:double,srid:int>"
