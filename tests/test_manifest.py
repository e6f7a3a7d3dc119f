import pytest

from sagebrush.plans import manifest_jobs as M
from tests.compare import assert_same

CASES = [
    ("packet_manifest", M.packet_manifest, M.PACKET_MANIFEST_SQL),
    ("width_gate", M.width_gate, M.WIDTH_GATE_SQL),
    ("missing_columns", M.missing_columns, M.MISSING_COLUMNS_SQL),
    ("table_availability", M.table_availability, M.TABLE_AVAILABILITY_SQL),
    ("new_arrivals", M.new_arrivals, M.NEW_ARRIVALS_SQL),
    ("skip_repeat_projects", M.skip_repeat_projects, M.SKIP_REPEAT_PROJECTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
