import pytest

from sagebrush.plans import cleaning as C
from tests.compare import assert_same

CASES = [
    ("assemble_headers", C.assemble_headers, C.ASSEMBLE_HEADERS_SQL),
    ("assemble_lpi", C.assemble_lpi, C.ASSEMBLE_LPI_SQL),
    ("assemble_soil_stability", C.assemble_soil_stability, C.ASSEMBLE_SOIL_STABILITY_SQL),
    ("assemble_indicators", C.assemble_indicators, C.ASSEMBLE_INDICATORS_SQL),
    ("cast_declared", C.cast_declared, C.CAST_DECLARED_SQL),
    ("parse_dates", C.parse_dates, C.PARSE_DATES_SQL),
    ("conform_columns", C.conform_columns, C.CONFORM_COLUMNS_SQL),
    ("rename_aliases", C.rename_aliases, C.RENAME_ALIASES_SQL),
    ("dedupe_rows", C.dedupe_rows, C.DEDUPE_ROWS_SQL),
    ("strip_control_chars", C.strip_control_chars, C.STRIP_CONTROL_CHARS_SQL),
    ("make_point", C.make_point, C.MAKE_POINT_SQL),
    ("set_srid", C.set_srid, C.SET_SRID_SQL),
    ("bit_vocabulary", C.bit_vocabulary, C.BIT_VOCABULARY_SQL),
    ("bit_true_false", C.bit_true_false, C.BIT_TRUE_FALSE_SQL),
    ("bit_yes_no", C.bit_yes_no, C.BIT_YES_NO_SQL),
    ("stamp_project_key", C.stamp_project_key, C.STAMP_PROJECT_KEY_SQL),
    ("reject_report", C.reject_report, C.REJECT_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
