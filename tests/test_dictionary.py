import pytest

from sagebrush.plans import dictionary_jobs as J
from tests.compare import assert_same

CASES = [
    ("clean_whitespace", J.clean_whitespace, J.CLEAN_WHITESPACE_SQL),
    ("dictionary_fields", J.dictionary_fields, J.DICTIONARY_FIELDS_SQL),
    ("dictionary_version_diff", J.dictionary_version_diff, J.DICTIONARY_VERSION_DIFF_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_cleaning_is_idempotent(spark, sf001):
    from sagebrush.operators.dictionary import clean_whitespace
    from sagebrush.zone import RawZone
    once = clean_whitespace(RawZone(spark, sf001).dictionary)
    assert sorted(clean_whitespace(once).collect()) == sorted(once.collect())
