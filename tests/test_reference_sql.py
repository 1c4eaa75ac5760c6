"""Every query with a reference SQL file equals it, on the regular and the odd tables."""

import pytest

from tests.compare import data_root, diff
from tests.registry import reference_queries

QUERIES = reference_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, folder):
    fn, sql = QUERIES[name]
    root = data_root(folder)
    problem = diff(fn(spark, root), root, sql)
    assert problem is None, problem
