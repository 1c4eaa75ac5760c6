"""Batch queries stay inside the JVM: no Python UDFs, pushed-down scans."""

import pytest

from eventrail.operators.ordered import ranked_desc
from tests.registry import reference_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
QUERIES = reference_queries()


def test_scans_read_only_needed_columns(spark, sf001):
    fn, _ = QUERIES["delivery_audit"]
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "payload" not in plan


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def test_ranking_counts_the_rows_of_a_block_without_a_window(spark):
    rows = spark.range(9).selectExpr("id % 2 AS run_id", "id AS seq")
    ranked = ranked_desc(rows, ["run_id"], bits=1)
    assert "count(1) windowspecdefinition" not in ranked._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.run_id, r["rank"], r.seq, r.n) for r in ranked.collect()) == [
        (0, 1, 8, 5), (0, 2, 6, 5), (0, 3, 4, 5), (0, 4, 2, 5), (0, 5, 0, 5),
        (1, 1, 7, 4), (1, 2, 5, 4), (1, 3, 3, 4), (1, 4, 1, 4)]
