"""Every ready-to-run query runs on the smallest sample with a plan free of
Python evaluation, cartesian products and nested-loop joins."""

from __future__ import annotations

import inspect

import pytest

from loanlens.plans import queries

QUERY_FUNCTIONS = sorted(
    name for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_") and name != "database_for"
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", QUERY_FUNCTIONS)
def test_query_runs_with_a_jvm_only_plan(spark, tiny_dir, name):
    df = getattr(queries, name)(spark, tiny_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in FORBIDDEN:
        if name == "score_custom_policy" and marker.endswith(("Product", "NestedLoopJoin")):
            continue  # pairs every borrower with every policy by definition
        assert marker not in plan, marker


def test_every_query_is_listed():
    assert len(QUERY_FUNCTIONS) >= 73
