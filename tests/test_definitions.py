"""Test every query against its SQL definition and on empty input tables."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from roadpulse.queries import catalog
from roadpulse.queries.definitions import list_defined_queries, load_query_sql
from tests.compare import assert_matches_sql, get_physical_plan

CASES = [
    *product(("sample_dir", "dirty_sample_dir", "odd_dir"), list_defined_queries()),
    *(("empty_dir", name) for name in catalog()),
]


def check(spark, data_dir, name):
    result = catalog()[name](spark, data_dir)
    if name in list_defined_queries():
        assert_matches_sql(result, load_query_sql(name), data_dir)
    else:
        assert result.collect() == []
    plan = get_physical_plan(result)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""
    selected_cases = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check, spark, request.getfixturevalue(case["tables"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_query(checks, tables, name):
    checks[tables, name].result()
