"""Run every query on the sample, awkward, extreme and empty datasets, comparing with DuckDB where SQL is defined."""

from functools import cache

import pytest

from tests.runs import ALL_PAIRS_OPERATORS, PYTHON_OPERATORS, recorded
from tests.support import (
    EXPECTED_SQL,
    QUERIES,
    assert_same_rows,
    run_queries,
    run_sql,
    selected_names,
)

# The backlog has a row per day, and the extreme dates span ten thousand years. Each extreme is tested separately.
OVERSIZED_QUERIES = {"extreme": {"shipping_backlog"}}
# Vectorised steps: three streams deduplicate before their shuffle, and two models are fitted per product range.
ARROW_QUERIES = {
    "stream_quality_monitor",
    "stream_state_bookings",
    "stream_high_value_lines",
    "margin_model",
    "loss_risk_model",
}


def pytest_generate_tests(metafunc):
    if "name" in metafunc.fixturenames:
        datasets = ("sf0.01", "awkward", "extreme", "empty")
        cases = [
            (dataset, name)
            for dataset in datasets
            for name in QUERIES
            if name not in OVERSIZED_QUERIES.get(dataset, ())
        ]
        metafunc.parametrize("data, name", cases)


@pytest.fixture(scope="module")
def runs(request, spark, tables):
    """Return a function that runs all selected queries on a dataset on first use and caches the results."""
    return cache(
        lambda dataset: run_queries(
            spark,
            tables[dataset],
            selected_names(request) - OVERSIZED_QUERIES.get(dataset, set()),
        )
    )


def test_query_runs_and_matches_expected_sql(runs, tables, data, name):
    result = runs(data)[name].result().table
    if name in EXPECTED_SQL:
        assert_same_rows(result, run_sql(EXPECTED_SQL[name], tables[data]))


@pytest.mark.parametrize(
    "names, python",
    [
        (QUERIES.keys() - ARROW_QUERIES, set()),
        (ARROW_QUERIES, {"MapInArrow", "FlatMapGroupsInArrow"}),
    ],
)
def test_query_plans_have_no_cross_joins_or_unexpected_python_operators(
    spark, tables, tmp_path, names, python
):
    with recorded(spark, tmp_path) as run:
        for future in run_queries(spark, tables["awkward"], names).values():
            future.result()
    assert run.operators("WriteFiles") and not run.operators(ALL_PAIRS_OPERATORS)
    assert run.operators(PYTHON_OPERATORS) == python
