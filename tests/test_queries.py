"""Compare each deterministic query with its reference SQL on realistic, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.tables import write_tables
from voltwarden.catalog import discover_queries
from voltwarden.cross_checks import build_reference_sql, has_sql

QUERIES = discover_queries()

# The nightly run is tested separately on the edge-case dataset, comparing every row rather than row counts.
CASES = [
    (data, name)
    for data in ("small_dir", "awkward_dir", "empty_dir")
    for name in sorted(
        filter(has_sql, QUERIES), key=lambda name: name != "nightly_warehouse_run"
    )
    if (data, name) != ("awkward_dir", "nightly_warehouse_run")
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, since query planning dominates the runtime on small tables."""

    def run_query(data_dir, name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (data, name): pool.submit(run_query, request.getfixturevalue(data), name)
        for data, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(request, results, data, name):
    result = results[data, name].result()
    assert_same_rows(
        result, run_sql(build_reference_sql(name), request.getfixturevalue(data))
    )
    assert (
        result.num_rows or data == "empty_dir"
    ), "the tables give this query nothing to do"
