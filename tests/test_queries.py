"""Compare each built-in query that has a SQL equivalent against DuckDB on the same tables."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, connect_duckdb

MODULES = (
    "markets trades books liquidity trading epochs audits tables upkeep streams".split()
)


def iter_queries_with_sql():
    for module_name in MODULES:
        module = importlib.import_module(f"marketlake.queries.{module_name}")
        sql_module = importlib.import_module(f"marketlake.queries.{module_name}_sql")
        for query_name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not query_name.startswith("_"):
                yield pytest.param(
                    query, getattr(sql_module, query_name.upper()), id=query_name
                )


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir):
    return {"sample": data_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently since each leaves most cores idle."""

    def run_query(query, dataset_name):
        return query(spark, folders[dataset_name]).toArrow()

    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_reference_sql(results, folders, tables, query, sql):
    expected = connect_duckdb(folders[tables]).sql(sql).to_arrow_table()
    assert_same_table(results[query, tables].result(), expected)
