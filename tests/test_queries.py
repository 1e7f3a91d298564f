"""Compare each named query with its DuckDB reference SQL on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import append_rows
from tests.comparing import assert_matches_duckdb
from trackmill.queries import all_queries, get_duckdb_sql
from trackmill.sources.tables import TABLES

QUERIES = all_queries()
STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
QUERIES_WITHOUT_SQL = [
    name for name, query in QUERIES.items() if not get_duckdb_sql(query)
]
BATCH_QUERIES = [
    name for name in QUERIES if name not in STREAMING_QUERIES + QUERIES_WITHOUT_SQL
]
DATASET_FIXTURES = ["medium_data", "awkward_data", "empty_data"]


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_duckdb(
        QUERIES[name](spark, data_dir), get_duckdb_sql(QUERIES[name]), data_dir
    )


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        append_rows(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected batch comparisons in a thread pool, since each one uses only a single core."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", BATCH_QUERIES)
@pytest.mark.parametrize("data", DATASET_FIXTURES)
def test_batch_query_matches_duckdb(comparisons, data, name):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
@pytest.mark.parametrize("data", DATASET_FIXTURES)
def test_streaming_query_matches_duckdb(spark, request, data, name):
    compare(spark, name, request.getfixturevalue(data))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_data, name):
    expected_row_counts = {
        "approx_cardinality": 19,
        "approx_median_fill": 11,
        "approx_profile_quantiles": 33,
        "dashboard_report": 330,
        "exploration_report": 14,
        "popularity_regression": 7,
        "trim_outliers_until_stable": 3,
    }
    assert len(QUERIES[name](spark, empty_data).collect()) == expected_row_counts.get(
        name, 0
    )
