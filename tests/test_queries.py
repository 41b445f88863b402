"""Compare each query that has a SQL equivalent against DuckDB on the sample snapshot."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tests.helpers import plain, collect_rows
from zoneflow.queries.catalog import QUERIES
from zoneflow.sources.snapshot import SCHEMAS


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def results(spark, sample_dir, request):
    """Yield a future per selected query. Queries run concurrently because each is mostly idle on small data."""

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name].run(spark, sample_dir)
        return result_df.columns, collect_rows(result_df)

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(3)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    return sorted(rows, key=sort_key)


def tolerant(row: tuple) -> tuple:
    return tuple(
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
        for value in row
    )


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(results, database, name):
    columns, rows = results[name].result()
    expected = database.sql(QUERIES[name].sql)
    assert columns == list(expected.columns)
    assert rows and sort_rows(rows) == list(
        map(tolerant, sort_rows(map(plain, expected.fetchall())))
    )
