"""Compare each query with its DuckDB SQL equivalent on sample data, edge cases and empty tables."""

from functools import partial

import pytest

from cartsift.functions.frames import run_concurrently
from cartsift.queries.index import all_queries, duckdb_sql
from tests.support import assert_rows_equal, connect_duckdb

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if duckdb_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_sql(spark, sample, awkward, empty, name):
    def compare(data_dir):
        result_df = QUERIES[name](spark, data_dir)
        expected = connect_duckdb(data_dir).sql(duckdb_sql(QUERIES[name]))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall(), f"{name} on {data_dir}")

    run_concurrently(
        spark, [partial(compare, data_dir) for data_dir in (sample, awkward, empty)]
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_sql_handles_edge_cases_and_empty_tables(
    spark, awkward, empty, name
):
    def run(data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.dtypes, len(result_df.collect())

    (dtypes, count), (empty_dtypes, empty_count) = run_concurrently(
        spark, [partial(run, awkward), partial(run, empty)]
    )
    assert dtypes == empty_dtypes
    assert count >= max(empty_count, 1)


@pytest.mark.parametrize("either_scale", ["large"], indirect=True)
@pytest.mark.parametrize(
    "name", ["build_orders", "reenrich_stored_orders", "stream_build_orders"]
)
def test_orders_match_sql_when_catalog_is_too_large_to_broadcast(
    spark, awkward, either_scale, name
):
    assert_rows_equal(
        QUERIES[name](spark, awkward),
        connect_duckdb(awkward).sql(duckdb_sql(QUERIES[name])).fetchall(),
    )
