"""Every query with a SQL statement of its result returns what DuckDB computes from that SQL over the same tables."""

import pytest

from tests.catalog import QUERIES_WITH_SQL
from tests.oracle import compare, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITH_SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    run, sql = QUERIES_WITH_SQL[name]
    data_dir = f"{data_root}/{folder}"
    df = run(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == columns
    problem = compare([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
