"""Check every query that has a reference SQL statement against DuckDB's result for that statement."""

import sys

import duckdb
import pytest

from forecourt.queries import catalogue
from forecourt.sources.tables import SCHEMAS, table_path
from tests.helpers import assert_same_rows, collect_tuples

STATEMENTS = {
    name: statement
    for name, query in catalogue().items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(result_of, data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        expected = connection.sql(STATEMENTS[name]).to_arrow_table()
    actual = result_of(catalogue()[name]).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
