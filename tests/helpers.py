"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.tables import FEED_SCHEMA, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows],
        pa.schema(fields),
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a feed DataFrame. By default, each row has a unique link and belongs to run 1."""
    defaults = {"run_id": 1, "title": "", "price": ""}
    return make_df(
        spark,
        FEED_SCHEMA,
        (
            {"row_id": i, "link": f"/car/{i:06}", **defaults, **row}
            for i, row in enumerate(rows)
        ),
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    table = pq.read_table(table_path(data_dir, table_name))
    return table.sort_by(table.column_names[0]).to_pylist()


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_rows(rows):
        tuples = (
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
        )
        return sorted(
            tuples,
            key=lambda row: (
                repr([v for v in row if not isinstance(v, float)]),
                repr(row),
            ),
        )

    def values_match(a, b):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
