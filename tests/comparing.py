"""Compare Spark results against DuckDB queries over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB result, ignoring row order, and return the row count."""
    actual = result.toArrow()
    assert_same_table(actual, run_sql(sql, data_dir))
    return actual.num_rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.select(*actual.columns).toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, floating-point ones last. List columns are converted to strings to make them sortable."""
    columns = {name: _to_sortable(table[name]) for name in table.column_names}
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def _to_sortable(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_list(column.type):
        return pc.binary_join(column.cast(pa.list_(pa.string())), ",")
    return column
