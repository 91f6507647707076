"""Compare job output with a DuckDB query or another DataFrame, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duewatch.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the query result."""
    assert_same_rows(df, run_sql(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables are equal as multisets of rows, within floating-point tolerance."""
    actual, expected = (_sorted(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, f"{name}: {left.type} is not {right.type}"
        assert left.is_null().equals(right.is_null()), f"{name}: nulls differ"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not left.equals(right):
            pairs = zip(left.to_pylist(), right.to_pylist())
            raise AssertionError(
                f"{name}: {next(pair for pair in pairs if pair[0] != pair[1])}"
            )


def _sorted(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
