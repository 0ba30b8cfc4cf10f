"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, landing_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(landing_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"lengths differ in {name}"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                tolerance,
                tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"values differ in {name}"


def _normalize_type(kind: pa.DataType):
    if pa.types.is_timestamp(kind):
        return "wall time" if kind.tz is None else "instant"
    return [kind.value_type] if pa.types.is_list(kind) else kind


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by scalar columns, with floating-point columns last so rounding errors cannot reorder rows that have a key."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
