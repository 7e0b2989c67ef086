"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against a directory of Parquet tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    non_float_cols = [f.name for f in table.schema if not pa.types.is_floating(f.type)]
    keys = {
        name: table[name]
        for name in non_float_cols
        if not pa.types.is_list(table[name].type)
    }
    for name in table.column_names:
        if name not in non_float_cols:
            keys[name] = pc.add(table[name].cast(pa.float32(), safe=False), 0.0)
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def _type_names(table: pa.Table) -> list[str]:
    return [
        f"{t.value_type}[]" if pa.types.is_list(t) else str(t)
        for t in table.schema.types
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order, with 1e-9 float tolerance."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    schema = pa.schema(field.with_nullable(True) for field in expected.schema)
    actual, expected = _sort_table(actual.cast(schema)), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not left.equals(right):
            row_idx = next(i for i, (a, b) in enumerate(zip(left, right)) if a != b)
            assert (
                actual.slice(row_idx, 1).to_pylist()
                == expected.slice(row_idx, 1).to_pylist()
            )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with dates and timestamps cast to strings."""
    selected = df.select(*columns) if columns else df
    casts = {
        n: selected[n].cast("string")
        for n, t in selected.dtypes
        if t in ("date", "timestamp_ntz")
    }
    rows = map(tuple, selected.withColumns(casts).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_csv_output(output_dir: Path) -> tuple[str, list[str]]:
    """Return the header shared by all CSV part files and their data lines in file name order."""
    files = [
        file.read_text().splitlines() for file in sorted(output_dir.glob("part-*"))
    ]
    [header] = {lines[0] for lines in files}
    return header, [line for lines in files for line in lines[1:]]
