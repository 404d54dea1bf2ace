"""Helpers for comparing Spark results against DuckDB or other Spark results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from signalcast.queries.statements import build_statement
from signalcast.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB and return the result."""
    return pa.table(connect(data_dir).sql(build_statement(name)))


def _is_list(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type) or pa.types.is_large_list(data_type)


def _sort_rows(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = {
        field.name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else column
        )
        for field, column in zip(table.schema, table.columns)
    }
    exact_keys, rounded_keys = {}, {}
    for name, column in columns.items():
        if pa.types.is_floating(column.type):
            rounded_keys[name] = pa.array(np.round(column.to_numpy(), 9))
        elif not _is_list(column.type):
            exact_keys[name] = column
        elif not pa.types.is_floating(column.type.value_type):
            exact_keys[name] = pa.array(map(repr, column.to_pylist()), pa.string())
    sort_keys = pa.table(exact_keys | rounded_keys)
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and float rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if _is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{len(mismatches)} values differ in {name}: {mismatches[:5]}"


def pairwise_auc(scores, is_positive) -> float | None:
    """Compute ROC AUC by brute force over all positive-negative pairs, counting ties as 0.5."""
    scores, is_positive = np.asarray(scores), np.asarray(is_positive, bool)
    if is_positive.all() or not is_positive.any():
        return None
    negative_scores = scores[~is_positive]
    return float(
        np.mean(
            [
                (np.sign(score - negative_scores).mean() + 1) / 2
                for score in scores[is_positive]
            ]
        )
    )
