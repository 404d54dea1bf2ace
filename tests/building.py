"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from signalcast.period import as_utc
from signalcast.sources.tables import SCHEMAS, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "decimal(18,5)": pa.decimal128(18, 5),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def utc_ts(text: str) -> datetime:
    return as_utc(text)


def _to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of a raw table."""
    spark_schema = DataType.fromDDL(
        to_ddl(SCHEMAS[schema]) if schema in SCHEMAS else schema
    )
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> str:
    """Write rows of a raw table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(
            rows,
            pa.schema(
                {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
            ),
        ),
        path,
    )
    return str(path)


def write_tables(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all raw tables to a directory and return its path. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_csv_rows(directory: Path) -> list[list[str]]:
    """Read the rows of the single CSV file under a directory."""
    (path,) = directory.rglob("*.csv")
    return list(csv.reader(path.read_text(encoding="utf-8").splitlines()))
