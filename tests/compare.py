"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gavel.sources.dataset import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert ``result`` to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of ``result`` as tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in to_arrow(result).columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match as multisets, within float tolerance. If both are tables, also compare schemas."""
    actual, expected = (
        side if isinstance(side, list) else to_arrow(side)
        for side in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert (
            actual.schema == expected.schema
        ), f"{actual.schema}\n!=\n{expected.schema}"
    actual, expected = (
        sorted(side if isinstance(side, list) else collect_rows(side), key=_sort_key)
        for side in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
