"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscope.queries import expected
from stayscope.sources.inputs import CHANGES, CSV_ARCHIVE, EXTRACT, EXISTING_STAR_TABLES


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in (EXTRACT, CSV_ARCHIVE, CHANGES, *EXISTING_STAR_TABLES.values()):
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def assert_matches_reference_sql(
    query_name: str, result: pa.Table, data_dir: Path | str
) -> None:
    """Assert that the result's columns, types and rows match the query's reference SQL."""
    reference = connect_duckdb(data_dir).sql(expected.sql(query_name)).to_arrow_table()
    actual = result.drop_columns(list(expected.UNCHECKED_COLUMNS.get(query_name, ())))
    assert _get_column_types(actual) == _get_column_types(reference)
    assert actual.num_rows == reference.num_rows
    for actual_row, reference_row in zip(_sorted_rows(actual), _sorted_rows(reference)):
        assert all(
            map(_values_equal, actual_row, reference_row)
        ), f"{actual_row} should be {reference_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
