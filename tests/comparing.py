"""Helpers for comparing Spark results with each other and with their SQL definitions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from viewlake.sources.feeds import FEEDS

ARCHIVE_TABLES = [
    *(feed.archive_table for feed in FEEDS),
    "api_responses",
    "feed_watermarks",
]


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against an archive's tables."""
    with duckdb.connect() as connection:
        for table in ARCHIVE_TABLES:
            path = Path(folder) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def rows_on_disk(folder: str | Path) -> int:
    """Count the rows in all Parquet part files under a directory, recursively."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def _strip_timezones(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error cannot reorder them."""
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_columns
        ],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and within floating-point tolerance."""
    actual_table = _strip_timezones(actual)
    expected_table = _strip_timezones(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema} is not {expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
