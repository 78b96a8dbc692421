"""Helpers for comparing results regardless of row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from pricelens import statements
from pricelens.sources.editions import get_current_snapshot


def rows(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    sorted_rows = sorted(
        (tuple(row[name] for name in columns) for row in rows(df)), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_rows_equal(df, expected):
    """Assert that the rows equal the expected dictionaries on the DataFrame's columns, within float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            (
                tuple(_normalize_value(row[name]) for name in df.columns)
                for row in records
            ),
            key=_sort_key,
        )
        for records in (rows(df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{df.columns}\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_statement(df, name, data_dir):
    """Assert that the DataFrame's columns and rows match the named SQL statement run on the same tables."""
    expected = run_sql(statements.render_statement(name), data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected.to_pylist())


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_snapshot_path(spark, path):
    """Return the current snapshot directory of a published result."""
    return Path(get_current_snapshot(spark, str(path)))


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
