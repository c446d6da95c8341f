"""Helpers for comparing DataFrames with expected rows and computing those rows in DuckDB."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tiffin.plans import twins

# DuckDB widens integers and decimals in SUM, so ignore integer width and decimal precision but still compare scale.
_TYPE_FAMILIES = {
    r"\w*int(eger)?": "whole",
    r"decimal\(\d+,(\d+)\)": r"decimal with \1 places",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def query_duckdb(
    data_dir: str | Path, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL against the Parquet tables in `data_dir` and return the (name, type) column pairs and the rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/**/*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.sql(statement)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def fetch_sql_rows(data_dir: str | Path, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use the shared reference SQL views."""
    return query_duckdb(data_dir, twins.prepend_required_views(query))[1]


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so the order is robust to rounding errors."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [str(value) for value in non_floats], [
            value for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = sorted_rows(actual), sorted_rows(expected)
    if len(actual) != len(expected):
        unexpected, missing = (
            list(set(left) - set(right))[:3]
            for left, right in ((actual, expected), (expected, actual))
        )
        raise AssertionError(
            f"{len(actual)} rows in place of {len(expected)}; surplus {unexpected}, lacking {missing}"
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} in place of {expected_row}"


def _normalize_column_types(
    columns: Iterable[tuple[str, str]],
) -> list[tuple[str, str]]:
    def normalize_type(dtype: str) -> str:
        return next(
            (
                match.expand(template)
                for pattern, template in _TYPE_FAMILIES.items()
                if (match := re.fullmatch(pattern, dtype))
            ),
            dtype,
        )

    return [(name, normalize_type(dtype.lower())) for name, dtype in columns]


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str | Path) -> None:
    columns, expected = query_duckdb(data_dir, statement)
    assert "timestamp" not in dict(actual.dtypes).values()
    assert _normalize_column_types(actual.dtypes) == _normalize_column_types(
        columns
    ), f"{actual.dtypes} in place of {columns}"
    assert_same_rows(actual, expected)


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    assert_matches_sql(actual, twins.statement(query_name), data_dir)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once `df` has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()
