"""Helpers for checking results against SQL queries, expected counts and brute-force reference implementations."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from labelloom.sources.tables import COLUMNS, table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query on the tables in `data_dir` and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table in COLUMNS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        return conn.sql(query).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list):
        return 2, [_sort_key(item) for item in value if not isinstance(item, float)]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 6))
    return (0, 0) if value is None else (2, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _rows(table: pa.Table) -> list[list]:
    return sorted(
        (list(row.values()) for row in table.to_pylist()),
        key=lambda row: list(map(_sort_key, row)),
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    schemas = [
        [(f.name, from_arrow_type(f.type).simpleString()) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert _values_match(actual_row, expected_row), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` matches the result of running `query` on the tables in `data_dir`."""
    assert_tables_equal(df.toArrow(), run_sql(data_dir, query))


def fetch_sql_rows(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts."""
    return run_sql(data_dir, query).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def run_concurrently(*funcs: Callable) -> list:
    """Run independent callables in parallel and return their results. A single small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        return list(pool.map(lambda func: func(), funcs))


def assert_near_expectation(observed: float, expected: float) -> None:
    """Assert that a count of random events is within six standard deviations of its expected value."""
    assert abs(observed - expected) <= 6 * math.sqrt(expected) + 6, (observed, expected)


def mean_f2(pairs: Iterable[tuple[Iterable, Iterable]]) -> float:
    """Compute the mean per-image F2 score of (true, predicted) label pairs from precision and recall."""
    scores = []
    for y_true, y_pred in ((set(y_true), set(y_pred)) for y_true, y_pred in pairs):
        true_positives = len(y_true & y_pred)
        precision = true_positives / max(len(y_pred), 1)
        recall = true_positives / max(len(y_true), 1)
        scores.append(
            5 * precision * recall / (4 * precision + recall) if true_positives else 0.0
        )
    return sum(scores) / len(scores)
