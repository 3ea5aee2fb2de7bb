"""Helpers for comparing results and reading job outputs."""

import csv
import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from staycast.sources.schemas import TABLES

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def _spark_type(name: str) -> str:
    if name.endswith("[]"):
        return f"array<{_spark_type(name[:-2])}>"
    return _SPARK_TYPES.get(name, name)


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in data_dir with DuckDB and return (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(sql)
        types = [_spark_type(str(dtype).lower()) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def _is_close(actual, expected) -> bool:
    if isinstance(expected, list | tuple) and actual is not None:
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and actual is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [None if isinstance(value, float | list) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def assert_rows_equal(actual: DataFrame | list, expected: list) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    rows, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, expected_row in zip(rows, expected):
        assert _is_close(row, expected_row), f"{row} != {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    columns, rows = run_sql(data_dir, sql)
    assert actual.dtypes == columns, set(actual.dtypes) ^ set(columns)
    assert_rows_equal(actual, rows)


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    """Read all records from a CSV output directory, in file order."""
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_json_file(path: Path):
    """Read a file containing a single JSON document."""
    return json.loads(path.read_text(encoding="utf-8"))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
