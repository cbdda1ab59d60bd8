"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.queries.definitions import with_shared_ctes
from roadpulse.sources.datasets import SCHEMAS, dataset_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[dict]:
    """Run a statement in DuckDB and return its rows. The statement may use the shared CTEs."""
    return (
        connect(data_dir).sql(with_shared_ctes(statement)).to_arrow_table().to_pylist()
    )


def collect_spark_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def index_by_key(rows: list[dict], *key_cols: str) -> dict:
    """Index rows by a key that must be unique; a single-column key is not wrapped in a tuple."""
    by_key = {itemgetter(*key_cols)(row): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def list_parquet_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return set(Path(directory).rglob("*.parquet"))


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that a DataFrame contains exactly the expected tuples, in any order."""
    assert_same_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns)), expected
    )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query, in any row order."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(statement).to_arrow_table()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> list:
    exact_values = [
        (i, v) for i, v in enumerate(row) if not isinstance(v, float | list | None)
    ]
    return [
        exact_values,
        [(i, round(v, 6)) for i, v in enumerate(row) if isinstance(v, float)],
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
