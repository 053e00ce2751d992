"""Shared test helpers for building small inputs and comparing results. All rows are synthetic."""

import io
import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from legwork.operators.cleaning import clean_flights, clean_weather
from legwork.operators.requests import REQUEST_FIELDS, REQUEST_SCHEMA
from legwork.schemas import FLIGHT_COLUMNS, WEATHER_COLUMNS
from legwork.sources.tables import create_small_dataframe

DEFAULT_LEG = dict.fromkeys(FLIGHT_COLUMNS) | {
    "FlightDate": "2023-07-01",
    "Reporting_Airline": "AA",
    "Tail_Number": "N1",
    "Flight_Number_Reporting_Airline": "1",
    "Origin": "JFK",
    "Dest": "LAX",
    "CRSDepTime": "1200",
    "DepDelay": "0.00",
    "ArrDelay": "0.00",
    "Cancelled": "0.00",
    "Diverted": "0.00",
    "Distance": "100.00",
    "source_file": "flights_2023_07.csv",
}
DEFAULT_OBSERVATION = dict.fromkeys(WEATHER_COLUMNS) | {
    "station": "JFK",
    "valid": "2023-07-01 16:10",
}
DEFAULT_REQUEST = {
    "request_id": 1,
    "received_at": datetime(2025, 1, 1),
    "endpoint": "pre",
    **dict.fromkeys(name.lower() for name in REQUEST_FIELDS),
    "reporting_airline": "AA",
    "origin": "JFK",
    "dest": "LAX",
    "month": "7",
    "dayofweek": "3",
    "dephour": "14",
}


def get_data_dir(scale: str) -> str:
    """Return the source table directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def raw_flights(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a raw flights DataFrame with one row per mapping of ``DEFAULT_LEG`` overrides."""
    return _create_string_df(spark, DEFAULT_LEG, overrides)


def flights(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return clean_flights(raw_flights(spark, *overrides))


def raw_weather(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a raw weather DataFrame with one row per mapping of ``DEFAULT_OBSERVATION`` overrides."""
    return _create_string_df(spark, DEFAULT_OBSERVATION, overrides)


def create_clean_weather_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return clean_weather(raw_weather(spark, *overrides))


def create_requests_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a requests DataFrame from ``DEFAULT_REQUEST`` overrides, with IDs starting at 1."""
    records = (
        DEFAULT_REQUEST | {"request_id": n} | dict(row)
        for n, row in enumerate(overrides, start=1)
    )
    return create_small_dataframe(
        spark, (row.values() for row in records), REQUEST_SCHEMA
    )


def values(df: DataFrame | pa.Table, *columns: str) -> list:
    """Collect rows in order as tuples, or scalars if one column is given. Timestamps are naive UTC."""
    table = df if isinstance(df, pa.Table) else df.select(*columns or "*").toArrow()
    column_values = [
        (c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in table.columns
    ]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def rows(df: DataFrame | pa.Table, *columns: str) -> list:
    """Like :func:`values`, but sorted, with nulls first."""
    return sorted(values(df, *columns), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    left, right = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _get_column_types(left) == _get_column_types(right), (
        _get_column_types(left),
        _get_column_types(right),
    )
    assert left.num_rows == right.num_rows, (left.num_rows, right.num_rows)
    for left_row, right_row in zip(rows(left), rows(right)):
        assert left_row == right_row or all(map(_is_close, left_row, right_row)), (
            left_row,
            right_row,
        )


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _create_string_df(
    spark: SparkSession, defaults: dict, changes: tuple[Mapping, ...]
) -> DataFrame:
    string_rows = (
        [None if v is None else str(v) for v in (defaults | dict(c)).values()]
        for c in changes
    )
    return create_small_dataframe(
        spark, string_rows, ", ".join(f"{name} string" for name in defaults)
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return tuple(map(_sort_key, value))
    return (
        ()
        if value is None
        else (round(value, 7) if isinstance(value, float) else value,)
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right
