"""Incrementally load new source files into the clean tables.

Files are tracked by name and loaded once. Late-arriving rows go to the month partition of their
event date. Every job returns the number of rows added per month.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from legwork.operators.cleaning import clean_flights, clean_weather
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.operators.months import (
    MonthCounts,
    flights_per_month,
    is_clustered_by_month,
    observations_per_month,
)
from legwork.plans import layout
from legwork.sources import delimited
from legwork.sources.loads import TableLoads


def load_new_months(raw_df: DataFrame, processed: str) -> MonthCounts:
    """Clean and append the raw flight legs whose ``source_file`` has not been loaded yet."""
    table_path = f"{processed}/{layout.FLIGHTS_CLEAN}"
    return _load_rows(
        raw_df, table_path, clean_flights, flights_per_month, "FlightDate"
    )


def load_new_weather(
    raw_df: DataFrame, airports: DataFrame | None, processed: str
) -> MonthCounts:
    """Clean and append the raw observations whose ``source_file`` has not been loaded yet."""
    table_path = f"{processed}/{layout.WEATHER_CLEAN}"
    clean = partial(clean_weather, airports=airports)
    return _load_rows(raw_df, table_path, clean, observations_per_month, "valid")


def load_flight_files(spark: SparkSession, folder: str, processed: str) -> MonthCounts:
    """Load a CSV folder like :func:`load_new_months`, without opening already loaded files."""
    loads = TableLoads(spark, f"{processed}/{layout.FLIGHTS_CLEAN}")
    new_files = loads.new_files(delimited.list_csv_files(spark, folder))
    return (
        {}
        if new_files.isEmpty()
        else loads.add(new_files, clean_flights(delimited.read_flight_csv(new_files)))
    )


def load_weather_files(
    spark: SparkSession, folder: str, airports: DataFrame | None, processed: str
) -> MonthCounts:
    """Load a CSV folder like :func:`load_new_weather`, without opening already loaded files."""
    loads = TableLoads(spark, f"{processed}/{layout.WEATHER_CLEAN}")
    new_files = loads.new_files(delimited.list_csv_files(spark, folder))
    if new_files.isEmpty():
        return {}
    return loads.add(
        new_files, clean_weather(delimited.read_weather_csv(new_files), airports)
    )


def _load_rows(
    raw_df: DataFrame,
    table_path: str,
    clean: Callable[[DataFrame], DataFrame],
    count_by_month: Callable[[DataFrame], MonthCounts],
    date_column: str,
) -> MonthCounts:
    loads = TableLoads(raw_df.sparkSession, table_path)
    new_files = broadcast_if_small(
        loads.new_files(raw_df.select("source_file").distinct())
    )
    if new_files.isEmpty() and loads.has_table():
        return {}
    new_df = join_lookup(raw_df, new_files, ["source_file"], "semi")
    return loads.add(
        new_files,
        clean(new_df),
        count_by_month(new_df),
        is_clustered_by_month(new_df, date_column),
    )
