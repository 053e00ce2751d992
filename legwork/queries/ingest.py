"""Queries for ingesting and cleaning source data and checking data quality."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import cleaning, quality
from legwork.operators.joins import union_all
from legwork.operators.months import (
    flights_per_month,
    is_clustered_by_month,
    observations_per_month,
)
from legwork.operators.reconciliation import LEG_KEY
from legwork.plans import etl, layout, reconciliation, verification
from legwork.plans.features import report_coverage, run_feature_job
from legwork.queries.inputs import Inputs, add_labels, union_labelled_results
from legwork.schemas import WEATHER_READINGS
from legwork.session import run_concurrently
from legwork.sources import archives, delimited, tables
from legwork.workspace import materialize, scratch_folder


def unpack_flight_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the flight archives into a raw CSV folder and return one status row per archive."""
    archives_df = Inputs(spark, data_dir).table("flight_archives")
    return archives.unpack_archives(archives_df, scratch_folder(spark, "raw-flights"))


def read_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flight legs from the source archives as string columns."""
    return archives.read_zipped_csv(Inputs(spark, data_dir).table("flight_archives"))


def read_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations from the downloaded weather files as string columns."""
    return delimited.parse_weather_files(Inputs(spark, data_dir).table("weather_files"))


def read_airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport dimension, with one name and location per airport code."""
    return Inputs(spark, data_dir).airports()


def read_airport_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map coordinates of each airport."""
    return Inputs(spark, data_dir).coordinates()


def typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reported flight legs with typed columns, before filtering."""
    return cleaning.parse_flights(Inputs(spark, data_dir).table("raw_flights"))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flight cleaning job and return the stored table."""
    raw_df = Inputs(spark, data_dir).table("raw_flights")
    return etl.store_clean_flights(raw_df, scratch_folder(spark, "processed")).table


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather cleaning job and return the stored table."""
    inputs = Inputs(spark, data_dir)
    processed_dir = scratch_folder(spark, "processed")
    return etl.store_clean_weather(
        inputs.table("raw_weather"), inputs.airports(), processed_dir
    ).table


def reconcile_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation job and return each leg's current record and report counts."""
    raw_df = Inputs(spark, data_dir).table("raw_flights")
    current_df = reconciliation.reconcile_flights(
        raw_df, scratch_folder(spark, "processed")
    )
    report_cols = (
        "Tail_Number",
        "DepDelay",
        "ArrDelay",
        "Cancelled",
        "Diverted",
        "source_file",
    )
    return current_df.select(
        *LEG_KEY, *report_cols, "completed", "reports", "versions", "first_file"
    )


def read_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day and airport in the 2022 flight and summer 2023 weather partitions."""
    processed_dir = _store_clean_tables(Inputs(spark, data_dir))
    selections = (
        (layout.FLIGHTS_CLEAN, "Origin", [2022], None),
        (layout.WEATHER_CLEAN, "iata_code", [2023], [6, 7, 8]),
    )
    counts = []
    for name, airport_col, years, months in selections:
        df = tables.read_partitioned(spark, f"{processed_dir}/{name}", years, months)
        daily_df = df.groupBy(layout.DATE_COLUMNS[name], airport_col).count()
        counts.append(
            add_labels(
                daily_df.toDF("day", "airport_code", "row_count"), table_name=name
            )
        )
    return union_all(counts)


def verify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four tables, then summarise the stored contents of each."""
    inputs = Inputs(spark, data_dir)
    processed_dir = _store_clean_tables(inputs)
    run_feature_job(spark, processed_dir, inputs.zones())
    return verification.verify_tables(spark, processed_dir, allow_empty=True)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the stored clean tables and return the stored feature table."""
    inputs = Inputs(spark, data_dir)
    return run_feature_job(
        spark, _store_clean_tables(inputs, with_airports=False), inputs.zones()
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw flights and weather observations removed by each cleaning filter."""
    inputs = Inputs(spark, data_dir)
    datasets = {
        "flights": (
            cleaning.parse_flights(inputs.table("raw_flights")),
            cleaning.flight_filters(),
        ),
        "weather": (
            cleaning.parse_weather(inputs.table("raw_weather")),
            cleaning.weather_filters(),
        ),
    }
    return union_all(
        add_labels(quality.cleaning_funnel(*args), dataset=name)
        for name, args in datasets.items()
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null rates for delay and weather columns, and the rate of unparseable timestamps."""
    inputs = Inputs(spark, data_dir)
    unfiltered_df = cleaning.parse_weather(inputs.table("raw_weather"))
    profiles = {
        layout.FLIGHTS_CLEAN: quality.null_profile(
            inputs.flights(), etl.PROFILED_FLIGHT_COLUMNS
        ),
        layout.WEATHER_CLEAN: quality.null_profile(inputs.weather(), WEATHER_READINGS),
        "weather_raw": quality.null_profile(unfiltered_df, ["obs_time"], digits=2),
    }
    return union_all(
        add_labels(profile, dataset=name) for name, profile in profiles.items()
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the top carriers, weather stations and weather availability flag."""
    inputs = Inputs(spark, data_dir)
    count_values = quality.value_counts
    count_queries = {
        "carrier": lambda: count_values(
            inputs.flights(), "Reporting_Airline", etl.TOP_VALUES
        ),
        "station": lambda: count_values(inputs.weather(), "iata_code"),
        "has_weather_data": lambda: count_values(
            inputs.flights_with_weather(), "has_weather_data"
        ),
    }
    return union_labelled_results(spark, "subject", count_queries)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows enriched with airport names, weather and rotations, and warn of gaps at hubs."""
    inputs = Inputs(spark, data_dir)
    station_coverage_df = quality.enrichment_coverage(
        inputs.weather(with_airports=True), quality.airport_checks()
    )
    flight_coverage_df = quality.enrichment_coverage(
        inputs.derived_features(), quality.feature_checks()
    )
    coverage_df = materialize(station_coverage_df.unionByName(flight_coverage_df))
    report_coverage(coverage_df.collect())
    return coverage_df


def _store_clean_tables(inputs: Inputs, with_airports: bool = True) -> str:
    processed_dir = scratch_folder(inputs.spark, "processed")

    def write_flights() -> None:
        raw_df = inputs.table("raw_flights")
        path = f"{processed_dir}/{layout.FLIGHTS_CLEAN}"
        partition_args = flights_per_month(raw_df), is_clustered_by_month(
            raw_df, "FlightDate"
        )
        tables.write_partitioned(inputs.flights(), path, *partition_args)

    def write_weather() -> None:
        raw_df = inputs.table("raw_weather")
        path = f"{processed_dir}/{layout.WEATHER_CLEAN}"
        partition_args = observations_per_month(raw_df), is_clustered_by_month(
            raw_df, "valid"
        )
        tables.write_partitioned(inputs.weather(with_airports), path, *partition_args)

    run_concurrently(inputs.spark, write_flights, write_weather)
    return processed_dir
