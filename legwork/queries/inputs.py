"""The source tables that the queries read, and the clean tables derived from them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from legwork.operators import cleaning, features, rotations, timeline, weather
from legwork.operators.days import DAY_SHARD, DayShards
from legwork.operators.joins import union_all
from legwork.operators.months import count_rows_by_month
from legwork.plans import layout
from legwork.schemas import CALENDAR_COLUMNS, LEG_COLUMNS
from legwork.session import run_concurrently
from legwork.sources import airports, tables
from legwork.workspace import scratch_folder, materialize_parquet


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder containing one ``NAME.parquet`` per source table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a source table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw source table."""
        return self.spark.read.parquet(self.path(name))

    def flights(self) -> DataFrame:
        """Return the cleaned flights."""
        return cleaning.clean_flights(self.table("raw_flights"))

    def day_shards(self) -> DayShards | None:
        """Return the scheme for sharding flights by date, or None if any day has too many rows."""
        return DayShards.of_raw(self.table("raw_flights"))

    def weather(self, with_airports: bool = False) -> DataFrame:
        """Return cleaned observations; airport details are null unless ``with_airports`` is set."""
        airports_df = self.airports() if with_airports else None
        return cleaning.clean_weather(self.table("raw_weather"), airports_df)

    def zones(self) -> DataFrame:
        """Return the hub time zone lookup."""
        return self.table("hub_zones")

    def airports(self) -> DataFrame:
        """Return the airport dimension, with one name and location per airport code."""
        return airports.airport_dim(self.table("airport_directory"))

    def coordinates(self) -> DataFrame:
        """Return map coordinates by airport code."""
        files_df = self.table("coordinate_files")
        return airports.parse_airport_coords(
            files_df.filter(col("file_name") == airports.COORDINATES_FILE)
        )

    def lookups(self, kind: str) -> DataFrame:
        """Return the dashboard lookups of the given kind."""
        return self.table("dashboard_lookups").filter(col("kind") == kind)

    def departures(self) -> DataFrame:
        """Return the cleaned flights with UTC departure times."""
        return weather.add_departure_utc(self.flights(), self.zones())

    def timed_legs(self) -> DataFrame:
        """Return flight identifiers and delays, with scheduled departure and arrival in UTC."""
        legs_df = self.flights().select(
            *LEG_COLUMNS, "DepDelay", "ArrDelay", "CRSArrTime"
        )
        timestamped_df = timeline.add_scheduled_timestamps(
            legs_df, self.table("airport_zones")
        )
        return materialize_parquet(timestamped_df.drop("CRSArrTime"), "timed-legs")

    def flights_with_weather(self) -> DataFrame:
        """Return the cleaned flights joined with the weather at departure."""
        input_dfs = self.flights(), self.weather(), self.zones()
        return weather.flights_with_weather(*input_dfs, by_day=self.day_shards()).drop(
            DAY_SHARD
        )

    def legs(self, flights_df: DataFrame | None = None) -> DataFrame:
        """Return flight identifiers and arrival delays, with rotation features."""
        source_df = self.flights() if flights_df is None else flights_df
        return rotations.rotation_features(source_df.select(*rotations.ROTATION_INPUTS))

    def features(self) -> DataFrame:
        """Return the feature table, computed on read."""
        return features.build_features(self.flights(), self.weather(), self.zones())

    def derived_features(self) -> DataFrame:
        """Return the feature table for summaries, minus flight columns no feature or model uses."""
        columns = (
            *rotations.ROTATION_INPUTS,
            "DepDelay",
            "Distance",
            *CALENDAR_COLUMNS,
        )
        return features.build_features(
            self.flights().select(*columns), self.weather(), self.zones()
        )

    def store_features(self) -> str:
        """Write the feature table for downstream jobs and return the new processed folder."""
        processed_dir = scratch_folder(self.spark, "processed")
        flights_df = self.flights()
        shards = self.day_shards()
        monthly_counts = None
        if shards is None:
            # Without shards, full flight rows are scanned several times, so parse them up front.
            flights_df = tables.stash_wide(flights_df, "flights")
            shards = DayShards.of(flights_df)
            monthly_counts = None if shards else count_rows_by_month(flights_df)
        features_df = features.build_features(
            flights_df, self.weather(), self.zones(), by_day=shards
        )
        path = f"{processed_dir}/{layout.FEATURES}"
        tables.write_partitioned(
            features_df, path, monthly_counts, by_month=shards is not None
        )
        return processed_dir


def add_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify a result when it is unioned with others."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_labelled_results(
    spark: SparkSession, label_col: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Concurrently run builders that trigger Spark jobs, and union the results labelled by name."""
    results = run_concurrently(spark, *builders.values())
    return union_all(
        add_labels(df, **{label_col: name}) for name, df in zip(builders, results)
    )
