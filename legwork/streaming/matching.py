"""Join a flight stream to a weather observation stream, regardless of arrival order.

A stream-stream outer join requires watermarks, drops late data, and cannot update rows that it has
already emitted. Instead, both streams are unioned into one query. Each micro-batch recomputes the
join for the days affected by its flights and weather updates, shuffling those days' flights once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from legwork.operators import weather
from legwork.operators.cleaning import clean_flights, clean_weather
from legwork.operators.days import DAY_SHARD, DayShards
from legwork.schemas import LEG_COLUMNS, UTC_COLUMNS
from legwork.sources.tables import create_small_dataframe
from legwork.sources.versions import DailyTable
from legwork.streaming.common import start_batches
from legwork.streaming.weather import hourly_weather_table


def stream_flight_weather(
    raw_flights: DataFrame,
    raw_weather: DataFrame,
    zones: DataFrame,
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of all flights enriched with the latest weather for their departure hour."""
    spark = raw_flights.sparkSession
    hourly_table = hourly_weather_table(spark, f"{path}/hours")
    flight_table = _matched_table(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_table.upsert(
            batch_df.filter(col("hour").isNotNull()).select("hour.*"), batch_id
        )
        stored_days = flight_table.days().keys()
        day_cols = (unix_date(name) for name in ("flight.FlightDate", "hour.obs_date"))
        flight_days, obs_days = batch_df.agg(*map(collect_set, day_cols)).first()
        affected_days = {
            day + offset for day in obs_days for offset in weather.LOCAL_DAY_OFFSETS
        }
        days = set(flight_days) | (affected_days & stored_days)
        flights_df = batch_df.filter(col("flight").isNotNull()).select("flight.*")
        if days & stored_days:
            flights_df = flights_df.unionByName(
                flight_table.read(days).select(*flights_df.columns)
            )
        utc_days = {
            (day - offset,) for day in days for offset in weather.LOCAL_DAY_OFFSETS
        }
        utc_days_df = create_small_dataframe(spark, utc_days, "day int")
        hourly_df = hourly_table.read(
            utc_days_df.select(date_from_unix_date("day").alias("obs_date"))
        )
        shards = DayShards.of(flights_df)
        joined_df = weather.join_hourly_weather(
            flights_df, hourly_df, by_day=shards
        ).drop(DAY_SHARD)
        flight_table.replace(
            weather.add_weather_flags(joined_df),
            days,
            batch_id,
            by_month=shards is not None,
        )

    departures = weather.add_departure_utc(clean_flights(raw_flights), zones)
    flight_events = departures.select(
        struct(*LEG_COLUMNS, *UTC_COLUMNS).alias("flight")
    )
    weather_events = weather.aggregate_hourly_weather(
        clean_weather(raw_weather)
    ).select(struct("*").alias("hour"))
    events = flight_events.unionByName(weather_events, allowMissingColumns=True)
    return start_batches(events, process_batch, path, every)


def read_matched_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table maintained by :func:`stream_flight_weather`."""
    return _matched_table(spark, path).read()


def _matched_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(spark, f"{path}/flights", "FlightDate")
