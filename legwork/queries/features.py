"""Queries for the feature table's components and for weather and rotation analyses."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import history, network, rotations, spells, timeline, weather
from legwork.operators.days import repartition_by_day
from legwork.queries.inputs import Inputs
from legwork.schemas import LEG_COLUMNS, UTC_COLUMNS


def departure_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled departure time in UTC."""
    return Inputs(spark, data_dir).departures().select(*LEG_COLUMNS, *UTC_COLUMNS)


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather observations by station and UTC hour."""
    return weather.aggregate_hourly_weather(Inputs(spark, data_dir).weather())


def flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the weather at its origin in its scheduled departure hour."""
    return Inputs(spark, data_dir).flights_with_weather()


def weather_before_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each scheduled hub departure to the latest weather in the preceding two hours."""
    inputs = Inputs(spark, data_dir)
    departures = inputs.departures().select(*LEG_COLUMNS, "dep_utc_ts")
    return weather.join_weather_asof(departures, inputs.weather())


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station outages and the departures missing weather data because of each."""
    inputs = Inputs(spark, data_dir)
    return weather.find_weather_gaps(inputs.weather(), inputs.departures())


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay impact of low visibility, high wind and precipitation at each hub."""
    return weather.weather_delay_impact(Inputs(spark, data_dir).flights_with_weather())


def adverse_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of adverse weather across each station's full observation history."""
    return spells.find_adverse_spells(Inputs(spark, data_dir).weather())


def rotation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's inherited, cumulative and recovered delay within its daily rotation."""
    return Inputs(spark, data_dir).legs()


def trace_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs of one daily aircraft rotation that has at least four legs."""
    return rotations.trace_rotation(Inputs(spark, data_dir).flights())


def aircraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first origin, last destination and accumulated delay per aircraft and day."""
    return rotations.aggregate_aircraft_days(Inputs(spark, data_dir).flights())


def delay_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay by carrier and leg number to show how it accumulates through the day."""
    return rotations.delay_by_leg(Inputs(spark, data_dir).legs())


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sequences of consecutive delayed legs."""
    return rotations.delay_chains(Inputs(spark, data_dir).flights())


def turnaround_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the turnaround time each carrier needs to stop an arrival delay from propagating."""
    return rotations.turnaround_absorption(Inputs(spark, data_dir).flights())


def rotation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that distort rotation features, per carrier and year."""
    inputs = Inputs(spark, data_dir)
    flights = inputs.flights().select(*rotations.ROTATION_INPUTS)
    day_shards = inputs.day_shards()
    legs = rotations.rotation_features(repartition_by_day(flights, day_shards))
    return rotations.rotation_audit(legs)


def ripple_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by how much propagated delay is attributable to them."""
    return network.delay_propagation_centrality(Inputs(spark, data_dir).legs())


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's flight volume and on-time performance in the training years."""
    return history.route_history(Inputs(spark, data_dir).flights())


def carrier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's on-time performance in the training years."""
    return history.carrier_history(Inputs(spark, data_dir).flights())


def origin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's average departure delay and its variability in the training years."""
    return history.origin_history(Inputs(spark, data_dir).flights())


def route_history_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's point-in-time history for every date it was flown."""
    return history.route_history_to_date(Inputs(spark, data_dir).flights())


def aircraft_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled UTC times and turnaround from its aircraft's previous leg."""
    return timeline.add_turnarounds(Inputs(spark, data_dir).timed_legs())


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often delays would cause missed connections, by airport, carrier and layover."""
    return timeline.missed_connections(Inputs(spark, data_dir).timed_legs())


def destination_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the worst destination weather between scheduled departure and arrival."""
    inputs = Inputs(spark, data_dir)
    return timeline.join_destination_weather(
        inputs.timed_legs(), inputs.weather(), inputs.day_shards()
    )
