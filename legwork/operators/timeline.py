"""Convert scheduled times to UTC and derive turnarounds, connections and destination weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    floor,
    lit,
    max_by,
    sequence,
    struct,
    unix_seconds,
    when,
)

from legwork.functions import clock
from legwork.functions.figures import percent
from legwork.functions.once import with_columns_no_inline
from legwork.operators.days import DayShards, repartition_by_day, shard_key
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.operators.ordering import OrderedScan
from legwork.operators.spells import is_adverse
from legwork.operators.weather import valid_timezone_or_null

MAX_GROUND_MINUTES = 1440

# Valid layovers range from the minimum connection time (inclusive) to the maximum (exclusive).
MIN_LAYOVER_MINUTES, MAX_LAYOVER_MINUTES = 30, 240
LAYOVER_BUCKET_MINUTES = 30

_FLIGHT_INTERVAL_KEY = ("Dest", "dep_utc_ts", "arr_utc_ts")

# Day offsets from a UTC date to the local dates of legs that can be in flight on that date.
_INTERVAL_DAY_OFFSETS = range(-3, 2)


def add_scheduled_timestamps(flights: DataFrame, timezones: DataFrame) -> DataFrame:
    """Add ``dep_utc_ts`` and ``arr_utc_ts`` using the ``tz`` per ``iata_code`` in ``timezones``.

    The source has no arrival date, so the arrival is the first timestamp after departure that
    matches the scheduled local arrival time. Each column is null without a valid zone and time.
    """
    valid_tz = valid_timezone_or_null(timezones.sparkSession, col("tz")).alias("tz")
    tz_lookup = broadcast_if_small(timezones.select("iata_code", valid_tz))
    with_tz = flights
    for endpoint in ("Origin", "Dest"):
        with_tz = join_lookup(
            with_tz, tz_lookup.toDF(endpoint, f"_{endpoint}_tz"), [endpoint]
        )
    flight_date = col("FlightDate")
    arrivals = (
        clock.local_to_utc_timestamp(
            date_add(flight_date, offset), col("CRSArrTime"), col("_Dest_tz")
        )
        for offset in range(-1, 3)
    )
    departure = clock.local_to_utc_timestamp(
        flight_date, col("CRSDepTime"), col("_Origin_tz")
    )
    with_utc = with_columns_no_inline(
        with_tz, {"dep_utc_ts": departure, "_arrivals": array(*arrivals)}
    )
    valid_arrivals = F.filter("_arrivals", lambda arrival: arrival > col("dep_utc_ts"))
    return with_utc.select(
        *flights.columns, "dep_utc_ts", array_min(valid_arrivals).alias("arr_utc_ts")
    )


def add_turnarounds(legs: DataFrame) -> DataFrame:
    """Add turnaround columns from the aircraft's previous leg on any date. Requires UTC timestamps.

    ``ground_min``, ``inbound_arr_delay`` and ``overnight`` are null unless that leg was scheduled
    to arrive at this leg's origin within the preceding 24 hours. If several legs share a departure
    timestamp, the most delayed is used as the inbound leg.
    """
    join_keys = ["Tail_Number", "dep_utc_ts"]
    leg_summary = struct("ArrDelay", "arr_utc_ts", "Dest", "FlightDate")
    departures = (
        legs.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(leg_summary).alias("_leg"))
    )
    scan = OrderedScan(join_keys[:1], join_keys[1:], previous={"_inbound": col("_leg")})
    joined = join_lookup(legs, scan.apply(departures).drop("_leg"), join_keys)

    inbound = col("_inbound")
    ground_minutes = _minutes_between(inbound["arr_utc_ts"], col("dep_utc_ts"))
    is_turnaround = (inbound["Dest"] == col("Origin")) & ground_minutes.between(
        0, MAX_GROUND_MINUTES
    )
    features = {
        "ground_min": floor(ground_minutes).cast("int"),
        "inbound_arr_delay": inbound["ArrDelay"],
        "overnight": inbound["FlightDate"] != col("FlightDate"),
    }
    return joined.select(
        *legs.columns,
        *(when(is_turnaround, features[name]).alias(name) for name in features),
    )


def missed_connections(legs: DataFrame) -> DataFrame:
    """Count possible and missed connections by airport, carrier and layover bucket.

    Flights are pre-aggregated by timestamp and delay, and the counts are multiplied within time
    buckets, so the cost at a hub is bounded by the time range rather than its traffic. Connections
    back to the passenger's origin are cancelled out by counting them again with a negative weight.
    """
    bucket_seconds = MAX_LAYOVER_MINUTES * clock.SECONDS_PER_MINUTE

    def count_movements(
        hub_col: str, spoke_col: str, ts_col: str, delay_col: str, count_col: str
    ) -> DataFrame:
        scopes = explode(array(lit(""), concat(lit("via "), spoke_col))).alias("scope")
        movements = legs.filter(col(ts_col).isNotNull()).select(
            col(hub_col).alias("airport_code"),
            col("Reporting_Airline").alias("airline"),
            scopes,
            floor(unix_seconds(ts_col) / bucket_seconds).alias("slot"),
            ts_col,
            delay_col,
        )
        return movements.groupBy(*movements.columns).agg(count("*").alias(count_col))

    arrivals = count_movements("Dest", "Origin", "arr_utc_ts", "ArrDelay", "arriving")
    arrivals = arrivals.withColumn("slot", explode(array("slot", col("slot") + 1)))
    departures = count_movements("Origin", "Dest", "dep_utc_ts", "DepDelay", "leaving")
    layover = _minutes_between(col("arr_utc_ts"), col("dep_utc_ts"))
    pairs = join_lookup(
        arrivals, departures, ["airport_code", "airline", "scope", "slot"], "inner"
    )
    pairs = pairs.filter(
        (layover >= MIN_LAYOVER_MINUTES) & (layover < MAX_LAYOVER_MINUTES)
    )

    weight = (
        col("arriving") * col("leaving") * when(col("scope") == "", 1).otherwise(-1)
    )
    is_missed = layover + col("DepDelay") - col("ArrDelay") < MIN_LAYOVER_MINUTES
    layover_bucket = (
        floor(layover / LAYOVER_BUCKET_MINUTES) * LAYOVER_BUCKET_MINUTES
    ).cast("int")
    counts = pairs.groupBy(
        "airport_code", "airline", layover_bucket.alias("layover_band")
    ).agg(
        F.sum(weight).alias("connections"),
        F.sum(weight * is_missed.cast("int")).alias("missed"),
    )
    return counts.filter(col("connections") > 0).withColumn(
        "missed_pct", percent(col("missed"), col("connections"))
    )


def join_destination_weather(
    legs: DataFrame, weather: DataFrame, by_day: DayShards | None = None
) -> DataFrame:
    """Add the worst destination weather between each leg's scheduled departure and arrival.

    Intervals are deduplicated and observations aggregated by timestamp, then the two are
    equi-joined on station and hour. No leg is added or dropped. Legs with timestamps from
    :func:`add_scheduled_timestamps` can be sharded with ``by_day`` to run these steps per shard.
    """
    adverse_flag = coalesce(is_adverse(), lit(False))
    readings = weather.groupBy(col("iata_code").alias("Dest"), "obs_time").agg(
        count("*").alias("observations"),
        count_if(adverse_flag).alias("adverse"),
        F.min("vsby").alias("vsby"),
        F.max("sknt").alias("sknt"),
    )
    readings = readings.withColumn("hour", clock.epoch_hour(col("obs_time")))
    start = col("dep_utc_ts")
    end = col("arr_utc_ts")
    hours = explode(sequence(clock.epoch_hour(start), clock.epoch_hour(end)))
    sharded = repartition_by_day(legs, by_day)
    join_fn = join_lookup
    if by_day is not None:
        readings = by_day.around(
            readings, clock.utc_date(col("obs_time")), _INTERVAL_DAY_OFFSETS
        )
        join_fn = DataFrame.join
    join_keys = [*_FLIGHT_INTERVAL_KEY, *shard_key(sharded)]
    intervals = sharded.select(*join_keys).dropna().distinct().withColumn("hour", hours)
    candidates = join_fn(
        intervals, readings, ["hour", "Dest", *shard_key(sharded)], "inner"
    )
    summary = (
        candidates.filter(col("obs_time").between(start, end))
        .groupBy(*join_keys)
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("adverse").alias("adverse_observations"),
            F.min("vsby").alias("min_visibility"),
            F.max("sknt").alias("max_wind"),
            (max_by("adverse", "obs_time") > 0).alias("adverse_at_arrival"),
        )
    )
    joined = join_fn(sharded, summary, join_keys, "left").select(
        *legs.columns, *summary.drop(*join_keys).columns
    )
    return joined.fillna(0, ["observations", "adverse_observations"])


def _minutes_between(start: Column, end: Column) -> Column:
    return (unix_seconds(end) - unix_seconds(start)) / clock.SECONDS_PER_MINUTE
