"""Join flights to weather observations at their origin, accounting for time zones."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    split,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
    xxhash64,
)

from legwork.functions import clock
from legwork.functions.figures import exact_mean, is_late, percent_where, rounded_mean
from legwork.functions.once import with_columns_no_inline
from legwork.functions.parsing import non_empty
from legwork.operators.days import DAY_SHARD, DayShards, repartition_by_day
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.operators.months import MonthCounts, in_months, plan_month_shards
from legwork.schemas import HOURLY_COLUMNS, MONTH_COLUMNS, WEATHER_MEASURES

# Weather is adverse if visibility is below its threshold, wind is above its threshold, or one of
# these codes is present (rain, snow, thunderstorm, drizzle, freezing, hail, small hail).
LOW_VISIBILITY_MILES = 3
HIGH_WIND_KNOTS = 25
PRECIPITATION_CODES = ("RA", "SN", "TS", "DZ", "FZ", "GR", "GS")

ADVERSE_FLAGS = ("is_low_visibility", "is_high_wind", "has_precipitation")
HOUR_KEY = ("iata_code", "obs_date", "obs_hour")

# Possible day offsets from a flight's UTC departure date to its local flight date.
LOCAL_DAY_OFFSETS = range(-2, 2)

_HOUR, _SHARD = "_epoch_hour", "_shard"


def attach_timezone(flights: DataFrame, timezones: DataFrame) -> DataFrame:
    """Left-join ``timezones`` on ``origin_iata``; its columns are null for non-hub origins."""
    return join_lookup(
        flights, timezones.withColumnRenamed("origin_iata", "Origin"), ["Origin"]
    )


def valid_timezone_or_null(spark: SparkSession, tz: Column) -> Column:
    """Return the time zone ID, or null if it would fail a conversion. Intended for small tables."""
    java = spark.sparkContext._jvm.java
    zone_ids = split(
        lit(java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())), ","
    )
    return when(array_contains(zone_ids, tz), tz)


def add_departure_utc(flights: DataFrame, timezones: DataFrame) -> DataFrame:
    """Add ``origin_tz`` and the scheduled departure's UTC timestamp, date and hour.

    The UTC columns are null unless both the time zone ID and the HHMM time are valid.
    """
    tz = col("origin_tz")
    valid_tz = valid_timezone_or_null(timezones.sparkSession, tz)
    tz_lookup = timezones.select("origin_iata", tz, valid_tz.alias("_valid_tz"))
    dep_ts = clock.local_to_utc_timestamp(
        col("FlightDate"), col("CRSDepTime"), col("_valid_tz")
    )
    with_utc = with_columns_no_inline(
        attach_timezone(flights, tz_lookup), {"dep_utc_ts": dep_ts}
    )
    return with_utc.drop("_valid_tz").withColumns(
        {
            "dep_utc_date": clock.utc_date(col("dep_utc_ts")),
            "dep_utc_hour": clock.utc_hour(col("dep_utc_ts")),
        }
    )


def aggregate_hourly_weather(
    weather: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Return the mean of each measure and the distinct weather codes per station and UTC hour.

    Wind direction uses an arithmetic mean, so 350 and 10 give 180. The codes have low cardinality
    in the feed and are deduplicated before the shuffle.
    """
    counts = [count("*").alias("observations")] if with_counts else []
    return weather.groupBy(*HOUR_KEY).agg(
        *counts,
        *(
            exact_mean(measure).alias(name)
            for measure, name in WEATHER_MEASURES.items()
        ),
        array_join(sort_array(collect_set("wxcodes")), ",").alias("weather_codes"),
    )


def join_hourly_weather(
    flights: DataFrame,
    hourly_weather: DataFrame,
    by_month: MonthCounts | None = None,
    by_day: DayShards | None = None,
) -> DataFrame:
    """Left-join flights to the weather at their origin in the UTC hour of ``dep_utc_ts``.

    If ``by_month`` provides monthly row counts, the join's shuffle also partitions by month, so the
    result can be written without another shuffle. Skewed (origin, hour) keys are then not split.
    With ``by_day``, flights are partitioned into those shards and keep the shard ID column.
    """
    weather = hourly_weather.select(
        col("iata_code").alias("Origin"),
        clock.epoch_hour_from_date(col("obs_date"), col("obs_hour")).alias(_HOUR),
        *HOURLY_COLUMNS,
    )
    # Flights without a UTC time would skew the join with one null key per origin. Salt them with
    # out-of-range hours, which match nothing and distribute evenly.
    salted_hour = xxhash64("FlightDate", "CRSDepTime").bitwiseAND((1 << 60) - 1) + (
        1 << 60
    )
    departures = flights.withColumn(
        _HOUR, coalesce(clock.epoch_hour(col("dep_utc_ts")), salted_hour)
    )
    obs_date = date_from_unix_date(floor(col(_HOUR) / 24).cast("int"))
    if by_day is not None:
        replicated_weather = by_day.around(weather, obs_date, LOCAL_DAY_OFFSETS)
        sharded = (
            departures
            if DAY_SHARD in departures.columns
            else repartition_by_day(departures, by_day)
        )
        joined = sharded.join(replicated_weather, [_HOUR, "Origin", DAY_SHARD], "left")
        return joined.select(
            *flights.drop(DAY_SHARD).columns, *HOURLY_COLUMNS, DAY_SHARD
        )
    if by_month is None:
        return join_lookup(departures, weather, ["Origin", _HOUR]).drop(_HOUR)

    # Replicate hours near a month boundary to both months, as their flights can be dated in either.
    months = array(*(trunc(date_add(obs_date, offset), "month") for offset in (-2, 1)))
    weather = weather.withColumn("_month", explode(array_distinct(months)))
    weather = weather.withColumns(clock.month_partition_columns(col("_month"))).filter(
        in_months(by_month)
    )
    num_partitions, shard_id = plan_month_shards(
        flights.sparkSession, by_month, xxhash64("Origin", _HOUR)
    )
    departures, weather = (
        df.withColumn(_SHARD, shard_id).repartitionById(num_partitions, _SHARD)
        for df in (departures, weather)
    )
    joined = departures.join(weather, [_SHARD, *MONTH_COLUMNS, "Origin", _HOUR], "left")
    return joined.select(*flights.columns, *HOURLY_COLUMNS)


def has_precipitation_code(codes: Column) -> Column:
    """Return whether ``codes`` contains a precipitation code, or null if there are no codes."""
    return non_empty(codes).rlike("|".join(PRECIPITATION_CODES))


def add_weather_flags(
    flights: DataFrame,
    min_visibility: float = LOW_VISIBILITY_MILES,
    max_wind: float = HIGH_WIND_KNOTS,
) -> DataFrame:
    """Add ``has_weather_data`` and the three adverse-weather flags: 1, 0 or null for unknown."""
    flags = {
        "has_weather_data": col("temperature").isNotNull(),
        "is_low_visibility": col("visibility") < min_visibility,
        "is_high_wind": col("wind_speed") > max_wind,
        "has_precipitation": has_precipitation_code(col("weather_codes")),
    }
    return flights.withColumns({name: flag.cast("int") for name, flag in flags.items()})


def flights_with_weather(
    flights: DataFrame,
    weather: DataFrame,
    timezones: DataFrame,
    by_month: MonthCounts | None = None,
    by_day: DayShards | None = None,
) -> DataFrame:
    """Enrich every flight with its UTC departure, hourly origin weather and weather flags."""
    if by_day is not None:
        # Repartition first to keep the UTC columns out of the shuffle.
        flights = (
            flights
            if DAY_SHARD in flights.columns
            else repartition_by_day(flights, by_day)
        )
        timezones = broadcast_if_small(timezones)
    with_utc = add_departure_utc(flights, timezones)
    return add_weather_flags(
        join_hourly_weather(
            with_utc, aggregate_hourly_weather(weather), by_month, by_day
        )
    )


def join_weather_asof(
    departures: DataFrame, weather: DataFrame, max_age_minutes: int = 120
) -> DataFrame:
    """As-of join flights that have a ``dep_utc_ts`` to the last reading within ``max_age_minutes``.

    Unlike the hourly join, this never uses a later observation. Readings are converted to disjoint
    validity intervals within each hour, so the as-of join is an equi-join on station and hour in
    which each flight matches at most one row.
    """
    measures = {name: WEATHER_MEASURES[name] for name in ("tmpf", "sknt", "vsby")}
    readings = weather.groupBy("iata_code", "obs_time").agg(
        *(exact_mean(measure).alias(name) for measure, name in measures.items())
    )
    intervals = _validity_intervals(readings, max_age_minutes)
    dep_ts = col("dep_utc_ts")
    dep_minute = floor(unix_seconds(dep_ts) / clock.SECONDS_PER_MINUTE)
    join_condition = (
        (col("Origin") == col("iata_code"))
        & (clock.epoch_hour(dep_ts) == floor(col("first_minute") / 60))
        & dep_minute.between(col("first_minute"), col("last_minute"))
    )
    joined = departures.filter(dep_ts.isNotNull()).join(
        intervals, join_condition, "left"
    )
    return joined.select(*departures.columns, "obs_time", *measures.values())


def find_weather_gaps(weather: DataFrame, departures: DataFrame) -> DataFrame:
    """Find each station's runs of unobserved UTC hours and count the departures scheduled in them.

    Both inputs are pre-aggregated to one row per station and hour, so each window partition is
    bounded by the time range, regardless of the number of observations or flights.
    """
    observation_hours = weather.select(
        "iata_code",
        clock.epoch_hour(col("obs_time")).alias(_HOUR),
        lit(True).alias("observed"),
    )
    departure_hours = departures.filter(col("dep_utc_ts").isNotNull()).select(
        col("Origin").alias("iata_code"),
        clock.epoch_hour(col("dep_utc_ts")).alias(_HOUR),
        lit(False).alias("observed"),
    )
    hours = (
        observation_hours.unionByName(departure_hours)
        .groupBy("iata_code", _HOUR)
        .agg(F.max("observed").alias("observed"), count("*").alias("events"))
    )
    window = Window.partitionBy("iata_code").orderBy(_HOUR)
    uncovered_count = when(col("observed"), 0).otherwise(col("events"))
    observed = hours.withColumn(
        "uncovered", F.sum(uncovered_count).over(window)
    ).filter("observed")
    first_missing_hour = lag(_HOUR).over(window) + 1
    gaps = observed.select(
        "iata_code",
        timestamp_seconds(first_missing_hour * clock.SECONDS_PER_HOUR).alias(
            "gap_start"
        ),
        (col(_HOUR) - first_missing_hour).alias("missing_hours"),
        (col("uncovered") - lag("uncovered").over(window)).alias("departures"),
    )
    return gaps.filter(col("missing_hours") > 0)


def weather_delay_impact(flights: DataFrame) -> DataFrame:
    """Aggregate delay metrics by hub, adverse-weather factor and state (yes, no, unknown)."""
    unpivoted = flights.filter(col("origin_tz").isNotNull()).unpivot(
        ["Origin", "DepDelay", "ArrDelay", "WeatherDelay"],
        list(ADVERSE_FLAGS),
        "factor",
        "flag",
    )
    state = (
        when(col("flag") == 1, "yes").when(col("flag") == 0, "no").otherwise("unknown")
    )
    return unpivoted.groupBy("Origin", "factor", state.alias("state")).agg(
        count("*").alias("flights"),
        rounded_mean("DepDelay").alias("avg_dep_delay_min"),
        percent_where(is_late()).alias("late_rate_pct"),
        rounded_mean(coalesce("WeatherDelay", lit(0.0))).alias("avg_weather_min"),
    )


def _validity_intervals(readings: DataFrame, max_age_minutes: int) -> DataFrame:
    """Return, per reading and hour, the epoch-minute range in which it is the station's latest.

    Flights are scheduled on whole minutes, so a reading superseded before the next whole minute
    has no interval, and an hour has at most 60 intervals.
    """
    obs_minute = unix_seconds("obs_time") / clock.SECONDS_PER_MINUTE
    valid_from = ceil(obs_minute)
    valid_to = floor(obs_minute) + max_age_minutes
    hours = sequence(floor(obs_minute / 60), floor(valid_to / 60))
    hour_window = Window.partitionBy("iata_code", _HOUR).orderBy("obs_time")
    hour_start = col(_HOUR) * 60
    intervals = readings.withColumn(_HOUR, explode(hours)).withColumns(
        {
            "first_minute": greatest(valid_from, hour_start),
            "last_minute": least(
                valid_to, lead(valid_from).over(hour_window) - 1, hour_start + 59
            ),
        }
    )
    return intervals.filter(col("first_minute") <= col("last_minute")).drop(_HOUR)
