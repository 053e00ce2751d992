"""Parse and clean the raw feeds into typed tables of completed flights and weather observations.

Every step is a projection, a filter or a join to the airport lookup, so cleaning does not shuffle
the feed and also supports streaming. Rows are not deduplicated, as neither feed has a unique key.
"""

import logging
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, lit, when

from legwork import schemas
from legwork.errors import MissingColumnsError
from legwork.functions import clock, parsing
from legwork.functions.once import with_columns_no_inline
from legwork.operators.joins import join_lookup

log = logging.getLogger(__name__)

# Sentinel values in the weather feed for trace amounts and missing data.
TRACE_MARKER = "T"
MISSING_MARKERS = ("M", "#NAME?", "#NAME!", "")

_FILTER_COLUMNS = (
    "FlightDate",
    "CRSDepTime",
    "DepDelay",
    "ArrDelay",
    "Cancelled",
    "Diverted",
)
_PARSERS = {
    "string": parsing.non_empty,
    "date": parsing.to_date,
    "int": parsing.to_integer,
    "double": parsing.to_number,
}


def check_columns(
    source: str,
    available: Sequence[str],
    wanted: Sequence[str],
    required: Sequence[str] = (),
) -> None:
    """Warn about missing ``wanted`` columns (case-insensitive), or raise if any is required."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in wanted if name.lower() not in available_lower]
    if missing_required := [name for name in missing if name in required]:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing_required)}"
        )
    if missing:
        log.warning("%s lacks columns, which stay null: %s", source, ", ".join(missing))


def project_as_strings(
    raw: DataFrame, source: str, wanted: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Select the ``wanted`` columns in order as strings; missing optional columns are null."""
    check_columns(source, raw.columns, wanted, required)
    quoted_names = {name.lower(): f"`{name}`" for name in raw.columns}
    return raw.selectExpr(
        *(f"string({quoted_names.get(n.lower(), 'NULL')}) AS `{n}`" for n in wanted)
    )


def project_flight_columns(raw: DataFrame) -> DataFrame:
    """Select the 23 source columns that the jobs use."""
    return project_as_strings(
        raw, "flight input", schemas.FLIGHT_COLUMNS, schemas.REQUIRED_FLIGHT_COLUMNS
    )


def cast_flight_types(flights: DataFrame) -> DataFrame:
    """Cast the source columns from strings; empty or unparseable values become null."""
    conversions = dict(_flight_conversions())
    filter_conversions = {name: conversions.pop(name) for name in _FILTER_COLUMNS}
    return with_columns_no_inline(flights, filter_conversions).withColumns(conversions)


def parse_flights(raw: DataFrame) -> DataFrame:
    """Parse raw legs into typed columns, keeping cancelled and incomplete ones."""
    return cast_flight_types(project_flight_columns(raw))


def flight_filters() -> dict[str, Column]:
    """Return the named filter predicates for parsed legs, in the order they are applied."""
    has_required_values = lit(True)
    for name in schemas.REQUIRED_FLIGHT_VALUES:
        has_required_values &= col(name).isNotNull()
    return {
        "completed": (col("Cancelled") == 0) & (col("Diverted") == 0),
        "required_values": has_required_values,
    }


def filter_completed_flights(flights: DataFrame) -> DataFrame:
    """Drop legs that are cancelled, diverted or have a null in either flag."""
    return flights.filter(flight_filters()["completed"])


def drop_incomplete_flights(flights: DataFrame) -> DataFrame:
    """Drop legs missing the date, carrier, scheduled time, either airport or either delay."""
    return flights.filter(flight_filters()["required_values"])


def add_calendar_features(flights: DataFrame) -> DataFrame:
    """Add ``Year``, ``Month``, ``DayOfWeek`` (1 is Sunday) and ``DepHour``, all in local time."""
    flight_date = col("FlightDate")
    return flights.withColumns(
        {
            **clock.month_partition_columns(flight_date),
            "DayOfWeek": dayofweek(flight_date),
            "DepHour": clock.hour_from_hhmm(col("CRSDepTime")),
        }
    )


def filter_usable_flights(parsed: DataFrame) -> DataFrame:
    """Apply both flight filters to parsed legs and add calendar columns."""
    return add_calendar_features(
        drop_incomplete_flights(filter_completed_flights(parsed))
    )


def clean_flights(raw: DataFrame) -> DataFrame:
    """Clean raw legs into the 27-column table of completed flights."""
    return filter_usable_flights(parse_flights(raw))


def parse_observation_time(weather: DataFrame) -> DataFrame:
    """Replace the ``valid`` string with the UTC timestamp ``obs_time``, null if unparseable."""
    parsed = with_columns_no_inline(
        weather, {"valid": parsing.to_utc_instant(col("valid"))}
    )
    return parsed.withColumnRenamed("valid", "obs_time")


def clean_numeric_sentinels(
    weather: DataFrame, columns: Sequence[str] = tuple(schemas.WEATHER_MEASURES)
) -> DataFrame:
    """Parse measurements: trace amounts become 0; other sentinels and invalid values, null."""
    return weather.withColumns(
        {
            name: when(col(name) == TRACE_MARKER, 0.0).otherwise(
                parsing.to_number(col(name))
            )
            for name in columns
        }
    )


def clean_code_sentinels(weather: DataFrame, column: str = "wxcodes") -> DataFrame:
    """Replace missing-value sentinels in the weather codes with null."""
    codes = col(column)
    return weather.withColumn(column, when(~codes.isin(*MISSING_MARKERS), codes))


def parse_weather(raw: DataFrame) -> DataFrame:
    """Parse raw observations into typed columns, keeping invalid ones."""
    return (
        project_as_strings(
            raw,
            "weather input",
            schemas.WEATHER_COLUMNS,
            schemas.REQUIRED_WEATHER_COLUMNS,
        )
        .withColumn("station", parsing.non_empty(col("station")))
        .withColumnRenamed("station", "iata_code")
        .transform(parse_observation_time)
        .transform(clean_numeric_sentinels)
        .transform(clean_code_sentinels)
    )


def weather_filters(
    start: str = schemas.FIRST_WEATHER_DATE, end: str = schemas.LAST_WEATHER_DATE
) -> dict[str, Column]:
    """Return the named filter predicate for parsed observations."""
    start_date = lit(start).cast("date")
    end_date = lit(end).cast("date")
    in_range = clock.utc_date(col("obs_time")).between(start_date, end_date)
    return {"valid": col("iata_code").isNotNull() & in_range}


def filter_valid_observations(
    weather: DataFrame,
    start: str = schemas.FIRST_WEATHER_DATE,
    end: str = schemas.LAST_WEATHER_DATE,
) -> DataFrame:
    """Keep observations with a station and a UTC date from ``start`` to ``end``, inclusive."""
    return weather.filter(weather_filters(start, end)["valid"])


def add_observation_time_parts(weather: DataFrame) -> DataFrame:
    """Add ``obs_date``, ``obs_hour``, ``Year`` and ``Month``, all in UTC."""
    obs_time = col("obs_time")
    parts = {"obs_date": clock.utc_date(obs_time), "obs_hour": clock.utc_hour(obs_time)}
    return weather.withColumns(parts).withColumns(
        clock.month_partition_columns(col("obs_date"))
    )


def attach_airport_metadata(
    weather: DataFrame, airports: DataFrame | None = None
) -> DataFrame:
    """Add each station's airport name and location; null if unmatched or ``airports`` is None."""
    if airports is None:
        return weather.withColumns(
            {
                name: lit(None).cast(dtype)
                for name, dtype in schemas.AIRPORT_DETAIL_TYPES.items()
            }
        )
    airport_lookup = airports.select("iata_code", *schemas.AIRPORT_DETAIL_TYPES)
    return join_lookup(weather, airport_lookup, ["iata_code"])


def filter_usable_weather(
    parsed: DataFrame,
    airports: DataFrame | None = None,
    start: str = schemas.FIRST_WEATHER_DATE,
    end: str = schemas.LAST_WEATHER_DATE,
) -> DataFrame:
    """Keep valid parsed observations and add time parts and airport metadata."""
    valid_df = add_observation_time_parts(filter_valid_observations(parsed, start, end))
    return attach_airport_metadata(valid_df, airports).select(
        "iata_code",
        "obs_time",
        *schemas.WEATHER_READINGS,
        "obs_date",
        "obs_hour",
        *schemas.AIRPORT_DETAIL_TYPES,
        *schemas.MONTH_COLUMNS,
    )


def clean_weather(
    raw: DataFrame,
    airports: DataFrame | None = None,
    start: str = schemas.FIRST_WEATHER_DATE,
    end: str = schemas.LAST_WEATHER_DATE,
) -> DataFrame:
    """Clean raw observations into the 17-column UTC table. ``airports`` must be unique by code."""
    return filter_usable_weather(parse_weather(raw), airports, start, end)


@cache
def _flight_conversions() -> dict[str, Column]:
    """Build the type conversion expressions. Cached, as this takes about a thousand JVM calls."""
    return {
        name: _PARSERS[dtype](col(name)) for name, dtype in schemas.FLIGHT_TYPES.items()
    }
