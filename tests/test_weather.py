import random
from datetime import datetime, timedelta

from legwork.operators import spells, weather
from legwork.sources.tables import create_small_dataframe
from tests.support import flights, create_clean_weather_df, rows, values


def test_converts_local_departure_times_to_utc(spark, zones):
    cases = {
        ("JFK", "2024-07-01", 1430): datetime(2024, 7, 1, 18, 30),
        ("DEN", "2024-07-01", 1430): datetime(2024, 7, 1, 20, 30),
        ("PHX", "2024-07-01", 1430): datetime(2024, 7, 1, 21, 30),
        ("ORD", "2024-01-15", 5): datetime(2024, 1, 15, 6, 5),
        ("LAX", "2023-12-31", 2400): datetime(2024, 1, 1, 8),
        ("LAX", "2023-12-31", 2715): datetime(2024, 1, 1, 8, 15),
        ("JFK", "2024-03-10", 230): datetime(2024, 3, 10, 7, 30),
        ("JFK", "2024-11-03", 130): datetime(2024, 11, 3, 5, 30),
        ("JFK", "2024-07-01", 1275): None,
        ("JFK", "2024-07-01", -5): None,
        ("BNA", "2024-07-01", 1430): None,
    }
    flights_df = flights(
        spark, *(dict(zip(("Origin", "FlightDate", "CRSDepTime"), c)) for c in cases)
    )
    actual = values(
        weather.add_departure_utc(flights_df, zones),
        "Origin",
        "FlightDate",
        "CRSDepTime",
        "dep_utc_ts",
    )
    assert {
        (origin, str(day), hhmm): dep_ts for origin, day, hhmm, dep_ts in actual
    } == cases


def test_unknown_timezone_returns_null_timestamp(spark):
    timezones_df = create_small_dataframe(
        spark, [("JFK", "Mars/Olympus")], "origin_iata string, origin_tz string"
    )
    result_df = weather.add_departure_utc(flights(spark, {}), timezones_df)
    assert values(result_df, "origin_tz", "dep_utc_ts") == [("Mars/Olympus", None)]


def test_hourly_aggregation_averages_readings_and_deduplicates_codes(spark):
    hourly_df = weather.aggregate_hourly_weather(
        create_clean_weather_df(
            spark,
            {"drct": 350, "wxcodes": "SN BR"},
            {"drct": 10, "wxcodes": "-RA"},
            {"drct": "M", "wxcodes": "SN BR"},
            {"valid": "2023-07-01 17:00"},
        )
    )
    expected = [(16, 180.0, "-RA,SN BR"), (17, None, "")]
    assert rows(hourly_df, "obs_hour", "wind_direction", "weather_codes") == expected


def test_adverse_flags_are_null_when_readings_are_missing(spark):
    readings = [
        (50.0, 2.9, 25.0, "FZFG"),
        (None, 3.0, 25.1, "BR,ra"),
        (None, None, None, ""),
    ]
    schema = (
        "temperature double, visibility double, wind_speed double, weather_codes string"
    )
    flagged_df = weather.add_weather_flags(
        create_small_dataframe(spark, readings, schema)
    )
    expected = [(1, 1, 0, 1), (0, 0, 1, 0), (0, None, None, None)]
    assert values(flagged_df, "has_weather_data", *weather.ADVERSE_FLAGS) == expected


def test_weather_join_preserves_unmatched_flights(spark, zones):
    flights_df = flights(spark, {}, {}, {"CRSDepTime": 1300}, {"Origin": "BNA"})
    weather_df = create_clean_weather_df(
        spark, {"tmpf": 70}, {"tmpf": 71}, {"station": "BNA", "tmpf": 80}
    )
    joined_df = weather.flights_with_weather(flights_df, weather_df, zones)
    assert rows(joined_df, "temperature") == [None, None, 70.5, 70.5]


def test_asof_join_matches_brute_force(spark, zones):
    rng = random.Random(3)
    noon = datetime(2023, 7, 1, 12)
    offsets = [0, 20, 40, 3600, *(rng.randrange(12_000, 40_000) for _ in range(6))]
    obs_times = [noon + timedelta(seconds=offset) for offset in offsets]
    weather_df = create_clean_weather_df(
        spark, *({"valid": ts, "tmpf": n} for n, ts in enumerate(obs_times))
    )
    flights_df = flights(
        spark, *({"CRSDepTime": h * 100 + m} for h in range(7, 24) for m in range(60))
    )
    joined_df = weather.join_weather_asof(
        weather.add_departure_utc(flights_df, zones), weather_df
    )

    actual = values(joined_df, "dep_utc_ts", "obs_time", "temperature")
    assert len(actual) == 17 * 60
    for dep_ts, obs_time, temperature in actual:
        latest = max(
            (ts for ts in obs_times if dep_ts - timedelta(hours=2) <= ts <= dep_ts),
            default=None,
        )
        assert (obs_time, temperature) == (latest, latest and obs_times.index(latest))


def test_asof_join_does_not_forward_fill_null_readings(spark, zones):
    weather_df = create_clean_weather_df(
        spark, {"valid": "2023-07-01 15:00", "tmpf": 70}, {"valid": "2023-07-01 16:00"}
    )
    joined_df = weather.join_weather_asof(
        weather.add_departure_utc(flights(spark, {}), zones), weather_df
    )
    assert values(joined_df, "obs_time", "temperature") == [
        (datetime(2023, 7, 1, 16), None)
    ]


def test_finds_gaps_between_observed_hours(spark, zones):
    obs_times = [
        "2023-07-01 14:59",
        "2023-07-01 18:00",
        "2023-07-01 19:30",
        "2023-07-02 19:00",
    ]
    weather_df = create_clean_weather_df(spark, *({"valid": ts} for ts in obs_times))
    flights_df = flights(
        spark, {}, {}, {"CRSDepTime": 100}, {"CRSDepTime": 1400}, {"Origin": "BOS"}
    )
    gaps_df = weather.find_weather_gaps(
        weather_df, weather.add_departure_utc(flights_df, zones)
    )
    assert rows(gaps_df) == [
        ("JFK", datetime(2023, 7, 1, 15), 3, 2),
        ("JFK", datetime(2023, 7, 1, 20), 23, 0),
    ]


def test_adverse_spells_split_on_gaps_over_ninety_minutes(spark):
    weather_df = create_clean_weather_df(
        spark,
        {"valid": "2023-07-01 10:00", "vsby": 1},
        {"valid": "2023-07-01 11:30", "sknt": 30},
        {"valid": "2023-07-01 12:00", "vsby": 3, "sknt": 25, "wxcodes": "BR"},
        {"valid": "2023-07-01 13:00:01", "wxcodes": "-RA"},
    )
    actual = rows(
        spells.find_adverse_spells(weather_df),
        "observations",
        "min_visibility",
        "max_wind",
    )
    assert actual == [(1, None, None), (2, 1.0, 30.0)]
