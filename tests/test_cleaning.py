from datetime import date

import pytest

from legwork.errors import MissingColumnsError
from legwork.operators import cleaning
from legwork.sources.tables import create_small_dataframe
from tests.support import (
    flights,
    create_clean_weather_df,
    raw_flights,
    raw_weather,
    rows,
    values,
)


def test_calendar_columns_use_local_time_and_preserve_hour_24(spark):
    clean_df = flights(
        spark, {"FlightDate": "2023-12-31", "CRSDepTime": 2400}, {"CRSDepTime": "0005"}
    )
    assert values(clean_df, "Year", "Month", "DayOfWeek", "DepHour") == [
        (2023, 12, 1, 24),
        (2023, 7, 7, 0),
    ]


def test_missing_optional_column_warns_and_missing_required_column_raises(
    spark, caplog
):
    raw_df = raw_flights(spark, {})
    assert values(cleaning.clean_flights(raw_df.drop("Distance")), "Distance") == [None]
    assert "Distance" in caplog.text
    with pytest.raises(MissingColumnsError, match="ArrDelay"):
        cleaning.clean_flights(raw_df.drop("ArrDelay"))


def test_normalizes_weather_sentinel_values(spark):
    raw_values = ["M", "T", "#NAME?", "#NAME!", "", "0.03", "***"]
    clean_df = create_clean_weather_df(
        spark, *({"p01i": value, "wxcodes": value} for value in raw_values)
    )
    assert values(clean_df, "p01i") == [None, 0.0, None, None, None, 0.03, None]
    assert values(clean_df, "wxcodes") == [None, "T", None, None, None, "0.03", "***"]


def test_observations_require_station_and_in_range_timestamp(spark):
    timestamps = [
        "2018-12-31 23:59",
        "2019-01-01 0:00",
        "2024-12-31 23:59:59",
        "2025-01-01 0:00",
        "M",
    ]
    clean_df = create_clean_weather_df(
        spark, {"station": ""}, *({"valid": ts} for ts in timestamps)
    )
    assert values(clean_df, "obs_date", "obs_hour") == [
        (date(2019, 1, 1), 0),
        (date(2024, 12, 31), 23),
    ]


def test_airport_join_neither_adds_nor_drops_observations(spark):
    schema = "iata_code string, airport_name string, latitude_deg double, longitude_deg double"
    airports_df = create_small_dataframe(spark, [("JFK", "Field", 1.0, 2.0)], schema)
    raw_df = raw_weather(spark, {}, {"station": "jfk"}).drop("tmpf")
    clean_df = cleaning.clean_weather(raw_df, airports_df)
    assert rows(clean_df, "iata_code", "airport_name") == [
        ("JFK", "Field"),
        ("jfk", None),
    ]
    assert clean_df.dtypes == cleaning.clean_weather(raw_df).dtypes
