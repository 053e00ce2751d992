from collections import Counter, defaultdict
from datetime import datetime, time, timedelta, timezone
from itertools import product
from zoneinfo import ZoneInfo, available_timezones

import pytest

from legwork.operators import timeline
from legwork.queries import features
from legwork.queries.inputs import Inputs
from legwork.sources.tables import create_small_dataframe
from tests.support import get_data_dir, flights, create_clean_weather_df, rows, values

AIRPORT_TIMEZONES = [
    ("JFK", "America/New_York"),
    ("LAX", "America/Los_Angeles"),
    ("SEA", "Nowhere"),
]


@pytest.fixture(scope="module")
def timed(spark):
    timezones_df = create_small_dataframe(
        spark, AIRPORT_TIMEZONES, "iata_code string, tz string"
    )
    return lambda *flight_rows: timeline.add_scheduled_timestamps(
        flights(spark, *flight_rows), timezones_df
    )


def test_scheduled_timestamps_match_zoneinfo(spark):
    inputs = Inputs(spark, get_data_dir("sf0.001"))
    valid_timezones = available_timezones()
    timezone_rows = values(inputs.table("airport_zones"))
    timezones = {
        code: ZoneInfo(name) for code, name in timezone_rows if name in valid_timezones
    }

    def to_utc(day, hhmm, airport):
        if airport not in timezones or hhmm is None or hhmm < 0 or hhmm % 100 > 59:
            return None
        time_of_day = timedelta(hours=min(hhmm // 100, 24), minutes=hhmm % 100)
        local_ts = datetime.combine(day, time(), timezones[airport]) + time_of_day
        return local_ts.astimezone(timezone.utc).replace(tzinfo=None)

    flights_df = timeline.add_scheduled_timestamps(
        inputs.flights(), inputs.table("airport_zones")
    )
    columns = (
        "FlightDate",
        "Origin",
        "Dest",
        "CRSDepTime",
        "CRSArrTime",
        "dep_utc_ts",
        "arr_utc_ts",
    )
    for day, origin, dest, dep_hhmm, arr_hhmm, dep_ts, arr_ts in values(
        flights_df, *columns
    ):
        assert dep_ts == to_utc(day, dep_hhmm, origin)
        candidates = (
            to_utc(day + timedelta(offset), arr_hhmm, dest) for offset in range(-1, 3)
        )
        valid_arrivals = (ts for ts in candidates if ts and dep_ts and ts > dep_ts)
        assert arr_ts == min(valid_arrivals, default=None)


def test_turnarounds_span_midnight_and_use_most_delayed_inbound_duplicate(timed):
    red_eye = {"Origin": "LAX", "Dest": "JFK", "CRSDepTime": 2200, "CRSArrTime": 630}
    outbound = {"FlightDate": "2023-07-02", "CRSDepTime": 715, "CRSArrTime": 1000}
    flights_df = timed(
        red_eye | {"ArrDelay": 5},
        red_eye | {"ArrDelay": 50},
        outbound,
        outbound,
        red_eye | {"FlightDate": "2023-07-03", "CRSDepTime": 1000, "CRSArrTime": 1800},
        {"FlightDate": "2023-07-04", "CRSDepTime": 1801},
        outbound | {"Tail_Number": None},
    )
    actual = rows(
        timeline.add_turnarounds(flights_df),
        "ground_min",
        "inbound_arr_delay",
        "overnight",
    )
    assert actual == [(None, None, None)] * 4 + [(45, 50, True)] * 2 + [(1440, 0, True)]


def test_missed_connections_match_brute_force(spark):
    legs = Inputs(spark, get_data_dir("sf0.001")).timed_legs().toArrow().to_pylist()
    arrivals = defaultdict(list)
    departures = defaultdict(list)
    counts = defaultdict(Counter)
    for leg in legs:
        if leg["arr_utc_ts"]:
            arrivals[leg["Dest"], leg["Reporting_Airline"]].append(leg)
        if leg["dep_utc_ts"]:
            departures[leg["Origin"], leg["Reporting_Airline"]].append(leg)
    for join_key, inbound_legs in arrivals.items():
        for inbound, outbound in product(inbound_legs, departures[join_key]):
            layover = (outbound["dep_utc_ts"] - inbound["arr_utc_ts"]) / timedelta(
                minutes=1
            )
            if 30 <= layover < 240 and outbound["Dest"] != inbound["Origin"]:
                is_missed = layover + outbound["DepDelay"] - inbound["ArrDelay"] < 30
                counts[(*join_key, layover // 30 * 30)][is_missed] += 1
    expected = sorted(
        (*key, count.total(), count[True]) for key, count in counts.items()
    )
    result_df = features.missed_connections(spark, get_data_dir("sf0.001"))
    assert expected and rows(result_df.drop("missed_pct")) == expected


def test_destination_weather_window_includes_departure_and_arrival_times(spark, timed):
    weather_df = create_clean_weather_df(
        spark,
        {"station": "LAX", "valid": "2023-07-01 15:59", "vsby": 0},
        {"station": "LAX", "valid": "2023-07-01 16:00", "vsby": 2, "sknt": 9},
        {"station": "LAX", "valid": "2023-07-01 22:00"},
        {"station": "LAX", "valid": "2023-07-01 22:00", "vsby": 8},
        {"station": "LAX", "valid": "2023-07-01 22:00:01", "sknt": 40},
        {"valid": "2023-07-01 18:00", "sknt": 50},
    )
    base_row = {"CRSArrTime": 1500}
    flights_df = timed(
        base_row, base_row, {"CRSArrTime": 1501}, base_row | {"Dest": "SEA"}
    )
    result_df = timeline.join_destination_weather(flights_df, weather_df).drop(
        *flights_df.columns
    )
    unmatched_row = (0, 0, None, None, None)
    assert rows(result_df) == [
        unmatched_row,
        *[(3, 1, 2, 9, False)] * 2,
        (4, 2, 2, 40, True),
    ]


def test_empty_input_returns_no_rows(spark, timed):
    empty_df = timed()
    assert (
        timeline.add_turnarounds(empty_df).isEmpty()
        and timeline.missed_connections(empty_df).isEmpty()
    )
    assert timeline.join_destination_weather(
        empty_df, create_clean_weather_df(spark)
    ).isEmpty()
