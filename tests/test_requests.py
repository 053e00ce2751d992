import pytest

from legwork.operators.requests import (
    REQUEST_FIELDS,
    prepare_requests,
    validate_requests,
)
from legwork.schemas import WEATHER_MEASURES
from legwork.sources.tables import create_small_dataframe
from legwork.workspace import materialize
from tests.support import get_physical_plan, create_requests_df, rows


@pytest.fixture(scope="module")
def distances(spark):
    return create_small_dataframe(
        spark, [("JFK", "LAX", 2475.0)], "Origin string, Dest string, Distance double"
    )


def test_validation_lists_invalid_fields_in_order(spark):
    cases = [
        ({}, ""),
        ({"origin": " jfk\t", "month": "6.0", "dephour": "99", "crsdeptime": " "}, ""),
        ({"depdelay": "soon"}, ""),
        ({"depdelay": "soon", "endpoint": "post"}, "depdelay"),
        (
            {"endpoint": "PRE", "reporting_airline": " ", "month": None},
            "endpoint,reporting_airline,month",
        ),
        (
            {"origin": "JF1", "dest": "LAXX", "flight_leg": "1.5"},
            "origin,dest,flight_leg",
        ),
        (
            {"dest": "LÄX", "distance": "far", "is_high_wind": "3e9"},
            "dest,distance,is_high_wind",
        ),
        ({"temperature": "NaN", "route_total_flights": "1.5"}, "temperature"),
    ]
    requests_df = create_requests_df(spark, *(fields for fields, _ in cases))
    expected = [(n, not errors, errors) for n, (_, errors) in enumerate(cases, start=1)]
    assert rows(validate_requests(requests_df.unionByName(requests_df))) == expected


def test_applies_defaults_and_looks_up_route_distance(spark, distances):
    requests_df = create_requests_df(
        spark,
        {
            "reporting_airline": " aa",
            "origin": "jfk ",
            "distance": "1",
            "depdelay": "9",
        },
    )
    prepared_row = prepare_requests(requests_df.drop("humidity"), distances).first()
    assert {name: prepared_row[name] for name in REQUEST_FIELDS} == {
        **dict.fromkeys(REQUEST_FIELDS, 0),
        **dict.fromkeys(["DepDelay", *WEATHER_MEASURES.values()]),
        "Reporting_Airline": " aa",
        "Origin": "JFK",
        "Dest": "LAX",
        "Month": 7,
        "DayOfWeek": 3,
        "DepHour": 14,
        "CRSDepTime": 1400,
        "Distance": 2475.0,
        "flight_leg": 1,
    }


def test_fields_are_null_for_rejected_requests(spark, distances):
    requests_df = create_requests_df(
        spark,
        {"endpoint": "post", "crsdeptime": "1435"},
        {"origin": "LAX", "dest": "JFK"},
        {"month": "July"},
        {"dephour": "2000000000"},
    )
    prepared_df = prepare_requests(requests_df.unionByName(requests_df), distances)
    assert rows(
        prepared_df, "request_id", "status", "Origin", "CRSDepTime", "DepDelay"
    ) == [
        (1, "ok", "JFK", 1435, 0.0),
        (2, "unknown_route", None, None, None),
        (3, "invalid", None, None, None),
        (4, "ok", "JFK", None, None),
    ]


def test_numeric_fields_are_parsed_once_for_validation_and_conversion(spark, distances):
    cases = {"month": "-0", "humidity": " 1e1 "}, {
        "month": "2147483648",
        "humidity": "1e999",
    }
    prepared_df = prepare_requests(
        materialize(create_requests_df(spark, *cases)), distances
    )
    assert get_physical_plan(prepared_df).count("[eE]") == 1
    assert rows(prepared_df, "request_id", "errors", "Month", "humidity") == [
        (1, "", 0, 10.0),
        (2, "month,humidity", None, None),
    ]
