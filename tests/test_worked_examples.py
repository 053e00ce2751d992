"""Small tests with hand-computed results, covering ties, bucket boundaries and empty input."""

from datetime import date

import pytest

from legwork.ml import preprocessing
from legwork.operators import (
    airports,
    carriers,
    history,
    reports,
    rotations,
    routes,
    weather,
)
from legwork.operators.cleaning import parse_flights
from legwork.operators.features import build_features
from legwork.sources.tables import create_small_dataframe
from legwork.workspace import materialize
from tests.support import flights, create_clean_weather_df, raw_flights, rows


@pytest.fixture(scope="module")
def features(spark, zones):
    """Build features for one aircraft's three legs in 2023, plus one leg each in 2024 and 2025."""
    flight_rows = [
        {"DepDelay": 10, "ArrDelay": 16, "WeatherDelay": 9},
        {"CRSDepTime": 1300, "Origin": "LAX", "Dest": "JFK", "ArrDelay": 20},
        {"CRSDepTime": 1400, "Origin": "BNA", "ArrDelay": 15},
        {"FlightDate": "2024-07-01", "ArrDelay": -4},
        {"FlightDate": "2025-01-01", "Tail_Number": None},
    ]
    weather_df = create_clean_weather_df(
        spark, {"tmpf": 70, "vsby": 3, "sknt": 26, "wxcodes": "BR"}
    )
    return materialize(build_features(flights(spark, *flight_rows), weather_df, zones))


def test_cancellations_by_reason(spark):
    flight_rows = [
        {"Cancelled": 1, "CancellationCode": code} for code in ("A", "B", "b", None)
    ]
    flight_rows += [
        {"Cancelled": None, "CancellationCode": "C"},
        {"Diverted": 1},
        {"FlightDate": "?"},
    ]
    report_df = reports.cancellation_report(
        parse_flights(raw_flights(spark, *flight_rows))
    )
    assert rows(report_df) == [("AA", 2023, 6, 4, 1, 66.67, 16.67, 1, 1, 0, 0, 2)]


def test_rolling_window_covers_twelve_calendar_months(spark):
    monthly_delays = [("2022-07-01", 16), ("2023-06-01", 15), ("2023-07-01", 0)]
    flight_rows = [
        {"FlightDate": day, "ArrDelay": delay} for day, delay in monthly_delays
    ]
    flight_rows.append({"Reporting_Airline": "9E"})
    assert rows(reports.carrier_monthly_trend(flights(spark, *flight_rows))) == [
        ("9E", 2023, 7, 1, 100, 100, None, 1),
        ("AA", 2022, 7, 1, 0, 0, None, 1),
        ("AA", 2023, 6, 1, 100, 50, None, 1),
        ("AA", 2023, 7, 1, 100, 100, 0, 2),
    ]


def test_weather_impact_at_adverse_thresholds(features):
    impact_df = weather.weather_delay_impact(features.filter("Year = 2023"))
    assert rows(impact_df) == [
        ("JFK", "has_precipitation", "no", 1, 10, 100, 9),
        ("JFK", "is_high_wind", "yes", 1, 10, 100, 9),
        ("JFK", "is_low_visibility", "no", 1, 10, 100, 9),
        *(
            ("LAX", flag, "unknown", 1, 0, 100, 0)
            for flag in sorted(weather.ADVERSE_FLAGS)
        ),
    ]


def test_delay_by_leg(features):
    assert rows(rotations.delay_by_leg(features)) == [
        ("AA", 1, 2, 6, 0, 6, None, 0, None),
        ("AA", 2, 1, 20, 16, 36, -4, 1, 100),
        ("AA", 3, 1, 15, 20, 51, 5, 1, 0),
    ]


def test_rotation_audit_counts_each_data_quality_issue(spark):
    flights_df = flights(
        spark, {}, {}, {"Tail_Number": ""}, {"CRSDepTime": 1800, "Origin": "LAX"}
    )
    audit_df = rotations.rotation_audit(rotations.rotation_features(flights_df))
    assert rows(audit_df) == [("AA", 2023, 4, 1, 2, 2, 1)]


def test_route_history_excludes_current_day(spark):
    delays = [(1, 15), (1, 16), (2, -1), (9, 99)]
    flights_df = flights(
        spark,
        *(
            {"FlightDate": f"2023-07-0{day}", "ArrDelay": delay}
            for day, delay in delays
        ),
    )
    assert rows(history.route_history_to_date(flights_df).drop("Origin", "Dest")) == [
        (date(2023, 7, 1), 0, None, None),
        (date(2023, 7, 2), 2, 15.5, 0.5),
        (date(2023, 7, 9), 3, 10, 2 / 3),
    ]


def test_carrier_rank_breaks_total_delay_ties_by_code(spark):
    flight_rows = [
        {"Reporting_Airline": "BB", "NASDelay": 0.1, "WeatherDelay": 0.35},
        {"NASDelay": 0.45},
    ]
    matrix_df = carriers.carrier_cause_matrix(
        reports.carrier_report(flights(spark, *flight_rows))
    )
    assert matrix_df.count() == 10
    assert rows(
        matrix_df.filter("minutes > 0"), "carrier_rank", "airline", "cause", "minutes"
    ) == [
        (1, "AA", "NAS", 0.5),
        (2, "BB", "NAS", 0.1),
        (2, "BB", "Weather", 0.4),
    ]


def test_top_airports_are_bucketed_by_rounded_metric(spark):
    metrics = [
        ("B", 100, 14.95),
        ("A", 100, 14.95),
        ("C", 500, 7.94),
        ("SMALL", 99, 50.0),
    ]
    schema = "airport_code string, total_departures long, avg_arr_delay_min double"
    top_df = airports.top_airports(
        create_small_dataframe(spark, metrics, schema), "avg_arr_delay_min", 5, 100
    )
    assert rows(top_df) == [(1, "A", 15, 2), (2, "B", 15, 2), (3, "C", 7.9, 0)]


def test_codes_sort_by_code_point_and_origins_tie_on_rounded_means(spark):
    mean_delays = [("jfk", 1.014), ("ÅES", 0), ("SEA", 1.005)]
    flights_df = flights(
        spark, *({"Origin": origin, "ArrDelay": delay} for origin, delay in mean_delays)
    )
    codes = rows(routes.airport_codes(flights_df), "position", "airport_code")
    assert codes == list(enumerate(["LAX", "SEA", "jfk", "ÅES"], 1))
    assert rows(reports.top_delayed_origins(flights_df, k=2)) == [
        (1, "SEA", 1.01),
        (2, "jfk", 1.01),
    ]


def test_split_summary_and_imputation_stats(features):
    expected = [("test", 1, 0, -4, 0), ("train", 3, 2, 17, 1), ("unused", 1, 0, 0, 0)]
    assert rows(preprocessing.split_summary(features)) == expected
    stats = {
        name: rest
        for name, *rest in rows(preprocessing.compute_imputation_stats(features))
    }
    assert stats["prev_arr_delay"] == [18, 1, 1]
    assert (stats["temperature"], stats["dewpoint"]) == ([70, 2, 1], [0, 3, 1])


def test_operators_handle_empty_input(features):
    empty_df = features.limit(0)
    for operator in (
        reports.cancellation_report,
        reports.carrier_monthly_trend,
        reports.top_delayed_origins,
        weather.weather_delay_impact,
        rotations.delay_by_leg,
        rotations.rotation_audit,
        history.route_history_to_date,
        routes.airport_codes,
        preprocessing.split_summary,
        lambda df: carriers.carrier_cause_matrix(reports.carrier_report(df)),
        lambda df: airports.top_airports(
            reports.airport_report(df), "avg_arr_delay_min"
        ),
    ):
        assert operator(empty_df).isEmpty()
    assert {
        row[1:] for row in rows(preprocessing.compute_imputation_stats(empty_df))
    } == {(0, 0, 0)}
