import random

import pytest

from legwork.operators import (
    airports,
    carriers,
    distributions,
    paging,
    reports,
    routes,
    search,
)
from legwork.queries.inputs import Inputs
from legwork.sources.documents import LAYOUTS
from legwork.sources.tables import create_small_dataframe
from tests.support import get_data_dir, flights, rows, values


def create_carrier_report_df(spark, *carrier_metrics):
    """Build a carrier report from tuples of airline, on-time rate and two delay-cause means."""
    data = [
        (code, 1, 1.1, 2.25, rate, a, b, None, None, None)
        for code, rate, a, b in carrier_metrics
    ]
    return create_small_dataframe(spark, data, LAYOUTS["carriers"].schema)


def test_fifteen_minute_delay_counts_as_on_time(spark):
    report_df = reports.overview(
        flights(spark, *({"ArrDelay": d} for d in (20, -5, 15, 40, 10)))
    )
    assert values(report_df) == [(5, 16.0, 0.0, 60.0, 0.0, 0.0)]


def test_reports_handle_empty_input(spark):
    empty_df = flights(spark)
    assert values(reports.overview(empty_df)) == [(0, None, None, None, None, None)]
    assert values(reports.propagation_report(empty_df)) == [
        ("overall", "ALL", 0, 0, None, None)
    ]
    expected = [
        (label, n, 0, 0.0, 0)
        for n, label in enumerate(reports.CAUSE_LABELS.values(), 1)
    ]
    assert values(reports.cause_attribution(empty_df)) == expected
    assert carriers.carrier_highlights(reports.carrier_report(empty_df)).isEmpty()


def test_cause_means_skip_nulls_but_not_zeros(spark):
    report_df = reports.carrier_report(
        flights(spark, {"CarrierDelay": 30}, {"CarrierDelay": 0}, {})
    )
    assert values(report_df, "avg_carrier_delay", "avg_nas_delay") == [(15.0, None)]


def test_cause_attribution_percentages(spark):
    minutes_by_cause = {
        "LateAircraftDelay": 184_575_570,
        "CarrierDelay": 175_349_418,
        "NASDelay": 92_504_620,
        "WeatherDelay": 28_105_456,
        "SecurityDelay": 1_005_394,
    }
    attribution_df = reports.cause_attribution(
        flights(spark, minutes_by_cause | {"ArrDelay": 1}, {"NASDelay": 10**9})
    )
    assert values(attribution_df, "share_pct") == [38.33, 36.41, 19.21, 5.84, 0.21]


def test_single_dimension_reports_match_temporal_profile_sections(spark):
    flights_df = Inputs(spark, get_data_dir("sf0.001")).flights()
    profile_rows = rows(
        reports.temporal_profile(flights_df),
        "section",
        "bucket",
        "total_flights",
        "avg_arr_delay_min",
    )
    sections = {
        "by_month": reports.delay_by_month(flights_df),
        "by_weekday": reports.delay_by_weekday(flights_df),
        "by_hour": reports.delay_by_hour(flights_df),
    }
    for name, report_df in sections.items():
        assert [row[:3] for row in rows(report_df)] == [
            row[1:] for row in profile_rows if row[0] == name
        ]


def test_hourly_report_supports_dropping_hour_24_and_adding_bands(spark):
    hourly_df = reports.delay_by_hour(
        flights(spark, {"CRSDepTime": 2400}, {"ArrDelay": 8}), drop_24=True
    )
    banded_df = reports.add_performance_bands(
        hourly_df, "avg_arr_delay_min", airports.DELAY_THRESHOLDS
    )
    assert values(banded_df, "dep_hour", "band") == [(12, 2)]


def test_bottom_ranking_reverses_top_ranking(spark):
    report_df = create_carrier_report_df(
        spark, ("A", 85.0, 0, 0), ("B", 80.0, 0, 0), ("C", 80.0, 0, 0)
    )
    assert rows(carriers.rank_carriers(report_df, "top", 2)) == [
        (1, "A", 85.0, 2),
        (2, "B", 80.0, 1),
    ]
    assert rows(carriers.rank_carriers(report_df, "bottom", 2), "rank", "airline") == [
        (1, "C"),
        (2, "B"),
    ]
    with pytest.raises(ValueError, match="mode"):
        carriers.rank_carriers(report_df, "middle")


def test_carrier_profiles_use_decimal_rounding_and_strict_comparisons(spark):
    report_df = create_carrier_report_df(
        spark, ("A", 81.15, 0.7, 0.35), ("B", 81.15, 1.05, None)
    )
    assert values(carriers.carrier_profile(report_df, "A")) == [("A", 18.9, 1.1, 1.2)]
    assert rows(carriers.carrier_quadrants(report_df), "quadrant") == ["Best", "Best"]
    assert set(values(carriers.carrier_highlights(report_df), "airline")) == {"A"}


def test_missing_carrier_name_falls_back_to_code(spark):
    report_df = create_carrier_report_df(spark, *((code, 80.0, 0, 0) for code in "ABC"))
    names_df = create_small_dataframe(
        spark, [("A", "Alpha"), ("B", "")], "code string, name string"
    )
    assert rows(carriers.attach_carrier_names(report_df, names_df), "airline_name") == [
        "Alpha",
        "B",
        "C",
    ]


def test_min_flights_is_inclusive_and_bbox_boundary_is_exclusive(spark):
    report_df = reports.airport_report(
        flights(spark, {}, {}, {"Origin": "BOS"}, {"Origin": "SEA"})
    )
    coordinates = [("JFK", 50.0, -74.0), ("BOS", 42.0, -71.0), ("SEA", None, -122.0)]
    coordinates_df = create_small_dataframe(
        spark, coordinates, "airport_code string, lat double, lon double"
    )
    assert values(
        airports.list_airports(report_df, coordinates_df, min_flights=2), "airport_code"
    ) == ["JFK"]
    assert values(
        airports.airports_in_bbox(report_df, coordinates_df), "airport_code"
    ) == ["BOS"]
    assert values(airports.airport_network_summary(report_df)) == [(3, 0, 0.0)]


def test_route_comparison_prefers_return_on_tie_and_is_null_for_one_way_routes(spark):
    report_df = reports.route_report(
        flights(spark, {}, {"Origin": "LAX", "Dest": "JFK"}, {"Dest": "SEA"})
    )
    actual = rows(routes.compare_reverse_routes(report_df), "on_time_gap", "better")
    assert actual == [(None, None), (0.0, "return"), (0.0, "return")]
    assert rows(routes.worst_routes_by_origin(report_df, 1, "JFK"), "Dest") == ["LAX"]


def test_route_lookups_report_failure_reason(spark):
    report_df = reports.route_report(flights(spark, {}, {"Dest": "JFK"}))
    lookups = [
        (1, " jfk\t", "Lax"),
        (2, "LAX", "JFK"),
        (3, "JFK", "jfk"),
        (4, " ", "LAX"),
        (5, None, None),
    ]
    results_df = routes.lookup_routes(
        create_small_dataframe(
            spark, lookups, "lookup_id int, origin string, dest string"
        ),
        report_df,
    )
    assert rows(results_df, "lookup_id", "status", "route") == [
        (1, "found", "JFK-LAX"),
        (2, "not_found", None),
        (3, "same_airport", None),
        (4, "blank", None),
        (5, "blank", None),
    ]
    assert values(routes.lookup_route(report_df, "jfk ", "lax"), "route") == ["JFK-LAX"]


def test_pagination_returns_requested_page_in_sort_order(spark):
    report_df = create_small_dataframe(
        spark, ((n, n // 2) for n in range(7)), "key int, figure int"
    )
    page_df = paging.page_report(
        report_df, "figure", ["key"], descending=False, size=3, page=2
    )
    assert rows(page_df, "position", "row_on_page", "key") == [
        (4, 1, 3),
        (5, 2, 4),
        (6, 3, 5),
    ]


def test_substring_search_matches_brute_force(spark):
    rng = random.Random(4)
    cities = [
        None,
        "",
        *("".join(rng.choices("abÖ %\n😀", k=rng.randrange(40))) for _ in range(30)),
    ]
    airport_rows = [(f"C{n}", city, 1) for n, city in enumerate(cities)]
    substrings = [
        city[rng.randrange(5) : rng.randrange(40)].swapcase() for city in cities if city
    ]
    terms = {
        "",
        "_",
        "(",
        "c1",
        "ab" * 30,
        *substrings,
        *(term + "b" for term in substrings),
    }
    matches_df = search.search_airports(
        create_small_dataframe(spark, ([term] for term in terms), "term string"),
        create_small_dataframe(
            spark,
            airport_rows,
            "airport_code string, city string, total_departures int",
        ),
    )
    assert rows(matches_df, "term", "airport_code") == sorted(
        (term, code)
        for term in terms
        for code, city, _ in airport_rows
        if term.lower() in code.lower() or term.lower() in (city or "").lower()
    )


def test_prefixes_are_literal_and_untrimmed(spark):
    codes_df = create_small_dataframe(
        spark, [["ABC"], ["ABA"], ["AXE"], ["abd"]], "airport_code string"
    )
    prefixes_df = create_small_dataframe(
        spark,
        enumerate(["a", "A_", " A", "", None, "abc"]),
        "lookup_id int, term string",
    )
    assert rows(search.match_airport_prefix(prefixes_df, codes_df, k=2)) == [
        (0, 1, "ABA"),
        (0, 2, "ABC"),
        (5, 1, "ABC"),
    ]


def test_distinct_aircraft_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    flights_df = spark.range(120_000).selectExpr(
        "if(id < 10, 'BOS', 'JFK') AS Origin",
        "concat('N', id % 20000) AS Tail_Number",
        "date_add('2022-12-31', cast(id div 40000 AS int)) AS FlightDate",
        "year(FlightDate) AS Year",
    )
    assert rows(distributions.estimate_distinct_aircraft(flights_df)) == [
        ("BOS", "2022", 10, 10, 10),
        ("BOS", "ALL", 10, 10, 10),
        (
            "JFK",
            "2022",
            39_990,
            pytest.approx(20_000, rel=0.03),
            pytest.approx(20_000, rel=0.03),
        ),
        (
            "JFK",
            "2023",
            80_000,
            pytest.approx(20_000, rel=0.03),
            pytest.approx(40_000, rel=0.03),
        ),
        (
            "JFK",
            "ALL",
            119_990,
            pytest.approx(20_000, rel=0.03),
            pytest.approx(60_000, rel=0.03),
        ),
    ]
