from legwork.operators import history, rotations
from legwork.schemas import HISTORY_COLUMNS
from tests.support import flights, rows, values


def build_daily_legs(*delays, **overrides):
    return [
        {"CRSDepTime": 600 + 100 * n, "ArrDelay": d, **overrides}
        for n, d in enumerate(delays)
    ]


def test_rotation_features_for_single_aircraft_day(spark):
    flights_df = flights(
        spark,
        *reversed(build_daily_legs(20, -5, 15, 40)),
        *build_daily_legs(10, 30, Tail_Number=None),
    )
    columns = ("flight_leg", "prev_arr_delay", "inherited_delay", "cumulative_delay")
    actual = rows(
        rotations.rotation_features(flights_df),
        *columns,
        "cumulative_delay_prior",
        "delay_recovery",
    )
    assert actual == [
        (None, None, None, None, 0, None),
        (None, None, None, None, 0, None),
        (1, None, 0, 20, 0, None),
        (2, 20, 20, 15, 20, 25),
        (3, -5, 0, 30, 15, -20),
        (4, 15, 15, 70, 30, -25),
    ]


def test_ties_are_broken_by_remaining_columns_with_nulls_first(spark):
    flights_df = flights(
        spark,
        {"DepDelay": 4, "ArrDelay": 1},
        {"DepDelay": 3},
        {"DepDelay": 2},
        {"DepDelay": 1, "Flight_Number_Reporting_Airline": None, "ArrDelay": 9},
    )
    actual = rows(rotations.rotation_features(flights_df), "flight_leg", "DepDelay")
    assert actual == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_trace_selects_first_rotation_meeting_min_legs(spark):
    flights_df = flights(
        spark,
        *build_daily_legs(1, 2),
        *build_daily_legs(3, 4, 5, Tail_Number="N2"),
        *build_daily_legs(6, 7, 8, Tail_Number="N3"),
    )
    assert rows(rotations.trace_rotation(flights_df, min_legs=3), "ArrDelay") == [
        3,
        4,
        5,
    ]
    assert rotations.trace_rotation(flights_df).isEmpty()


def test_delay_chains_require_at_least_two_consecutive_late_legs(spark):
    flights_df = flights(
        spark,
        *build_daily_legs(20, 30, 15, 50, 0, 16, 17, 18),
        *build_daily_legs(99, 99, Tail_Number=None),
    )
    chains_df = rotations.delay_chains(flights_df)
    actual = rows(
        chains_df, "first_leg", "legs", "root_delay_min", "knock_on_min", "recovered"
    )
    assert actual == [(1, 2, 20, 30, True), (6, 3, 16, 35, False)]


def test_aircraft_day_inherited_total_excludes_last_leg_delay(spark):
    flights_df = flights(
        spark,
        *build_daily_legs(20, -5),
        {"CRSDepTime": 2300, "ArrDelay": 7, "Dest": "SEA"},
    )
    aircraft_days_df = rotations.aggregate_aircraft_days(flights_df).drop(
        *rotations.ROTATION_KEY
    )
    assert values(aircraft_days_df) == [(3, "JFK", "SEA", 7, 22, 20)]


def test_turnarounds_require_connecting_airports_and_valid_times(spark):
    def build_leg(dep_time, arr_time, origin, dest, dep_delay, arr_delay):
        columns = ("CRSDepTime", "CRSArrTime", "Origin", "Dest", "DepDelay", "ArrDelay")
        return dict(
            zip(columns, (dep_time, arr_time, origin, dest, dep_delay, arr_delay))
        )

    flights_df = flights(
        spark,
        build_leg(600, 750, "A", "B", 0, 40),
        build_leg(820, 1000, "B", "C", 35, 30),
        build_leg(1200, 1300, "C", "D", 0, 20),
        build_leg(1400, 1575, "X", "E", 0, 20),
        build_leg(1700, 1800, "E", "F", 0, 0),
    )
    expected = [("AA", 30, 1, 1, 40, 35, 0), ("AA", 120, 1, 1, 30, 0, 100)]
    assert rows(rotations.turnaround_absorption(flights_df)) == expected


def test_history_ignores_later_years_and_leaves_unseen_keys_null(spark):
    later_year_leg = {"FlightDate": "2024-01-01", "ArrDelay": 500, "DepDelay": 500}
    unseen_keys_leg = later_year_leg | {"Origin": "BOS", "Reporting_Airline": "ZZ"}
    flights_df = flights(
        spark, {"ArrDelay": 15, "DepDelay": 4}, later_year_leg, unseen_keys_leg
    )
    expected_history = (1, 15.0, 1.0, 15.0, 1.0, 4.0, None)
    assert rows(history.attach_history(flights_df), *HISTORY_COLUMNS) == [
        (None,) * 7,
        expected_history,
        expected_history,
    ]


def test_excluded_leg_adds_no_floating_point_error_to_delay_sums(spark):
    legs = []
    for tail_index, excluded_delay in enumerate((20.2, 500.7, 1e17)):
        for dep_time, delay in ((800, excluded_delay), (900, 17.1)):
            legs.append(
                {
                    "Tail_Number": f"first {tail_index}",
                    "CRSDepTime": dep_time,
                    "ArrDelay": delay,
                }
            )
            legs.append(
                legs[-1]
                | {"Tail_Number": f"last {tail_index}", "CRSDepTime": 2000 - dep_time}
            )
    flights_df = flights(spark, *legs)
    chains_df = rotations.delay_chains(flights_df.filter("Tail_Number LIKE 'first%'"))
    aircraft_days_df = rotations.aggregate_aircraft_days(
        flights_df.filter("Tail_Number LIKE 'last%'")
    )
    assert (
        rows(chains_df, "knock_on_min")
        == rows(aircraft_days_df, "inherited_total")
        == [17.1] * 3
    )


def test_turnarounds_exclude_inbound_legs_arriving_after_midnight(spark):
    schedule = [("N1", 2200, 30, 2330), ("N2", 1000, 955, 1030)]
    legs = []
    for tail_number, dep_time, arr_time, next_dep_time in schedule:
        legs.append(
            {"Tail_Number": tail_number, "CRSDepTime": dep_time, "CRSArrTime": arr_time}
        )
        legs.append(
            {"Tail_Number": tail_number, "CRSDepTime": next_dep_time, "Origin": "LAX"}
        )
    turnarounds_df = rotations.turnaround_absorption(flights(spark, *legs))
    assert rows(turnarounds_df, "turn_from_min", "turns") == [(30, 1)]
