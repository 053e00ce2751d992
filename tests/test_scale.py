"""Test that skewed keys and large lookups do not change results, and that physical plans scale."""

import random
import re

import pytest
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from legwork.operators import (
    features,
    history,
    reports,
    rotations,
    routes,
    search,
    weather,
)
from legwork.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_lookup,
)
from legwork.operators.months import count_rows_by_month
from legwork.operators.ordering import GROUP_LIMIT_SETTING, OrderedScan, number_rows
from legwork.queries.inputs import Inputs
from legwork.sources.tables import (
    read_partitioned,
    create_small_dataframe,
    write_partitioned,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    flights,
    create_clean_weather_df,
    get_physical_plan,
    rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_LIMIT_SETTING: 1,
}
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scale") / "flights")
    write_partitioned(Inputs(spark, get_data_dir("sf0.001")).flights(), path)
    return path


def test_block_scan_matches_window_scan(spark):
    rng = random.Random(1)
    data = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.choice([None, 1, 5]))
        for n in range(300)
    ]
    df = create_small_dataframe(spark, data, "key string, at int, x int")
    scan = OrderedScan(["key"], [desc("at")], {"before": col("x")}, {"last": col("x")})
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(scan.in_blocks(df), scan.in_windows(df))
        assert rows(number_rows(df, ["at"]), "at", "position") == [
            (n, n + 1) for n in range(300)
        ]


@pytest.mark.parametrize(
    "operator", [rotations.rotation_features, rotations.delay_chains]
)
def test_oversized_rotation_is_split_without_changing_results(spark, operator):
    rng = random.Random(2)
    random_legs = [
        {
            "Tail_Number": rng.choice(["N1", "N1", "N1", None, f"N{n % 9}"]),
            "CRSDepTime": rng.randrange(1100, 1300),
            "ArrDelay": rng.randrange(-10, 60),
        }
        for n in range(200)
    ]
    flights_df = flights(
        spark, *random_legs, *[{"ArrDelay": 20}] * 100, *[{"Tail_Number": None}] * 50
    )
    expected = operator(flights_df).toArrow()
    with settings(spark, NO_COALESCE_CONF | {GROUP_LIMIT_SETTING: 20}):
        result_df = operator(flights_df)
        assert "_block" in get_physical_plan(result_df)
        assert_same_rows(result_df, expected)


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(4000).select(
        lit("same").alias("key"), lit(1).alias("x")
    )
    with settings(spark, NO_COALESCE_CONF | {GROUP_LIMIT_SETTING: 100}):
        scanned_df = OrderedScan(["key"], ["x"], {"before": col("x")}).apply(
            duplicates_df
        )
        assert rows(scanned_df, "before") == list(range(4000))
        partition_counts_df = scanned_df.groupBy(spark_partition_id()).agg(
            count_distinct("before").alias("n")
        )
        assert max(rows(partition_counts_df, "n")) < 2000


def test_propagation_report_sections_reuse_exchange(spark, stored):
    report_df = reports.propagation_report(read_partitioned(spark, stored))
    report_df.collect()
    assert "ReusedExchange" in get_physical_plan(report_df)


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark):
    facts_df = spark.range(100)
    lookup_df = spark.range(10).withColumn("text", lit("x" * 100))
    for limit, strategy in ((10_000, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        with settings(spark, NO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: limit}):
            assert strategy in get_physical_plan(
                join_lookup(facts_df, broadcast_if_small(lookup_df), ["id"])
            )


def test_history_join_returns_same_rows_without_broadcast(spark, stored):
    flights_df = read_partitioned(spark, stored)
    expected = history.attach_history(flights_df).toArrow()
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(history.attach_history(flights_df), expected)


@pytest.mark.parametrize("as_of", [False, True])
def test_skewed_departure_hour_triggers_skew_join(spark, zones, as_of):
    departure_row = (
        weather.add_departure_utc(flights(spark, {}), zones)
        .select("Origin", "FlightDate", "CRSDepTime", "dep_utc_ts")
        .first()
    )
    skewed_df = spark.range(0, 50_000, 1, 8).withColumns(
        {k: when(col("id") > 0, v) for k, v in departure_row.asDict().items()}
    )
    weather_df = create_clean_weather_df(
        spark, {"valid": "2023-07-01 16:00", "tmpf": 70}
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        if as_of:
            joined_df = weather.join_weather_asof(skewed_df, weather_df)
        else:
            joined_df = weather.join_hourly_weather(
                skewed_df, weather.aggregate_hourly_weather(weather_df)
            )
        assert sum(row.temperature == 70 for row in joined_df.collect()) == 49_999
        assert "skew=true" in get_physical_plan(joined_df)


def test_report_prunes_columns_and_partitions(spark, stored):
    plan = get_physical_plan(
        reports.top_delayed_origins(read_partitioned(spark, stored, years=[2022]))
    )
    assert "ReadSchema: struct<Origin:string,ArrDelay:double>" in plan
    assert re.search(r"PartitionFilters: \[.*Year#\d+ = 2022", plan)
    assert "TakeOrderedAndProject" in plan


def test_top_routes_apply_window_group_limit_before_shuffle(spark, stored):
    report_df = reports.route_report(read_partitioned(spark, stored))
    assert "row_number(), 10, Partial" in get_physical_plan(
        routes.worst_routes_by_origin(report_df)
    )


def test_history_join_adds_no_shuffle_to_rotation_features(spark, zones, stored):
    with_weather_df = weather.flights_with_weather(
        read_partitioned(spark, stored), create_clean_weather_df(spark), zones
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        plan = get_physical_plan(features.complete_features(with_weather_df))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(("text", "splits"), [("'same'", 8), ("string(id)", 1)])
def test_only_skewed_month_is_written_to_multiple_files(spark, tmp_path, text, splits):
    skewed_df = spark.range(0, 200_000, 1, splits).selectExpr(
        f"{text} AS text",
        "2023 AS Year",
        "int(if(id % 100 < 98, 1, 2 + id % 2)) AS Month",
    )
    with settings(spark, NO_COALESCE_CONF):
        write_partitioned(skewed_df, str(tmp_path), count_rows_by_month(skewed_df))
    file_counts = [
        len(list(tmp_path.glob(f"*/Month={month}/*.parquet"))) for month in (1, 2, 3)
    ]
    assert file_counts[0] > 2 and file_counts[1:] == [1, 1]


def test_rotation_shuffle_can_also_partition_by_month(spark, stored):
    flights_df = read_partitioned(spark, stored)
    with settings(spark, NO_COALESCE_CONF):
        rotations_df = rotations.rotation_features(
            flights_df, count_rows_by_month(flights_df)
        )
        assert (
            len(
                re.findall(
                    r"^\(\d+\) Exchange", get_physical_plan(rotations_df), re.MULTILINE
                )
            )
            == 1
        )
        month_partitions = set(
            rows(
                rotations_df.withColumn("task", spark_partition_id()),
                "Year",
                "Month",
                "task",
            )
        )
        assert len(month_partitions) == len(count_rows_by_month(flights_df))
    assert_same_rows(rotations_df, rotations.rotation_features(flights_df))


def test_weather_join_can_also_partition_by_month(spark, zones):
    legs = [
        {"FlightDate": flight_date, "Origin": origin, "CRSDepTime": dep_time}
        for flight_date in ("2023-06-30", "2023-07-01")
        for origin in ("JFK", "LAX", "BNA")
        for dep_time in (0, 2300, 2400)
    ]
    flights_df = flights(spark, *legs)
    observations = [
        {"valid": f"2023-07-01 {hour}:10", "tmpf": hour} for hour in range(9)
    ]
    observations += [observation | {"station": "LAX"} for observation in observations]
    weather_df = create_clean_weather_df(spark, *observations)
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = weather.flights_with_weather(
            flights_df, weather_df, broadcast(zones), count_rows_by_month(flights_df)
        )
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput.*ArrDelay", get_physical_plan(joined_df)
                )
            )
            == 1
        )
        with_partition_id_df = joined_df.withColumn("task", spark_partition_id())
        assert len(set(rows(with_partition_id_df, "Month", "task"))) == 2
        assert_same_rows(
            joined_df, weather.flights_with_weather(flights_df, weather_df, zones)
        )
    assert joined_df.filter("has_weather_data = 1").count() == 6


def test_search_does_not_truncate_long_strings(spark):
    city = "".join(random.Random(8).choices("abcdefgh", k=50_000))
    report_df = create_small_dataframe(
        spark,
        [("X", city, 1)],
        "airport_code string, city string, total_departures int",
    )
    terms_df = create_small_dataframe(
        spark, [[city[-30_000:]], [city[:30_000] + "!"]], "term string"
    )
    assert rows(search.search_airports(terms_df, report_df), "term") == [city[-30_000:]]


def test_search_uses_equi_joins(spark, stored):
    terms_df = create_small_dataframe(spark, [["Q"], [""]], "term string")
    matches_df = search.search_routes(
        terms_df, reports.route_report(read_partitioned(spark, stored))
    )
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(matches_df))
