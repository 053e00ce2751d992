"""Tests that partitioning flights by day produces the same rows and shuffles them only once."""

import re

import pytest
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from legwork.operators import (
    days,
    features,
    reconciliation,
    rotations,
    timeline,
    weather,
)
from legwork.operators.days import DayShards
from legwork.operators.ordering import GROUP_LIMIT_SETTING
from legwork.plans.features import read_features
from legwork.queries.inputs import Inputs
from legwork.sources import tables
from legwork.sources.tables import create_small_dataframe
from legwork.workspace import materialize
from tests.support import (
    assert_same_rows,
    flights,
    create_clean_weather_df,
    get_physical_plan,
    raw_flights,
    raw_weather,
    rows,
    settings,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

LEGS = [
    {"FlightDate": day, "Origin": origin, "CRSDepTime": time, "Tail_Number": tail}
    for day in ("2023-06-29", "2023-06-30", "2023-07-01", "2023-07-02")
    for origin, tail in (("JFK", "N1"), ("LAX", "N1"), ("BNA", None))
    for time in (0, 2300, 2400, 2400)
]


@pytest.fixture(autouse=True)
def a_shard_per_day(monkeypatch):
    monkeypatch.setattr(days, "FULL_SHARD_ROWS", 12)


@pytest.fixture(scope="module")
def clean(spark):
    return materialize(flights(spark, *LEGS))


@pytest.fixture(scope="module")
def seen(spark):
    observations = [
        {
            "station": station,
            "valid": f"2023-07-0{day} {hour}:10",
            "tmpf": hour,
            "sknt": day,
        }
        for station in ("JFK", "LAX")
        for day in range(1, 6)
        for hour in range(24)
    ]
    return materialize(create_clean_weather_df(spark, *observations))


def count_shuffles_with_column(column, df):
    return len(re.findall(rf"\) Exchange\nInput.*{column}", get_physical_plan(df)))


def test_weather_and_rotations_share_one_shuffle(spark, zones, clean, seen):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        features_df = features.build_features(
            clean, seen, broadcast(zones), by_day=DayShards.of(clean)
        )
        assert count_shuffles_with_column("ArrDelay", features_df) == 1
        assert_same_rows(features_df, features.build_features(clean, seen, zones))


def test_skewed_dates_disable_day_sharding(spark):
    dates_df = spark.range(1000).selectExpr(
        "date_from_unix_date(int(least(id, 50))) AS FlightDate"
    )
    assert DayShards.of(dates_df) is None


def test_selects_latest_reports_with_one_shuffle(spark):
    records = [leg | {"source_file": f"{i % 2}.csv"} for i, leg in enumerate(LEGS)]
    raw_df = raw_flights(spark, *records, records[0] | {"FlightDate": None})
    by_day = DayShards.of_raw(raw_df)
    reports_df = materialize(reconciliation.deduplicate_reports(raw_df, by_day))
    assert reports_df.count() == len(records) + 1
    latest_df = reconciliation.select_latest_reports(reports_df, by_day)
    assert count_shuffles_with_column("FlightDate", latest_df) == 1
    assert_same_rows(latest_df, reconciliation.select_latest_reports(reports_df))


def test_weather_join_partitions_are_sized_by_flight_count(spark, zones, monkeypatch):
    input_tables = {
        "raw_flights": raw_flights(spark, *LEGS),
        "raw_weather": raw_weather(spark, {}),
    }
    monkeypatch.setattr(Inputs, "table", lambda _, name: input_tables.get(name, zones))
    monkeypatch.setattr(days, "MIN_TASK_ROWS", 12)
    with settings(spark, NO_AUTO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": 1}):
        joined_df = Inputs(spark, "unused").flights_with_weather()
        assert (
            rows(joined_df.groupBy(spark_partition_id()).count(), "count") == [12] * 4
        )


def test_destination_weather_join_matches_across_date_line(spark, clean, seen):
    zone_rows = [
        ("JFK", "Pacific/Kiritimati"),
        ("LAX", "Etc/GMT+12"),
        ("BNA", "Etc/GMT+11"),
    ]
    zones_df = create_small_dataframe(spark, zone_rows, "iata_code string, tz string")
    inbound_df = clean.withColumns({"Dest": lit("LAX"), "CRSArrTime": lit(2200)})
    legs_df = materialize(timeline.add_scheduled_timestamps(inbound_df, zones_df))
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = timeline.join_destination_weather(
            legs_df, seen, DayShards.of(legs_df)
        )
        assert count_shuffles_with_column("arr_utc_ts", joined_df) == 2
        joined_table = joined_df.toArrow()
    assert max(joined_table["observations"].to_pylist()) > 0
    assert_same_rows(joined_table, timeline.join_destination_weather(legs_df, seen))


def test_rotation_audit_reuses_day_partitioning(clean):
    partitioned_df = days.repartition_by_day(clean, DayShards.of(clean))
    audit_df = rotations.rotation_audit(rotations.rotation_features(partitioned_df))
    assert count_shuffles_with_column("CRSDepTime", audit_df) == 1
    assert_same_rows(
        audit_df, rotations.rotation_audit(rotations.rotation_features(clean))
    )


def test_utc_columns_are_added_after_the_shuffle(spark, clean, seen, zones):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = weather.flights_with_weather(
            clean, seen, zones, by_day=DayShards.of(clean)
        )
        assert count_shuffles_with_column("CRSDepTime", joined_df) == 1
        assert count_shuffles_with_column("dep_utc_ts", joined_df) == 0


def test_oversized_rotation_is_not_split_when_sharded_by_day(spark, zones, clean, seen):
    with settings(spark, NO_AUTO_BROADCAST_CONF | {GROUP_LIMIT_SETTING: 3}):
        features_df = features.build_features(
            clean, seen, zones, by_day=DayShards.of(clean)
        )
        assert "_block" not in get_physical_plan(features_df)
        assert_same_rows(features_df, features.build_features(clean, seen, zones))


def test_stores_features_without_materializing_flights(spark, zones, monkeypatch):
    observation = {"station": "JFK", "valid": "2023-07-01 04:10", "tmpf": 70}
    input_tables = {
        "raw_flights": raw_flights(spark, *LEGS),
        "raw_weather": raw_weather(spark, observation),
    }
    monkeypatch.setattr(Inputs, "table", lambda _, name: input_tables.get(name, zones))
    monkeypatch.delattr(tables, "stash_wide")
    inputs = Inputs(spark, "unused")
    assert_same_rows(read_features(spark, inputs.store_features()), inputs.features())
