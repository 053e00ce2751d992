"""Tests that wide tables are written without unnecessary sorts or shuffles."""

import pytest

from legwork import workspace
from legwork.operators import months
from legwork.operators.cleaning import clean_flights
from legwork.queries import ingest
from legwork.sources import tables
from tests.support import get_physical_plan, raw_flights, raw_weather, rows, settings


@pytest.mark.parametrize(
    ("usual", "inside"), [("1g", 32 << 20), ("16MB", 16 << 20), ("99b", 99)]
)
def test_wide_rows_caps_split_size_until_outermost_context_exits(spark, usual, inside):
    with settings(spark, {workspace.SPLIT_SETTING: usual}):
        with workspace.wide_rows(spark):
            with pytest.raises(KeyError), workspace.wide_rows(spark):
                raise KeyError
            assert spark.conf.get(workspace.SPLIT_SETTING) == str(inside)
        assert spark.conf.get(workspace.SPLIT_SETTING) == usual
        assert spark.conf.get(workspace.OPEN_FILES_SETTING) == "0"


def test_wide_rows_uses_shuffled_hash_join_for_small_partitions(spark):
    large_df, small_df = (
        spark.range(count).repartition(4, "id") for count in (500, 50)
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), workspace.wide_rows(spark):
        joined_df = large_df.join(
            small_df.withColumn("seen", small_df["id"]), "id", "left"
        )
        assert sum(row.seen is None for row in joined_df.collect()) == 450
    assert "ShuffledHashJoin" in get_physical_plan(joined_df)
    assert spark.conf.get(workspace.HASH_JOIN_SETTING) == "0b"


def test_write_partitioned_uses_small_input_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_SPLIT_BYTES", 50_000)
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 25_000)
    month_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "xxhash64(id) x", "2023 Year", "1 Month"
    )
    tables.write_partitioned(
        tables.stash_wide(month_df, "month"), str(tmp_path), by_month=True
    )
    assert len(list(tmp_path.rglob("*.parquet"))) > 4
    assert tables.read_partitioned(spark, str(tmp_path)).count() == 50_000


@pytest.fixture
def monthly(spark, tmp_path, monkeypatch):
    """Create two monthly files, one with a late-arriving row, and forbid repartitioning on write."""
    monkeypatch.setattr(months, "MIN_FILE_ROWS", 4)
    monkeypatch.delattr(tables, "_gathered")
    june_flight = {"FlightDate": "2023-06-30"}
    path = f"{tmp_path}/raw_flights.parquet"
    for flight_rows in ([june_flight] * 6, [{}] * 6 + [june_flight]):
        raw_flights(spark, *flight_rows).coalesce(1).write.parquet(path, mode="append")
    return spark.read.parquet(path)


def test_interleaved_months_are_not_detected_as_clustered(spark, monkeypatch):
    monkeypatch.setattr(months, "MIN_FILE_ROWS", 4)
    mixed_df = raw_flights(
        spark, *({"FlightDate": f"2023-0{1 + n % 9}-01"} for n in range(27))
    )
    assert not months.is_clustered_by_month(mixed_df, "FlightDate")


def test_build_features_writes_clustered_input_without_repartitioning(
    spark, monthly, zones, tmp_path
):
    weather_df = raw_weather(spark, *[{"tmpf": 70}] * 4)
    weather_df.coalesce(1).write.parquet(f"{tmp_path}/raw_weather.parquet")
    zones.write.parquet(f"{tmp_path}/hub_zones.parquet")
    assert (
        rows(ingest.build_features(spark, str(tmp_path)), "temperature")
        == [None] * 7 + [70] * 6
    )
