"""End-to-end tests for the batch jobs on local files, including recovery from mid-job failures."""

import csv

import pytest
from pyspark.sql.functions import lit

from legwork import cli
from legwork.errors import VerificationError
from legwork.operators.cleaning import clean_flights
from legwork.operators.features import build_features
from legwork.plans import features, incremental, layout, verification
from legwork.sources import tables
from legwork.sources.files import Storage
from tests.support import (
    DEFAULT_LEG,
    assert_same_rows,
    flights,
    create_clean_weather_df,
    raw_flights,
    raw_weather,
    rows,
)

JUNE_LEG = {"FlightDate": "2023-06-30", "CRSDepTime": 2300, "source_file": "june.csv"}
JULY_LEG = {"source_file": "july.csv"}
LATE_ARRIVING_JUNE_LEG = JUNE_LEG | {
    "CRSDepTime": 2200,
    "ArrDelay": 30,
    "source_file": "january.csv",
}
JANUARY_LEG = {"FlightDate": "2024-01-05", "source_file": "january.csv"}
FEBRUARY_LEG = {"FlightDate": "2024-02-05", "source_file": "february.csv"}


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedJobFailure


def write_legs(path, *legs):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, DEFAULT_LEG)
        writer.writeheader()
        writer.writerows(DEFAULT_LEG | leg for leg in legs)


def data_files(folder):
    return {
        file: file.stat().st_mtime_ns
        for file in folder.glob("Year=*/Month=*/*.parquet")
    }


def test_cli_pipeline_from_raw_files_to_reports(spark, tmp_path, capsys):
    raw_dir, processed_dir, results_dir, store_dir = (
        str(tmp_path / name) for name in ("raw", "p", "r", "s")
    )
    write_legs(
        tmp_path / "raw/flights/july.csv",
        {"OriginCityName": "Näs, XX"},
        {"Cancelled": 1},
    )
    assert cli.main(["run-etl", raw_dir, processed_dir]) == 1
    (tmp_path / "raw/weather").mkdir()
    (tmp_path / "raw/weather/east.csv").write_text(
        "# note\nstation,valid,tmpf\nJFK,2023/7/1 16:51,71\n"
    )
    assert cli.main(["run-etl", raw_dir, processed_dir]) == 0
    with pytest.raises(VerificationError, match="flights_with_weather.*features"):
        verification.verify_tables(spark, processed_dir)

    write_legs(tmp_path / "raw/flights/january.csv", JANUARY_LEG)
    for command in (
        ["load-new-months", f"{raw_dir}/flights", processed_dir],
        ["load-new-weather", f"{raw_dir}/weather", processed_dir],
        ["build-features", processed_dir],
        ["verify-tables", processed_dir],
        ["publish-reports", processed_dir, results_dir],
        ["seed-store", results_dir, store_dir],
        ["show-report", store_dir, "airports"],
        ["export-dashboard", store_dir, f"{tmp_path}/export"],
        ["list-airports", store_dir, f"{tmp_path}/none.json", "--min-flights", "1"],
        ["lookup-route", store_dir, "jfk", "lax"],
        ["search", store_dir, "airports", "näs"],
        ["rank-carriers", store_dir],
        ["show-page", store_dir, "routes"],
        [
            "sql",
            processed_dir,
            "SELECT concat(count(*), ' legs at ', max(temperature)) FROM flights",
        ],
    ):
        assert cli.main(command) == 0
    stdout = capsys.readouterr().out
    assert (
        "Näs, XX" in stdout
        and "2 legs at 71.0" in stdout
        and "found |JFK-LAX" in stdout
    )


def test_table_without_data_files_fails_verification(spark, tmp_path):
    for name in layout.DATE_COLUMNS:
        df = (
            create_clean_weather_df(spark)
            if name == layout.WEATHER_CLEAN
            else flights(spark, JUNE_LEG)
        )
        tables.write_partitioned(df, f"{tmp_path}/{name}")
    with pytest.raises(VerificationError, match="weather_clean has no data files"):
        verification.verify_tables(spark, str(tmp_path))
    table_summaries = rows(
        verification.verify_tables(spark, str(tmp_path), allow_empty=True)
    )
    assert table_summaries[-1] == ("weather_clean", 0, 17, 0, None, None)


def test_weather_checkpoint_is_reused_only_for_unchanged_inputs(
    spark, zones, tmp_path, caplog
):
    tables.write_partitioned(
        clean_flights(raw_flights(spark, JULY_LEG)), f"{tmp_path}/flights_clean"
    )
    tables.write_partitioned(
        create_clean_weather_df(spark), f"{tmp_path}/weather_clean"
    )
    features.store_flights_with_weather(spark, str(tmp_path), zones)
    checkpoint_files = data_files(tmp_path / "flights_with_weather")
    assert rows(
        features.run_feature_job(spark, str(tmp_path), zones), "temperature"
    ) == [None]
    assert data_files(tmp_path / "flights_with_weather") == checkpoint_files
    assert "under 99.0% of hub flights" in caplog.text

    tables.write_partitioned(
        create_clean_weather_df(spark, {"tmpf": 70}), f"{tmp_path}/weather_clean"
    )
    assert rows(
        features.store_flights_with_weather(spark, str(tmp_path), zones), "temperature"
    ) == [70]


@pytest.mark.parametrize("stopped_in", [(Storage, "move")])
def test_incremental_load_is_idempotent_after_failure(
    spark, tmp_path, monkeypatch, stopped_in
):
    incremental.load_new_months(raw_flights(spark, JUNE_LEG, JULY_LEG), str(tmp_path))
    files_before = data_files(tmp_path / "flights_clean")
    raw_df = raw_flights(
        spark, JUNE_LEG, JULY_LEG, LATE_ARRIVING_JUNE_LEG, JANUARY_LEG, JANUARY_LEG
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(*stopped_in, stop)
        incremental.load_new_months(raw_df, str(tmp_path))

    incremental.load_new_months(raw_df, str(tmp_path))
    assert incremental.load_new_months(raw_df, str(tmp_path)) == {}
    assert_same_rows(
        tables.read_partitioned(spark, f"{tmp_path}/flights_clean"),
        clean_flights(raw_df),
    )
    assert files_before.items() <= data_files(tmp_path / "flights_clean").items()


def test_refresh_matches_full_build_and_rewrites_only_affected_partitions(
    spark, zones, tmp_path, monkeypatch
):
    processed_dir = str(tmp_path)
    weather_df = create_clean_weather_df(
        spark, {"valid": "2023-07-01 2:10", "tmpf": 60}
    )
    tables.write_partitioned(weather_df, f"{processed_dir}/weather_clean")
    incremental.load_new_months(raw_flights(spark, JUNE_LEG, JULY_LEG), processed_dir)
    features.run_feature_job(spark, processed_dir, zones)

    incremental.load_new_months(
        raw_flights(spark, LATE_ARRIVING_JUNE_LEG, JANUARY_LEG), processed_dir
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(features, "attach_history", stop)
        features.refresh_features(spark, processed_dir, zones)
    assert features.refresh_features(spark, processed_dir, zones) == [
        (2023, 6),
        (2024, 1),
    ]

    files_before = data_files(tmp_path / "features")
    incremental.load_new_months(raw_flights(spark, FEBRUARY_LEG), processed_dir)
    assert features.refresh_features(spark, processed_dir, zones) == [(2024, 2)]
    assert features.refresh_features(spark, processed_dir, zones) == []
    assert files_before.items() < data_files(tmp_path / "features").items()
    all_flights_df = clean_flights(
        raw_flights(
            spark, JUNE_LEG, JULY_LEG, LATE_ARRIVING_JUNE_LEG, JANUARY_LEG, FEBRUARY_LEG
        )
    )
    assert_same_rows(
        features.read_features(spark, processed_dir),
        build_features(all_flights_df, weather_df, zones),
    )


def test_refresh_drops_partition_deleted_from_source(
    spark, zones, tmp_path, monkeypatch
):
    processed_dir = str(tmp_path)
    weather_df = create_clean_weather_df(spark, {"tmpf": 60})
    tables.write_partitioned(weather_df, f"{processed_dir}/weather_clean")
    tables.write_partitioned(
        flights(spark, JUNE_LEG, JULY_LEG), f"{processed_dir}/flights_clean"
    )
    features.run_feature_job(spark, processed_dir, zones)

    monkeypatch.setattr(features, "MAX_SHARD_ROWS", 1)
    remaining_df = flights(spark, JULY_LEG, JULY_LEG)
    tables.write_partitioned(remaining_df, f"{processed_dir}/flights_clean")
    assert features.refresh_features(spark, processed_dir, zones) == [(2023, 7)]
    assert_same_rows(
        features.read_features(spark, processed_dir),
        build_features(remaining_df, weather_df, zones),
    )


def test_late_arriving_weather_refreshes_adjacent_months(spark, zones, tmp_path):
    def load_weather_file(filename, observation):
        raw_df = raw_weather(spark, observation).withColumn(
            "source_file", lit(filename)
        )
        return incremental.load_new_weather(raw_df, None, str(tmp_path))

    incremental.load_new_months(
        raw_flights(spark, JUNE_LEG, JANUARY_LEG), str(tmp_path)
    )
    load_weather_file("first.csv", {"valid": "2024-01-05 17:00", "tmpf": 20})
    assert features.refresh_features(spark, str(tmp_path), zones) == [
        (2023, 6),
        (2024, 1),
    ]
    assert load_weather_file(
        "second.csv", {"valid": "2023-07-01 3:30", "tmpf": 80}
    ) == {(2023, 7): 1}
    assert features.refresh_features(spark, str(tmp_path), zones) == [(2023, 6)]
    assert rows(features.read_features(spark, str(tmp_path)), "temperature") == [20, 80]


def test_feature_job_writes_both_tables_from_one_shuffle(
    spark, zones, tmp_path, monkeypatch
):
    processed_dir = str(tmp_path)
    weather_df = create_clean_weather_df(spark, {"tmpf": 60})
    flights_df = flights(
        spark, JUNE_LEG, LATE_ARRIVING_JUNE_LEG, JULY_LEG, JULY_LEG, JANUARY_LEG
    )
    tables.write_partitioned(weather_df, f"{processed_dir}/weather_clean")
    tables.write_partitioned(flights_df, f"{processed_dir}/flights_clean")
    monkeypatch.setattr(features, "complete_features", stop)
    expected = build_features(flights_df, weather_df, zones).toArrow()
    assert_same_rows(features.run_feature_job(spark, processed_dir, zones), expected)
    checkpoint_df = tables.read_partitioned(
        spark, f"{processed_dir}/flights_with_weather"
    )
    assert_same_rows(checkpoint_df, expected.select(range(43)))


def test_refresh_does_not_repartition_again_on_write(
    spark, zones, tmp_path, monkeypatch
):
    processed_dir = str(tmp_path)
    weather_df = create_clean_weather_df(spark, {"tmpf": 60})
    tables.write_partitioned(weather_df, f"{processed_dir}/weather_clean")
    incremental.load_new_months(raw_flights(spark, JUNE_LEG, JULY_LEG), processed_dir)
    features.run_feature_job(spark, processed_dir, zones)
    incremental.load_new_months(
        raw_flights(spark, LATE_ARRIVING_JUNE_LEG), processed_dir
    )
    monkeypatch.setattr(tables, "_gathered", stop)
    assert features.refresh_features(spark, processed_dir, zones) == [(2023, 6)]
    expected = build_features(
        flights(spark, JUNE_LEG, JULY_LEG, LATE_ARRIVING_JUNE_LEG), weather_df, zones
    )
    assert_same_rows(features.read_features(spark, processed_dir), expected)
