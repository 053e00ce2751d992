"""Tests for readers and writers, using synthetic archives and files, some deliberately corrupt."""

import csv
import io
import zipfile
import zlib
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from legwork.errors import MissingColumnsError, MissingInputError, VerificationError
from legwork.queries import ingest
from legwork.queries.inputs import Inputs
from legwork.schemas import FLIGHT_COLUMNS
from legwork.sources import airports, archives, delimited, tables, task_io
from legwork.sources.tables import create_small_dataframe
from legwork.sources.versions import KeyedTable
from tests.support import (
    assert_same_rows,
    get_data_dir,
    flights,
    rows,
    settings,
    values,
)

LEGS_CSV = b'Origin,"Dest",\r\n"J,""K", LAX ,x,surplus\r\n\r\n""\n'


def build_zip(*members, compression=zipfile.ZIP_STORED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


VALID_ZIP = build_zip(
    ("readme.html", b"hello"), ("z.csv", LEGS_CSV), ("a.csv", b"other")
)
PAYLOADS_BY_PATH = {
    "good.zip": VALID_ZIP,
    "month 1/good.zip": VALID_ZIP,
    "cut_off.zip": VALID_ZIP[:-30],
    "damaged.zip": VALID_ZIP.replace(b"surplus", b"surpluz"),
    "error_page.zip": b"<html>not found</html>",
    "upper.zip": build_zip(("LEGS.CSV", LEGS_CSV)),
}


@pytest.fixture
def delivered(spark, tmp_path):
    for name, payload in PAYLOADS_BY_PATH.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(payload)
    return archives.read_archives(spark, str(tmp_path / "in"))


def test_unpacking_skips_bad_archives_and_resumes(delivered, tmp_path):
    output_dir = tmp_path / "raw flights"
    unpacked_result = ("unpacked", "z.csv", len(LEGS_CSV), zlib.crc32(LEGS_CSV))
    expected = [
        ("cut_off.zip", "bad_archive", None, None, None),
        ("damaged.zip", "bad_archive", None, None, None),
        ("error_page.zip", "bad_archive", None, None, None),
        ("good.zip", *unpacked_result),
        ("month 1/good.zip", *unpacked_result),
        ("upper.zip", "no_csv", None, None, None),
    ]
    assert rows(archives.unpack_archives(delivered, str(output_dir))) == expected
    complete_file, truncated_file = sorted(output_dir.iterdir())
    truncated_file.write_bytes(LEGS_CSV[:5])
    original_mtime = complete_file.stat().st_mtime_ns

    assert rows(archives.unpack_archives(delivered, str(output_dir))) == expected
    assert [file.read_bytes() for file in output_dir.iterdir()] == [LEGS_CSV, LEGS_CSV]
    assert complete_file.stat().st_mtime_ns == original_mtime


def test_csv_file_name_prevents_hidden_files_and_path_traversal():
    names = [
        task_io.csv_file_name(name)
        for name in ("../a", "_a", "", "a" * 999, "a/b", "a%2Fb")
    ]
    assert len(set(names)) == len(names)
    assert all(
        name[0].isalnum() and "/" not in name and len(name) < 255 for name in names
    )


def test_read_zipped_csv_maps_columns_by_header(delivered, caplog):
    flights_df = archives.read_zipped_csv(delivered)
    expected = [(None, None, None)] * 2 + [('J,"K', " LAX ", None)] * 2
    assert rows(flights_df, "Origin", "Dest", "ArrDelay") == expected
    assert (
        "bad_archive: 3" in caplog.text
        and "2 file(s) lack the column ArrDelay" in caplog.text
    )
    with pytest.raises(MissingInputError):
        archives.read_zipped_csv(delivered.limit(0))


def test_read_zipped_csv_preserves_rows_across_block_boundaries(spark):
    lines = "".join(f"{n},{'é' * 40}\n" for n in range(30_000))
    payload = build_zip(
        ("big.csv", "Origin,Dest\n" + lines), compression=zipfile.ZIP_DEFLATED
    )
    flights_df = archives.read_zipped_csv(
        create_small_dataframe(
            spark, [("big", payload)], "archive_name string, body binary"
        )
    )
    assert rows(flights_df, "Origin", "Dest") == sorted(
        (str(n), "é" * 40) for n in range(30_000)
    )


def test_archives_are_repartitioned_and_corruption_yields_no_partial_rows(
    spark, tmp_path
):
    payload = build_zip(("big.csv", "Origin\n" + "JFK\n" * 50_000 + "END\n"))
    records = [(f"{n}.zip", VALID_ZIP) for n in range(20)] + [
        ("late", payload.replace(b"END", b"BAD"))
    ]
    archives_df = create_small_dataframe(
        spark, records, "archive_name string, body binary"
    ).coalesce(1)
    assert "late" not in values(archives.read_zipped_csv(archives_df), "archive_name")
    status_df = archives.unpack_archives(archives_df, str(tmp_path))
    assert status_df.select(spark_partition_id()).distinct().count() > 2


def test_archive_ingestion_matches_python_csv_module(spark):
    expected, expected_sizes = [], {}
    for name, payload in values(
        Inputs(spark, get_data_dir("sf0.01")).table("flight_archives")
    ):
        if not zipfile.is_zipfile(io.BytesIO(payload)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(payload))
        for member in [m for m in archive.namelist() if m.endswith(".csv")][:1]:
            expected_sizes[name] = len(archive.read(member))
            records = csv.DictReader(io.StringIO(archive.read(member).decode()))
            expected += [
                (name, *(r.get(column) or None for column in FLIGHT_COLUMNS))
                for r in records
            ]
    schema = ", ".join(
        f"{column} string" for column in ("archive_name", *FLIGHT_COLUMNS)
    )
    assert_same_rows(
        ingest.read_flight_csv(spark, get_data_dir("sf0.01")),
        create_small_dataframe(spark, expected, schema),
    )
    status_df = ingest.unpack_flight_archives(spark, get_data_dir("sf0.01"))
    assert (
        dict(values(status_df.dropna(), "archive_name", "csv_bytes")) == expected_sizes
    )


def test_csv_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text(
        '\ufeff# note\nstation,valid,tmpf,\n" J,""K",1,#NAME?,\n# note\nBOS\n', "utf-8"
    )
    (tmp_path / "b%20.csv").write_text(
        'VALID,Station\r\n2,Zürich\\\r\n\r\n"",x,surplus\r\n', "utf-8"
    )
    (tmp_path / "empty.csv").write_text("# nothing\n")
    weather_df = delimited.read_weather_csv(
        delimited.list_csv_files(spark, str(tmp_path))
    )
    expected = [
        (' J,"K', "1", "#NAME?"),
        ("BOS", None, None),
        ("Zürich\\", "2", None),
        ("x", None, None),
    ]
    assert rows(weather_df, "station", "valid", "tmpf") == expected

    (tmp_path / "c.csv").write_text("station\nJFK\n")
    with pytest.raises(MissingColumnsError, match="c.csv.*valid"):
        delimited.read_weather_csv(delimited.list_csv_files(spark, str(tmp_path)))


@pytest.mark.parametrize("other_headers", [0, 10])
def test_csv_parsing_is_independent_of_other_input_files(
    spark, tmp_path, other_headers
):
    lines = "\ufeff\nstation,valid\nJFK,1\nstation,valid\n\ufeffBOS,2\n"
    (tmp_path / "z.csv").write_text(lines, "utf-8")
    for i in range(other_headers):
        (tmp_path / f"{i}.csv").write_text(f"a{i},valid,station\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20}):
        weather_df = delimited.read_weather_csv(
            delimited.list_csv_files(spark, str(tmp_path))
        )
        actual = rows(weather_df, "station", "valid")
    assert actual == [("JFK", "1"), ("station", "valid"), ("\ufeffBOS", "2")]


def test_quoted_newline_is_parsed_in_multi_line_mode_and_logged_otherwise(
    spark, tmp_path, caplog
):
    (tmp_path / "a.csv").write_text('# 5" of snow\nstation,valid\n"J\nK",1\nBOS,2\n')
    files = delimited.list_csv_files(spark, str(tmp_path))
    assert rows(delimited.read_weather_csv(files, multi_line=True), "station") == [
        "BOS",
        "J\nK",
    ]
    assert "unclosed quote" not in caplog.text
    delimited.read_weather_csv(files)
    assert "2 line(s)" in caplog.text and "unclosed quote" in caplog.text


@pytest.mark.parametrize("folder", [".", "absent"])
def test_list_csv_files_raises_on_missing_input(spark, tmp_path, folder):
    with pytest.raises(MissingInputError):
        delimited.list_csv_files(spark, str(tmp_path / folder))


def test_parse_weather_files_skips_all_comment_lines(spark):
    file_rows = [
        ("a", "\n#x\r\nvalid,station\r\n1,J#K\n#y\n\n2\n 3,B,C"),
        ("b", "# only\n"),
        ("c", ""),
    ]
    parsed_df = delimited.parse_weather_files(
        create_small_dataframe(spark, file_rows, "file_name string, body string")
    )
    assert rows(parsed_df, "valid", "station", "tmpf") == [
        (" 3", "B", None),
        ("1", "J#K", None),
        ("2", None, None),
    ]


def test_airport_dim_deduplicates_codes_by_lowest_ident(spark, tmp_path):
    path = tmp_path / "airports.csv"
    path.write_text(
        "ident,iata_code,name,latitude_deg,longitude_deg\n"
        'B,JFK,Late,1,2\nA,JFK,"X, ""Y""",north,4\nC,,None,5,6\n'
    )
    assert values(airports.read_airport_dim(spark, str(path))) == [
        ("JFK", 'X, "Y"', None, 4.0)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            '{"A": {"lat": 1}, "b": {"lat": "x", "lon": 2},'
            ' "A": {"lat": 3, "lon": 4, "z": []}, "C": null}',
            [("A", 3.0, 4.0), ("C", None, None), ("b", None, 2.0)],
        ),
        ('[{"A": {"lat": 1}}]', []),
        ('{"A": {"lat": 1}', []),
        ('{"A": {"lat": 1}} junk', []),
        (None, []),
    ],
)
def test_read_airport_coords(spark, tmp_path, text, expected):
    path = tmp_path / airports.COORDINATES_FILE
    if text:
        path.write_text(text)
    assert rows(airports.read_airport_coords(spark, str(path))) == expected


def test_read_partitioned_prunes_unselected_partitions(spark, tmp_path):
    path = tmp_path / "table"
    clean_df = flights(
        spark, {"FlightDate": "2021-01-01"}, {}, {"FlightDate": "2023-08-01"}
    )
    tables.write_partitioned(clean_df, str(path))
    assert_same_rows(
        tables.verify_written(spark, str(path), clean_df.schema, 3), clean_df
    )
    with pytest.raises(VerificationError, match="3 rows instead of 4"):
        tables.verify_written(spark, str(path), clean_df.schema, 4)
    with pytest.raises(VerificationError, match="Dest"):
        tables.verify_written(spark, str(path), clean_df.drop("Dest").schema, 3)

    for file in (
        *path.glob("Year=2021/*/*.parquet"),
        *path.glob("*/Month=8/*.parquet"),
    ):
        file.write_bytes(b"unreadable")
    assert values(
        tables.read_partitioned(spark, str(path), [2023], [6, 7]), "FlightDate"
    ) == [date(2023, 7, 1)]


def test_upsert_handles_replays_uncommitted_writes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("legwork.sources.versions.MERGE_WIDTH", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], dated_by="day")

    def create_batch(**updates):
        records = [
            (key, date(2020 + len(key), 1, 1), value) for key, value in updates.items()
        ]
        return create_small_dataframe(spark, records, "key string, day date, value int")

    table.upsert(create_batch(a=1, bb=1), 0)
    create_batch(a=99).write.parquet(table.versions.folder(1))
    assert rows(table.read(), "key", "value") == [("a", 1), ("bb", 1)]
    table.upsert(create_batch(a=2), 1)
    table.upsert(create_batch(a=99), 1)
    assert rows(table.read(create_batch(a=0).select("day")), "key", "value") == [
        ("a", 2)
    ]
    table.upsert(create_batch(c=3), 2)
    assert table.versions.note(2)["live"] == [1, 2]
    table.upsert(create_batch(), 3)
    assert rows(table.read(), "key", "value") == [("a", 2), ("bb", 1), ("c", 3)]
    assert all("version=3" in file for file in table.read().inputFiles())
