import json

import pytest
from pyspark.sql.functions import spark_partition_id

from legwork.errors import MissingInputError
from legwork.operators.reports import carrier_report
from legwork.plans import publishing
from legwork.sources import documents
from tests.support import flights, rows, settings, values

LEGS = [
    {"Origin": "jfk", "Distance": 1},
    {"Origin": "JFK", "Distance": 2, "OriginCityName": 'Näs "N", \\\n'},
    {
        "Origin": "JFK",
        "Distance": 3,
        "Reporting_Airline": "BB",
        "ArrDelay": 40,
        "NASDelay": 40,
    },
    {"Origin": "BOS", "Distance": None},
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("results")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        publishing.write_reports(flights(spark, *LEGS), str(output_dir))
    return output_dir


def test_json_documents_preserve_order_and_nulls(results):
    reports = {
        file.stem: json.loads(file.read_bytes()) for file in results.glob("[!.]*")
    }
    assert sorted(reports) == sorted(documents.REPORT_NAMES)
    assert reports["overview"]["total_flights"] == 4
    assert [entry["route"] for entry in reports["routes"]] == [
        "JFK-LAX",
        "BOS-LAX",
        "jfk-LAX",
    ]
    assert [entry["city"] for entry in reports["airports"]] == [
        None,
        'Näs "N", \\\n',
        None,
    ]
    assert list(reports["temporal"]) == ["by_month", "by_weekday", "by_hour"]
    assert reports["attribution"]["causes"][0]["cause"] == "Nas"
    assert reports["ripple"]["overall"]["delayed_flights"] == 1


def test_layout_schemas_match_report_schemas(spark):
    for name, build_report in publishing.REPORTS.items():
        report_schema = ", ".join(
            f"{column} {dtype}" for column, dtype in build_report(flights(spark)).dtypes
        )
        assert documents.LAYOUTS[name].schema == report_schema


def test_route_distance_uses_most_frequent_case_variant(spark, results, tmp_path):
    assert values(documents.read_route_distances(spark, str(results))) == [
        ("JFK", "LAX", 2.5)
    ]
    with pytest.raises(MissingInputError, match="unavailable"):
        documents.read_route_distances(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("indent", "extra"),
    [(None, {}), (2, {}), (2, {"note": "a }, { b", "nested": {"a": [1]}})],
)
def test_flat_json_arrays_are_split_across_partitions_regardless_of_indent(
    spark, tmp_path, indent, extra
):
    entries = [{"route": f"A-{i}", **extra} for i in range(40)]
    (tmp_path / "routes.json").write_text(json.dumps(entries, indent=indent))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 150}):
        entries_df = documents.read_entries(spark, str(tmp_path), ["routes"])
        actual = rows(
            entries_df.withColumn("task", spark_partition_id()),
            "position",
            "entry",
            "task",
        )
    assert [(position, json.loads(entry)) for position, entry, _ in actual] == list(
        enumerate(entries, 1)
    )
    assert (len({partition_id for *_, partition_id in actual}) > 1) == (not extra)


# Synthetic JSON arrays with missing or extra delimiters.
@pytest.mark.parametrize(
    ("opening", "comma", "closing", "count"),
    [
        ("[", "", "]", 3),
        ("[", "", "]", 60_000),
        ("[", ",", ",]", 3),
        ("[", ",", "", 3),
        ("[", ",", "]}", 3),
        ("[", ",", "]] junk", 3),
        ("", ",", "]", 3),
    ],
)
def test_rejects_malformed_json_array_of_any_size(
    spark, tmp_path, opening, comma, closing, count
):
    entries = f"{comma}\n".join([json.dumps({"route": "A-B" * 25})] * count)
    (tmp_path / "routes.json").write_text(f"{opening}\n{entries}\n{closing}")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        documents.read_route_distances(spark, str(tmp_path)).collect()
