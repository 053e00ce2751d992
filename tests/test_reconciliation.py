from legwork.plans.reconciliation import reconcile_flights
from tests.support import raw_flights, rows


def test_keeps_record_from_latest_file_and_records_rejection_reasons(spark, tmp_path):
    first_file = {"source_file": "1.csv"}
    second_file = {"source_file": "2.csv"}
    null_flight_number = {"Flight_Number_Reporting_Airline": None}
    raw_df = raw_flights(
        spark,
        first_file | {"ArrDelay": 99},
        first_file | {"ArrDelay": "99.00"},
        second_file | {"Cancelled": 1, "ArrDelay": None},
        first_file | null_flight_number | {"ArrDelay": 7},
        *[second_file | null_flight_number | {"ArrDelay": 7}] * 3,
        second_file | null_flight_number | {"ArrDelay": 8, "Tail_Number": None},
        first_file | {"Dest": "SEA"},
        first_file | {"Origin": ""},
    )
    current_df = reconcile_flights(raw_df, str(tmp_path))
    columns = (
        "ArrDelay",
        "source_file",
        "completed",
        "reports",
        "versions",
        "first_file",
    )
    assert rows(current_df, *columns) == [
        (None, "2.csv", False, 3, 2, "1.csv"),
        (0, "1.csv", True, 1, 1, "1.csv"),
        (7, "2.csv", True, 5, 2, "1.csv"),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/flights_set_aside")
    assert rows(rejected_df, "reason", "source_file", "ArrDelay", "times") == [
        ("copy", "1.csv", 7, 1),
        ("copy", "2.csv", 7, 2),
        ("superseded", "1.csv", 99, 2),
        ("superseded", "2.csv", 8, 1),
        ("unidentified", "1.csv", 0, 1),
    ]
    assert reconcile_flights(raw_flights(spark), str(tmp_path)).isEmpty()
