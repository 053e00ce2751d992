"""Streaming jobs that incrementally update tables from raw flight legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from legwork.functions.figures import is_late
from legwork.operators.cleaning import clean_flights
from legwork.operators.reports import carrier_report
from legwork.operators.rotations import ROTATION_KEY, aggregate_aircraft_days
from legwork.schemas import MONTH_COLUMNS
from legwork.sources.tables import write_schema
from legwork.sources.versions import KeyedTable
from legwork.streaming.common import start, start_upserts


def stream_clean_flights(
    raw: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Clean incoming flight legs and append them to a partitioned table exactly once.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """
    clean_df = clean_flights(raw).hint("rebalance", *MONTH_COLUMNS)
    write_schema(clean_df, path)
    writer = (
        clean_df.writeStream.format("parquet")
        .partitionBy(*MONTH_COLUMNS)
        .option("path", path)
    )
    return start(writer, path, every)


def daily_carrier_totals(flights: DataFrame) -> DataFrame:
    """Aggregate flights, late flights and total delay by date and carrier for reconciliation."""
    return flights.groupBy("FlightDate", "Reporting_Airline").agg(
        count("*").alias("flights"),
        count_if(is_late()).alias("late_flights"),
        F.sum("ArrDelay").alias("arr_delay_total"),
    )


def carrier_report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_carrier_report`."""
    return KeyedTable(spark, path, ["airline"])


def stream_carrier_report(
    raw: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the carrier report. State is unrounded sums and counts per carrier."""
    table = carrier_report_table(raw.sparkSession, path)
    return start_upserts(carrier_report(clean_flights(raw)), table, every)


def aircraft_day_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_aircraft_days`."""
    return KeyedTable(spark, path, ROTATION_KEY, dated_by="FlightDate")


def stream_aircraft_days(
    raw: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update daily aggregates per aircraft. Legs may arrive out of order."""
    table = aircraft_day_table(raw.sparkSession, path)
    return start_upserts(aggregate_aircraft_days(clean_flights(raw)), table, every)
