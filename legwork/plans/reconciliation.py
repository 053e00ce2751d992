"""Reconciliation job: keep the latest report for each flight leg and quarantine all other rows."""

import logging

from pyspark.sql import DataFrame

from legwork.errors import VerificationError
from legwork.functions.clock import month_partition_columns
from legwork.operators.days import DayShards
from legwork.operators.reconciliation import (
    select_latest_reports,
    deduplicate_reports,
    select_discarded_reports,
)
from legwork.plans import layout
from legwork.session import run_concurrently
from legwork.sources import tables
from legwork.workspace import materialize_parquet

log = logging.getLogger(__name__)


def reconcile_flights(raw_df: DataFrame, processed: str) -> DataFrame:
    """Overwrite the current and quarantine flight tables and return the current table.

    ``raw_df`` must have a ``source_file`` column whose values sort in delivery order. The job fails
    unless the two tables together account for exactly the input row count.
    """
    spark = raw_df.sparkSession
    day_shards = DayShards.of_raw(raw_df)
    reports = materialize_parquet(deduplicate_reports(raw_df, day_shards), "reports")
    current_path = f"{processed}/{layout.FLIGHTS_CURRENT}"
    quarantine_path = f"{processed}/{layout.FLIGHTS_QUARANTINE}"
    latest_df = select_latest_reports(reports, day_shards)
    output_df = latest_df.withColumns(month_partition_columns(latest_df["FlightDate"]))
    tables.write_partitioned(output_df, current_path, by_month=day_shards is not None)
    current_df = tables.read_partitioned(spark, current_path)
    select_discarded_reports(reports, current_df).write.parquet(
        quarantine_path, mode="overwrite"
    )

    reason_counts_df = (
        spark.read.parquet(quarantine_path).groupBy("reason").sum("times")
    )
    input_count, current_count, reason_counts = run_concurrently(
        spark, raw_df.count, current_df.count, reason_counts_df.collect
    )
    log.info(
        "%d rows: %d current, set aside %s",
        input_count,
        current_count,
        dict(reason_counts),
    )
    if (
        output_count := current_count + sum(count for _, count in reason_counts)
    ) != input_count:
        raise VerificationError(
            f"{current_path} and {quarantine_path} account for {output_count} of {input_count} rows"
        )
    return current_df
