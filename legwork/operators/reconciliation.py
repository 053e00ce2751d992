"""Deduplicate flight reports, keeping the latest report for each leg."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from legwork.operators.cleaning import (
    cast_flight_types,
    flight_filters,
    project_as_strings,
)
from legwork.operators.days import DAY_SHARD, DayShards, repartition_by_day, shard_key
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.schemas import FLIGHT_COLUMNS, LEG_COLUMNS, REQUIRED_FLIGHT_COLUMNS

# Natural key of a leg. Corrections may change the tail number, and the flight number may be null.
LEG_KEY = tuple(name for name in LEG_COLUMNS if name != "Tail_Number")

COPY = "copy"
SUPERSEDED = "superseded"
UNIDENTIFIED = "unidentified"

_SOURCE_FILE_COLUMN = "source_file"


def deduplicate_reports(
    raw: DataFrame, day_shards: DayShards | None = None
) -> DataFrame:
    """Return each ``source_file``'s distinct typed rows, unfiltered, with counts in ``times``."""
    columns = (*FLIGHT_COLUMNS, _SOURCE_FILE_COLUMN)
    required_columns = (*REQUIRED_FLIGHT_COLUMNS, _SOURCE_FILE_COLUMN)
    projected = project_as_strings(raw, "flight input", columns, required_columns)
    typed = repartition_by_day(cast_flight_types(projected), day_shards)
    grouped = typed.groupBy(*FLIGHT_COLUMNS, _SOURCE_FILE_COLUMN, *shard_key(typed))
    return grouped.agg(count("*").alias("times")).drop(DAY_SHARD)


def select_latest_reports(
    reports: DataFrame, day_shards: DayShards | None = None
) -> DataFrame:
    """Select each leg's report from its last source file, breaking ties by greatest non-key values.

    Expects the output of :func:`deduplicate_reports`. ``completed`` flags reports that pass the
    cleaning filters, ``reports`` and ``versions`` are the leg's total and distinct row counts, and
    ``first_file`` is where it first appeared. With ``day_shards``, the aggregations and a
    subsequent write partitioned by month share a single shuffle.
    """
    keyed_reports = repartition_by_day(reports.filter(_has_leg_key()), day_shards)
    versions = keyed_reports.groupBy(*FLIGHT_COLUMNS, *shard_key(keyed_reports)).agg(
        F.sum("times").alias("times"),
        F.min(_SOURCE_FILE_COLUMN).alias("first_file"),
        F.max(_SOURCE_FILE_COLUMN).alias(_SOURCE_FILE_COLUMN),
    )
    non_key_columns = [name for name in FLIGHT_COLUMNS if name not in LEG_KEY]
    legs = versions.groupBy(*LEG_KEY, *shard_key(versions)).agg(
        F.max(struct(_SOURCE_FILE_COLUMN, *non_key_columns)).alias("current"),
        F.sum("times").alias("reports"),
        count("*").alias("versions"),
        F.min("first_file").alias("first_file"),
    )
    was_flown, is_complete = flight_filters().values()
    completed = coalesce(was_flown & is_complete, lit(False)).alias("completed")
    return legs.select("*", "current.*").select(
        *FLIGHT_COLUMNS,
        _SOURCE_FILE_COLUMN,
        completed,
        "reports",
        "versions",
        "first_file"
    )


def select_discarded_reports(
    reports: DataFrame, latest_reports: DataFrame
) -> DataFrame:
    """Return the discarded reports, each with a ``reason`` and an occurrence count in ``times``."""
    leg_key = struct(*LEG_KEY).alias("_leg")
    record = struct(*FLIGHT_COLUMNS)
    duplicated_legs = latest_reports.filter(col("reports") > 1).select(
        leg_key, record.alias("_current"), col(_SOURCE_FILE_COLUMN).alias("_file")
    )
    # Legs with one report have nothing to discard. Prefilter by key hash to avoid shuffling them.
    key_hash = xxhash64("_leg").alias("_digest")
    duplicated_hashes = broadcast_if_small(
        duplicated_legs.select(key_hash, lit(True).alias("_repeated")).distinct()
    )
    flagged = join_lookup(
        reports.select("*", leg_key).select("*", key_hash),
        duplicated_hashes,
        ["_digest"],
    )
    candidates = join_lookup(
        flagged.filter(col("_repeated") | ~_has_leg_key()), duplicated_legs, ["_leg"]
    )
    matches_latest = col("_current").isNull() | (record == col("_current"))
    is_latest = (
        _has_leg_key()
        & matches_latest
        & col(_SOURCE_FILE_COLUMN).eqNullSafe(coalesce("_file", _SOURCE_FILE_COLUMN))
    )
    reason = (
        when(~_has_leg_key(), UNIDENTIFIED)
        .when(matches_latest, COPY)
        .otherwise(SUPERSEDED)
    )
    discarded_count = col("times") - is_latest.cast("int")
    discarded = candidates.select(
        *FLIGHT_COLUMNS,
        _SOURCE_FILE_COLUMN,
        reason.alias("reason"),
        discarded_count.alias("times")
    )
    return discarded.filter(col("times") > 0)


def _has_leg_key() -> Column:
    has_key = lit(True)
    for name in LEG_KEY:
        if name != "Flight_Number_Reporting_Airline":
            has_key &= col(name).isNotNull()
    return has_key
