"""Sessionize each station's adverse weather observations into spells, split at long gaps."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_seconds

from legwork.functions.clock import SECONDS_PER_MINUTE
from legwork.operators.weather import (
    HIGH_WIND_KNOTS,
    LOW_VISIBILITY_MILES,
    has_precipitation_code,
)

MAX_GAP_MINUTES = 90
SPELL_KEY = ("iata_code", "spell_start")


def is_adverse() -> Column:
    """Return whether a cleaned observation shows low visibility, high wind or precipitation."""
    return (
        (col("vsby") < LOW_VISIBILITY_MILES)
        | (col("sknt") > HIGH_WIND_KNOTS)
        | has_precipitation_code(col("wxcodes"))
    )


def find_adverse_spells(
    weather: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Return one row per spell with its start, end, observation count and worst readings."""
    return merge_spells(build_partial_spells(weather, max_gap_minutes), max_gap_minutes)


def build_partial_spells(
    weather: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate adverse observations into one partial spell per station and time bucket.

    The bucket width equals the maximum gap, so a bucket's observations all belong to one spell.
    Rows per station are bounded by the number of buckets, regardless of reporting frequency.
    """
    observations = weather.filter(is_adverse()).select(
        "iata_code",
        col("obs_time").alias("spell_start"),
        col("obs_time").alias("spell_end"),
        lit(1).alias("observations"),
        col("vsby").alias("min_visibility"),
        col("sknt").alias("max_wind"),
    )
    time_bucket = floor(
        unix_seconds("spell_start") / (max_gap_minutes * SECONDS_PER_MINUTE)
    )
    return _aggregate_spells(
        observations.groupBy("iata_code", time_bucket.alias("part"))
    )


def merge_spells(
    spells: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Merge full or partial spells that overlap or are at most ``max_gap_minutes`` apart."""
    window = Window.partitionBy("iata_code").orderBy("spell_start")
    prev_max_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = unix_seconds("spell_start") - unix_seconds(prev_max_end)
    flagged = spells.withColumn(
        "opens", gap_seconds > max_gap_minutes * SECONDS_PER_MINUTE
    )
    numbered = flagged.withColumn("part", count_if("opens").over(window))
    return _aggregate_spells(numbered.groupBy("iata_code", "part"))


def _aggregate_spells(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("observations").alias("observations"),
        F.min("min_visibility").alias("min_visibility"),
        F.max("max_wind").alias("max_wind"),
    ).drop("part")
