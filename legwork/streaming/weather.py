"""Streaming jobs that incrementally update tables from raw weather observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    sequence,
    transform,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from legwork.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE, utc_date
from legwork.operators.cleaning import clean_weather
from legwork.operators.spells import (
    MAX_GAP_MINUTES,
    SPELL_KEY,
    is_adverse,
    merge_spells,
    build_partial_spells,
)
from legwork.operators.weather import HOUR_KEY, aggregate_hourly_weather
from legwork.sources.versions import KeyedTable
from legwork.streaming.common import start_batches, start_upserts
from legwork.workspace import materialize

_DAY = "day"


def hourly_weather_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_hourly_weather`."""
    return KeyedTable(spark, path, HOUR_KEY, dated_by="obs_date")


def stream_hourly_weather(
    raw: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update hourly weather. Late observations are applied regardless of age."""
    hourly_df = aggregate_hourly_weather(clean_weather(raw), with_counts=True)
    return start_upserts(hourly_df, hourly_weather_table(raw.sparkSession, path), every)


def stream_adverse_weather(
    raw: DataFrame,
    path: str,
    every: str | None = None,
    max_pause_minutes: int = MAX_GAP_MINUTES,
) -> StreamingQuery:
    """Incrementally update each station's adverse weather spells, including any ongoing spell.

    Spark's session windows emit a session only after the watermark closes it, so the output table
    serves as the state instead, with one row per spell per day. Each micro-batch reads only the
    days within ``max_pause_minutes`` of its observations and is merged into those spells. If a
    late observation merges a spell into an earlier one, it is tombstoned with a count of 0.
    """
    table = _spell_table(raw.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = build_partial_spells(batch_df, max_pause_minutes)
        existing_df = new_df.limit(0)
        if not table.is_empty():
            keys_df = new_df.select(
                "iata_code", _explode_spell_dates(max_pause_minutes).alias(_DAY)
            )
            existing_df = materialize(
                _drop_tombstones(table.read(keys_df)).drop(_DAY).distinct()
            )
        merged_df = merge_spells(new_df.unionByName(existing_df), max_pause_minutes)
        table.upsert(
            _diff_spells(existing_df, merged_df).withColumn(
                _DAY, _explode_spell_dates()
            ),
            batch_id,
        )

    observations = clean_weather(raw).select(
        "iata_code", "obs_time", "vsby", "sknt", "wxcodes"
    )
    return start_batches(observations.filter(is_adverse()), process_batch, path, every)


def read_spells(spark: SparkSession, path: str) -> DataFrame:
    """Read the current spells from the table maintained by :func:`stream_adverse_weather`."""
    spells = _drop_tombstones(_spell_table(spark, path).read())
    return spells.filter(col(_DAY) == utc_date(col("spell_start"))).drop(_DAY)


def _spell_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, (*SPELL_KEY, _DAY), dated_by=_DAY)


def _explode_spell_dates(padding_minutes: int = 0) -> Column:
    """Explode a spell into the UTC dates that it overlaps after padding both ends."""
    padding = padding_minutes * SECONDS_PER_MINUTE
    bounds = unix_seconds("spell_start") - padding, unix_seconds("spell_end") + padding
    days = sequence(*(floor(bound / SECONDS_PER_DAY).cast("int") for bound in bounds))
    return explode(transform(days, lambda day: date_from_unix_date(day)))


def _diff_spells(existing_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return new and updated spells, plus tombstones (a count of 0) for deleted spells."""
    old_df = existing_df.select(*SPELL_KEY, "observations", "spell_end").toDF(
        *SPELL_KEY, "before", "end"
    )
    joined_df = merged_df.join(old_df, list(SPELL_KEY), "full").fillna(
        0, ["observations", "before"]
    )
    changed_df = joined_df.filter(col("observations") != col("before"))
    return changed_df.withColumn("spell_end", coalesce("spell_end", "end")).drop(
        "before", "end"
    )


def _drop_tombstones(spells: DataFrame) -> DataFrame:
    return spells.filter(col("observations") > 0)
