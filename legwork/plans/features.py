"""Feature jobs: build or incrementally refresh the 57-column feature table from the clean tables.

Both output tables have a metadata file recording their ``basis``: per-month fingerprints of the
input files. Comparing these with the current fingerprints identifies stale partitions.
"""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from legwork.operators import quality
from legwork.operators.days import DAY_SHARD, DayShards
from legwork.operators.features import complete_features, build_leg_features
from legwork.operators.history import attach_history
from legwork.operators.months import (
    MAX_SHARD_ROWS,
    Month,
    MonthCounts,
    in_months,
    count_rows_by_month,
    with_adjacent_months,
)
from legwork.operators.rotations import rotation_features
from legwork.operators.weather import flights_with_weather
from legwork.plans import layout
from legwork.schemas import (
    FEATURE_COLUMNS,
    HISTORY_COLUMNS,
    LAST_TRAINING_YEAR,
    ROTATION_COLUMNS,
)
from legwork.session import run_concurrently
from legwork.sources import tables
from legwork.sources.files import Storage
from legwork.workspace import temporary_results

log = logging.getLogger(__name__)

# Per flight month: fingerprints of its flights, its own and adjacent months' weather, and the zones.
InputFingerprints = dict[Month, dict[str, str]]

_FINGERPRINTS_FILE = "_basis.json"


def read_features(
    spark: SparkSession, processed: str, years: list[int] | None = None
) -> DataFrame:
    """Read the feature table, optionally filtered to the given years."""
    return tables.read_partitioned(spark, f"{processed}/{layout.FEATURES}", years)


def run_feature_job(
    spark: SparkSession,
    processed: str,
    zones: DataFrame,
    through_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Write the weather checkpoint, then write and return the feature table."""
    with temporary_results(spark):
        legs, counts = _store_checkpoint(spark, processed, zones, with_rotations=True)
        return _store_features(legs, processed, counts, through_year)


def store_flights_with_weather(
    spark: SparkSession, processed: str, zones: DataFrame
) -> DataFrame:
    """Write the checkpoint ``flights_with_weather``.

    A complete checkpoint that was made from the same tables and zones is kept, so a job that
    stopped after it does not repeat the join.
    """
    return _store_checkpoint(spark, processed, zones)[0]


def store_features(
    spark: SparkSession, processed: str, through_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Overwrite the feature table from the checkpoint, verify it and log its coverage."""
    counts = count_rows_by_month(
        tables.read_partitioned(spark, f"{processed}/{layout.FLIGHTS_CLEAN}")
    )
    with_weather = tables.read_partitioned(
        spark, f"{processed}/{layout.FLIGHTS_WITH_WEATHER}"
    )
    return _store_features(with_weather, processed, counts, through_year)


def refresh_features(
    spark: SparkSession,
    processed: str,
    zones: DataFrame,
    through_year: int = LAST_TRAINING_YEAR,
) -> list[Month]:
    """Incrementally refresh the feature table after a load and return the rebuilt months.

    Rotations never span dates, so only months with new flights or weather are joined and sorted
    again. If flights were added to the training years, the remaining months have only their history
    columns recomputed. If a stored month no longer has any flights, both tables are fully rebuilt.
    Input fingerprints are written last, so rerunning an interrupted refresh completes it.
    """
    with temporary_results(spark):
        return _refresh_stale_months(spark, processed, zones, through_year)


def report_coverage(coverage: Iterable[Row]) -> bool:
    """Log coverage checks, and return whether enough hub flights have weather; warn if not."""
    meets_threshold = True
    for name, total, matched, coverage_pct in coverage:
        log.info("%s: %d of %d rows (%s%%)", name, matched, total, coverage_pct)
        if (
            name == "weather_hubs"
            and matched * 100 < total * quality.MIN_HUB_WEATHER_PCT
        ):
            log.warning(
                "under %s%% of hub flights have weather", quality.MIN_HUB_WEATHER_PCT
            )
            meets_threshold = False
    return meets_threshold


def _refresh_stale_months(
    spark: SparkSession, processed: str, zones: DataFrame, through_year: int
) -> list[Month]:
    checkpoint_path = f"{processed}/{layout.FLIGHTS_WITH_WEATHER}"
    features_path = f"{processed}/{layout.FEATURES}"
    flights, weather = _read_clean_tables(spark, processed)
    basis = _compute_input_fingerprints(spark, processed, zones)
    counts = count_rows_by_month(flights)
    stored_counts = {
        path: _read_month_counts(spark, path)
        for path in (checkpoint_path, features_path)
    }
    if any(months.keys() - counts.keys() for months in stored_counts.values()):
        run_feature_job(spark, processed, zones, through_year)
        return sorted(counts)

    months_to_join = _find_stale_months(
        _read_input_fingerprints(spark, checkpoint_path)[0],
        stored_counts[checkpoint_path],
        basis,
        counts,
    )
    legs = None
    if months_to_join or not tables.is_complete(spark, checkpoint_path):
        flights_to_join = flights.filter(in_months(months_to_join))
        weather_to_join = weather.filter(
            in_months(with_adjacent_months(months_to_join))
        )
        if day_shards := DayShards.of(flights_to_join):
            legs = tables.stash_wide(
                build_leg_features(flights_to_join, weather_to_join, zones, day_shards),
                "legs",
            )
            tables.replace_months(
                legs.drop(*ROTATION_COLUMNS), checkpoint_path, by_month=True
            )
        else:
            tables.replace_months(
                flights_with_weather(flights_to_join, weather_to_join, zones),
                checkpoint_path,
                counts,
            )
        _write_input_fingerprints(spark, checkpoint_path, basis)

    stale_months = _find_stale_months(
        _read_input_fingerprints(spark, features_path)[0],
        stored_counts[features_path],
        basis,
        counts,
    )
    if legs is None or stale_months != months_to_join:
        changed_df = tables.read_partitioned(spark, checkpoint_path).filter(
            in_months(stale_months)
        )
        legs = rotation_features(
            changed_df, {month: counts[month] for month in stale_months}
        )
    base_columns = [name for name in FEATURE_COLUMNS if name not in HISTORY_COLUMNS]
    base_df = legs.select(*base_columns)
    if tables.is_complete(spark, features_path):
        if _history_inputs(
            *_read_input_fingerprints(spark, features_path)
        ) != _history_inputs(basis, through_year):
            unchanged_df = tables.read_partitioned(spark, features_path).filter(
                ~in_months(stale_months)
            )
            base_df = base_df.unionByName(unchanged_df.select(*base_columns))
        elif not stale_months:
            return []
    features = attach_history(base_df, through_year, flights)
    tables.replace_months(features, features_path, by_month=True)
    tables.verify_written(spark, features_path, features.schema, sum(counts.values()))
    _write_input_fingerprints(spark, features_path, basis, through_year)
    log.info(
        "rebuilt %d of the %d months of %s",
        len(stale_months),
        len(counts),
        features_path,
    )
    return stale_months


def _store_checkpoint(
    spark: SparkSession, processed: str, zones: DataFrame, with_rotations: bool = False
) -> tuple[DataFrame, MonthCounts]:
    """Write or reuse the weather checkpoint and return its rows and monthly row counts.

    With ``with_rotations``, the returned rows also include rotation features if they can be
    computed in the same shuffle as the weather join.
    """
    path = f"{processed}/{layout.FLIGHTS_WITH_WEATHER}"
    (flights, weather), basis = run_concurrently(
        spark,
        partial(_read_clean_tables, spark, processed),
        partial(_compute_input_fingerprints, spark, processed, zones),
    )
    counts = count_rows_by_month(flights)
    if (
        tables.is_complete(spark, path)
        and _read_input_fingerprints(spark, path)[0] == basis
    ):
        log.info("resuming from the checkpoint %s", path)
        return tables.read_partitioned(spark, path), counts

    day_shards, legs = DayShards.of(flights), None
    use_single_shuffle = day_shards is not None or not _has_skewed_hour(flights, counts)
    if day_shards is None:
        joined_df = flights_with_weather(
            flights, weather, zones, counts if use_single_shuffle else None
        )
    elif with_rotations:
        legs = tables.stash_wide(
            build_leg_features(flights, weather, zones, day_shards), "legs"
        )
        joined_df = legs.drop(*ROTATION_COLUMNS)
    else:
        joined_df = flights_with_weather(
            flights, weather, zones, by_day=day_shards
        ).drop(DAY_SHARD)
    tables.write_partitioned(joined_df, path, counts, by_month=use_single_shuffle)
    _write_input_fingerprints(spark, path, basis)
    return tables.read_partitioned(spark, path) if legs is None else legs, counts


def _has_skewed_hour(flights: DataFrame, counts: MonthCounts) -> bool:
    """Return whether any origin has more departures in one hour than the per-task row limit."""
    if max(counts.values(), default=0) <= MAX_SHARD_ROWS:
        return False
    hourly_counts = flights.groupBy("Origin", "FlightDate", "DepHour").count()
    return not hourly_counts.filter(hourly_counts["count"] > MAX_SHARD_ROWS).isEmpty()


def _store_features(
    with_weather: DataFrame, processed: str, counts: MonthCounts, through_year: int
) -> DataFrame:
    spark = with_weather.sparkSession
    path = f"{processed}/{layout.FEATURES}"
    if set(ROTATION_COLUMNS) <= set(with_weather.columns):
        features = attach_history(with_weather, through_year)
    else:
        features = complete_features(
            with_weather, through_year, counts, DayShards.of(with_weather)
        )
    tables.write_partitioned(features, path, by_month=True)
    stored_df = tables.verify_written(
        spark, path, features.schema, sum(counts.values())
    )
    basis, _ = _read_input_fingerprints(
        spark, f"{processed}/{layout.FLIGHTS_WITH_WEATHER}"
    )
    _write_input_fingerprints(spark, path, basis, through_year)
    report_coverage(
        quality.enrichment_coverage(stored_df, quality.feature_checks()).collect()
    )
    return stored_df


def _read_clean_tables(spark: SparkSession, processed: str) -> list[DataFrame]:
    paths = (
        f"{processed}/{name}" for name in (layout.FLIGHTS_CLEAN, layout.WEATHER_CLEAN)
    )
    return run_concurrently(
        spark, *(partial(tables.read_partitioned, spark, p) for p in paths)
    )


def _compute_input_fingerprints(
    spark: SparkSession, processed: str, zones: DataFrame
) -> InputFingerprints:
    flight_fingerprints, weather_fingerprints, zone_fingerprint = run_concurrently(
        spark,
        lambda: tables.month_fingerprints(spark, f"{processed}/{layout.FLIGHTS_CLEAN}"),
        lambda: tables.month_fingerprints(spark, f"{processed}/{layout.WEATHER_CLEAN}"),
        lambda: tables.content_fingerprint(zones),
    )
    basis = {}
    for month, flight_fingerprint in flight_fingerprints.items():
        # A local date at a month boundary can fall in the previous or next month in UTC.
        weather_fingerprint = ",".join(
            weather_fingerprints.get(m, "")
            for m in sorted(with_adjacent_months([month]))
        )
        basis[month] = {
            "flights": flight_fingerprint,
            "weather": weather_fingerprint,
            "zones": zone_fingerprint,
        }
    return basis


def _read_month_counts(spark: SparkSession, path: str) -> MonthCounts:
    is_complete = tables.is_complete(spark, path)
    return (
        count_rows_by_month(tables.read_partitioned(spark, path)) if is_complete else {}
    )


def _find_stale_months(
    stored_basis: InputFingerprints,
    stored_counts: MonthCounts,
    basis: InputFingerprints,
    counts: MonthCounts,
) -> list[Month]:
    """Return months with changed inputs or a row count mismatch, e.g. from an interrupted write."""
    return [
        m
        for m in sorted(counts)
        if (stored_basis.get(m), stored_counts.get(m)) != (basis[m], counts[m])
    ]


def _history_inputs(
    basis: InputFingerprints, through_year: int | None
) -> dict[Month, str]:
    training_months = (
        month for month in basis if through_year and month[0] <= through_year
    )
    return {month: basis[month]["flights"] for month in training_months}


def _read_input_fingerprints(
    spark: SparkSession, path: str
) -> tuple[InputFingerprints, int | None]:
    metadata = Storage(spark).read_note(f"{path}/{_FINGERPRINTS_FILE}") or {}
    basis = {
        tuple(month): fingerprints for month, fingerprints in metadata.get("months", [])
    }
    return basis, metadata.get("through_year")


def _write_input_fingerprints(
    spark: SparkSession,
    path: str,
    basis: InputFingerprints,
    through_year: int | None = None,
) -> None:
    metadata = {"through_year": through_year, "months": sorted(basis.items())}
    Storage(spark).write_note(f"{path}/{_FINGERPRINTS_FILE}", metadata)
