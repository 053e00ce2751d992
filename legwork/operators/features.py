"""Build the feature table: one row per clean flight with weather, rotation and history features."""

from pyspark.sql import DataFrame

from legwork.operators.days import DayShards, repartition_by_day
from legwork.operators.history import attach_history
from legwork.operators.months import MonthCounts
from legwork.operators.rotations import rotation_features
from legwork.operators.weather import flights_with_weather
from legwork.schemas import FEATURE_COLUMNS, LAST_TRAINING_YEAR


def build_features(
    flights: DataFrame,
    weather: DataFrame,
    time_zones: DataFrame,
    through_year: int = LAST_TRAINING_YEAR,
    by_day: DayShards | None = None,
) -> DataFrame:
    """Build the 57-column feature table from clean flights and weather, one row per input flight.

    Rotations are computed first to keep the weather columns out of their shuffle. That step
    sorts by every input column, so drop unneeded columns from ``flights`` beforehand.
    With ``by_day``, the weather join, rotations and a month-partitioned write share one shuffle.
    """
    if by_day is None:
        legs = flights_with_weather(rotation_features(flights), weather, time_zones)
    else:
        legs = build_leg_features(flights, weather, time_zones, by_day)
    features = attach_history(legs, through_year, flights)
    return features.select(
        *(name for name in FEATURE_COLUMNS if name in features.columns)
    )


def build_leg_features(
    flights: DataFrame, weather: DataFrame, time_zones: DataFrame, by_day: DayShards
) -> DataFrame:
    """Build all features except history, clustered by month, with one shuffle of the flights."""
    with_rotations = rotation_features(repartition_by_day(flights, by_day))
    legs = flights_with_weather(with_rotations, weather, time_zones, by_day=by_day)
    return legs.select(*(name for name in FEATURE_COLUMNS if name in legs.columns))


def complete_features(
    with_weather: DataFrame,
    through_year: int = LAST_TRAINING_YEAR,
    by_month: MonthCounts | None = None,
    by_day: DayShards | None = None,
) -> DataFrame:
    """Build the feature table from weather-enriched flights, partitioning by day or else month."""
    if by_day is None:
        legs = rotation_features(with_weather, by_month)
    else:
        legs = rotation_features(repartition_by_day(with_weather, by_day))
    return attach_history(legs, through_year, with_weather).select(*FEATURE_COLUMNS)
