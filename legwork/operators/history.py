"""Historical on-time performance features for routes, carriers and origins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    stddev_samp,
    when,
)

from legwork.functions.figures import exact_mean, fraction_where, is_on_time
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.schemas import LAST_TRAINING_YEAR, ROUTE_COLUMNS

# Grouping and join keys for each history dimension.
HISTORY_KEYS = {
    "route": ROUTE_COLUMNS,
    "carrier": ("Reporting_Airline",),
    "origin": ("Origin",),
}


def route_history(
    flights: DataFrame, through_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the flight count, mean arrival delay and on-time fraction per directed route."""
    return _aggregate_history(flights, "route", through_year)


def carrier_history(
    flights: DataFrame, through_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the mean arrival delay and on-time fraction per carrier."""
    return _aggregate_history(flights, "carrier", through_year)


def origin_history(
    flights: DataFrame, through_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the mean and sample standard deviation of the departure delay per origin."""
    return _aggregate_history(flights, "origin", through_year)


def attach_history(
    df: DataFrame,
    through_year: int = LAST_TRAINING_YEAR,
    flights: DataFrame | None = None,
) -> DataFrame:
    """Join history features to rows of any year; keys not seen by ``through_year`` get nulls.

    Route, carrier and origin histories are aggregated in one scan of ``flights`` (default ``df``).
    If they are small enough to broadcast, ``df`` is not shuffled.
    """
    metrics = _history_aggregates()
    group_cols = list(
        dict.fromkeys(name for keys in HISTORY_KEYS.values() for name in keys)
    )
    dimension = (
        when(grouping("Dest") == 0, "route")
        .when(grouping("Origin") == 0, "origin")
        .otherwise("carrier")
    )
    agg_exprs = [
        expr.alias(name) for group in metrics.values() for name, expr in group.items()
    ]
    histories = broadcast_if_small(
        _filter_through_year(df if flights is None else flights, through_year)
        .groupingSets([list(keys) for keys in HISTORY_KEYS.values()], *group_cols)
        .agg(dimension.alias("kind"), *agg_exprs)
    )
    for name, join_keys in HISTORY_KEYS.items():
        history = histories.filter(col("kind") == name).select(
            *join_keys, *metrics[name]
        )
        df = join_lookup(df, history, join_keys)
    return df


def route_history_to_date(flights: DataFrame) -> DataFrame:
    """Compute history per route and flight date from earlier dates only, avoiding target leakage.

    The window runs over daily totals, so a route has at most one row per calendar day.
    """
    daily_totals = flights.groupBy(*ROUTE_COLUMNS, "FlightDate").agg(
        count("*").alias("flights"),
        F.sum("ArrDelay").alias("delay"),
        count_if(is_on_time()).alias("on_time"),
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy("FlightDate")
    prior_window = route_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_flights = F.sum("flights").over(prior_window)
    return daily_totals.select(
        *ROUTE_COLUMNS,
        "FlightDate",
        coalesce(prior_flights, lit(0)).alias("prior_flights"),
        (F.sum("delay").over(prior_window) / prior_flights).alias("prior_avg_delay"),
        (F.sum("on_time").over(prior_window) / prior_flights).alias(
            "prior_on_time_rate"
        ),
    )


def _aggregate_history(
    flights: DataFrame, dimension: str, through_year: int
) -> DataFrame:
    agg_exprs = (
        expr.alias(name) for name, expr in _history_aggregates()[dimension].items()
    )
    return (
        _filter_through_year(flights, through_year)
        .groupBy(*HISTORY_KEYS[dimension])
        .agg(*agg_exprs)
    )


def _filter_through_year(flights: DataFrame, year: int) -> DataFrame:
    return flights.filter(col("Year") <= year)


def _history_aggregates() -> dict[str, dict[str, Column]]:
    mean_delay = exact_mean("ArrDelay")
    on_time_rate = fraction_where(is_on_time())
    return {
        "route": {
            "route_total_flights": count("*"),
            "route_avg_delay": mean_delay,
            "route_on_time_rate": on_time_rate,
        },
        "carrier": {
            "carrier_avg_delay": mean_delay,
            "carrier_on_time_rate": on_time_rate,
        },
        "origin": {
            "origin_avg_dep_delay": exact_mean("DepDelay"),
            "origin_std_dep_delay": stddev_samp("DepDelay"),
        },
    }
