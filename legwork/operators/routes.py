"""Comparisons, rankings and lookups derived from the route report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    min_by,
    struct,
    upper,
    when,
)

from legwork.functions.figures import bucketize
from legwork.functions.parsing import airport_code, non_empty
from legwork.operators.airports import DELAY_THRESHOLDS
from legwork.operators.carriers import ON_TIME_THRESHOLDS
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.operators.ordering import rank_rows
from legwork.schemas import ROUTE_COLUMNS

_COMPARISON_METRICS = ("avg_arr_delay_min", "avg_dep_delay_min", "on_time_rate_pct")


def compare_reverse_routes(routes: DataFrame) -> DataFrame:
    """Join each route to its reverse and label the direction with the better on-time rate."""
    outbound = routes.select(*ROUTE_COLUMNS, *_COMPARISON_METRICS)
    reverse = outbound.toDF(
        "Dest", "Origin", *(f"return_{name}" for name in _COMPARISON_METRICS)
    )
    on_time_gap = F.round(col("on_time_rate_pct") - col("return_on_time_rate_pct"), 2)
    return outbound.join(reverse, list(ROUTE_COLUMNS), "left").withColumns(
        {
            "on_time_gap": on_time_gap,
            "better": when(on_time_gap > 0, "outbound").when(
                on_time_gap <= 0, "return"
            ),
            "delay_band": bucketize("avg_arr_delay_min", DELAY_THRESHOLDS),
            "on_time_band": bucketize("on_time_rate_pct", ON_TIME_THRESHOLDS),
        }
    )


def worst_routes_by_origin(
    routes: DataFrame, k: int = 10, origin: str | None = None
) -> DataFrame:
    """Return the top ``k`` routes by mean arrival delay for each origin, or only for ``origin``."""
    filtered = routes if origin is None else routes.filter(col("Origin") == origin)
    ranked = rank_rows(
        filtered, [desc("avg_arr_delay_min"), "Dest"], k, within=["Origin"]
    )
    return ranked.select("Origin", "rank", "Dest", "total_flights", "avg_arr_delay_min")


def served_airports(routes: DataFrame) -> DataFrame:
    """Return the distinct origins and destinations of routes or flights as ``airport_code``."""
    return routes.select(
        explode(array(*ROUTE_COLUMNS)).alias("airport_code")
    ).distinct()


def airport_codes(routes: DataFrame) -> DataFrame:
    """Return the served airports with their ``position`` in sorted order."""
    return rank_rows(served_airports(routes), ["airport_code"], name="position")


def lookup_routes(lookups: DataFrame, routes: DataFrame) -> DataFrame:
    """Return a status and route metrics for each lookup (``lookup_id``, ``origin``, ``dest``).

    Input codes are normalised for case and surrounding whitespace. The status is ``blank``,
    ``same_airport``, ``not_found`` or ``found``.
    """
    normalised = lookups.select(
        "lookup_id",
        *(
            non_empty(airport_code(col(name.lower()))).alias(name)
            for name in ROUTE_COLUMNS
        ),
    )
    origin, dest = col("Origin"), col("Dest")
    joined = join_lookup(
        normalised, broadcast_if_small(routes.filter(origin != dest)), ROUTE_COLUMNS
    )
    status = (
        when(origin.isNull() | dest.isNull(), "blank")
        .when(origin == dest, "same_airport")
        .when(col("route").isNull(), "not_found")
        .otherwise("found")
    )
    return joined.select(
        "lookup_id", status.alias("status"), *routes.drop(*ROUTE_COLUMNS).columns
    )


def lookup_route(routes: DataFrame, origin: str, dest: str) -> DataFrame:
    """Return the report row, if any, for two different airports after normalising their codes."""
    origin_code = airport_code(lit(origin))
    dest_code = airport_code(lit(dest))
    return routes.filter(
        (col("Origin") == origin_code)
        & (col("Dest") == dest_code)
        & (origin_code != dest_code)
    )


def route_distances(routes: DataFrame) -> DataFrame:
    """Return one ``Distance`` per upper-cased route, from the variant with the most flights."""
    with_distance = routes.filter(col("avg_distance_miles").isNotNull())
    sort_key = struct(-col("total_flights"), "route")
    return with_distance.groupBy(
        *(upper(name).alias(name) for name in ROUTE_COLUMNS)
    ).agg(min_by("avg_distance_miles", sort_key).alias("Distance"))
