"""Iterative graph algorithms on the airport network.

Flights are first aggregated to one edge per airport pair. Each superstep then joins the vertex
state to the edges and aggregates the result. Supersteps run in small batches, with a reliable
checkpoint and a convergence check after each batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    rint,
    struct,
    when,
)

from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.operators.routes import served_airports
from legwork.workspace import materialize

PAGE_RANK_STEPS_PER_BURST = 8
PATH_STEPS_PER_BURST = 4


def delay_propagation_centrality(
    legs: DataFrame, damping: float = 0.85, tolerance: float = 9e-5
) -> DataFrame:
    """Score airports by the delay they propagate downstream, over any number of legs.

    Expects rows with rotation features. A leg with inherited delay adds an edge from its origin to
    the aircraft's previous origin, weighted by the inherited minutes. ``score`` is the weighted
    PageRank over those edges.
    """
    has_inherited_delay = col("inherited_delay") > 0
    zero = lit(0.0)
    leg_entries = array(
        _edge(
            col("Origin"),
            when(has_inherited_delay, col("prev_origin")),
            col("inherited_delay"),
        ),
        _edge(col("Dest"), lit(None).cast("string"), zero),
    )
    grouped = legs.select(inline(leg_entries)).groupBy("airport_code", "target")
    graph = materialize(grouped.agg(F.sum("weight").alias("weight")))
    edges = graph.filter(col("target").isNotNull())
    scores = page_rank(
        graph.select("airport_code").distinct(), edges, damping, tolerance
    )
    propagated_delay = edges.groupBy(col("target").alias("airport_code")).agg(
        F.sum("weight").alias("total")
    )
    return scores.join(propagated_delay, "airport_code", "left").select(
        "airport_code", coalesce("total", zero).alias("passed_on_min"), "score"
    )


def page_rank(
    airports: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute weighted PageRank over edges of ``airport_code``, ``target`` and positive ``weight``.

    Any score vector is the exact PageRank for some non-uniform teleport vector: the scores minus
    the inflow along edges. Scores are monotonic in that vector, so once its entries differ by less
    than the relative ``tolerance``, every score is within that relative error of its limit.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    out_weights = edges.groupBy("airport_code").agg(F.sum("weight").alias("total"))
    share = (damping * col("weight") / col("total")).alias("share")
    transitions = join_lookup(edges, out_weights, ["airport_code"]).select(
        "airport_code", "target", share
    )
    edges_with_loops = _add_self_loops(transitions, airports)

    state = airports.withColumn("score", lit(1.0))
    teleport = 1 - damping
    while True:
        for _ in range(PAGE_RANK_STEPS_PER_BURST):
            inflow = coalesce(F.sum(col("score") * col("share")), lit(0.0))
            state = _run_superstep(
                state,
                edges_with_loops,
                score=teleport + inflow,
                implied_jump=_previous_value("score") - inflow,
            )
        state = materialize(state)
        min_teleport, max_teleport, teleport, total_score = state.agg(
            F.min("implied_jump"),
            F.max("implied_jump"),
            avg("implied_jump"),
            F.sum("score"),
        ).first()
        if (
            total_score is None
            or not max_teleport - min_teleport > tolerance * min_teleport
        ):
            return state.select(
                "airport_code", (col("score") / lit(total_score)).alias("score")
            )


def shortest_paths(routes: DataFrame, source: str | None = None) -> DataFrame:
    """Compute the minimum leg count and distance from a source airport to every other airport.

    Expects the route report. ``source`` defaults to the origin with the most flights. Distances use
    only routes with a known, positive length, so the two metrics may follow different paths.
    """
    routes = materialize(
        routes.select("Origin", "Dest", "total_flights", "avg_distance_miles")
    )
    if source is None:
        flights_by_origin = routes.groupBy("Origin").agg(
            F.sum("total_flights").alias("flights")
        )
        source = flights_by_origin.agg(
            min_by("Origin", struct(-col("flights"), "Origin"))
        ).first()[0]

    # Use whole tenths of a mile so that sums are exact and the iteration converges.
    miles = col("avg_distance_miles")
    airports = served_airports(routes)
    edges = routes.select(
        col("Origin").alias("airport_code"),
        col("Dest").alias("target"),
        when(miles > 0, rint(miles * 10)).alias("length"),
    )
    edges_with_loops = _add_self_loops(edges, airports)
    is_self_loop = col("stays")
    state = airports.filter(col("airport_code") == lit(source))
    state = state.withColumns({"legs": lit(0), "tenths": lit(0.0)})
    min_legs = F.min(col("legs") + when(is_self_loop, 0).otherwise(1))
    min_distance = F.min(
        col("tenths") + when(is_self_loop, 0.0).otherwise(col("length"))
    )
    has_converged = min_legs.eqNullSafe(
        _previous_value("legs")
    ) & min_distance.eqNullSafe(_previous_value("tenths"))
    while True:
        for _ in range(PATH_STEPS_PER_BURST):
            state = _run_superstep(
                state,
                edges_with_loops,
                legs=min_legs,
                tenths=min_distance,
                settled=has_converged,
            )
        state = materialize(state)
        if state.filter(~col("settled")).isEmpty():
            break
    return airports.join(state, "airport_code", "left").select(
        lit(source).cast("string").alias("source"),
        "airport_code",
        col("legs").alias("min_legs"),
        (col("tenths") / 10).alias("min_miles"),
    )


def _edge(source: Column, target: Column, weight: Column) -> Column:
    return struct(
        source.alias("airport_code"), target.alias("target"), weight.alias("weight")
    )


def _add_self_loops(edges: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a self-loop to each airport so that its previous state is available in a superstep."""
    self_loops = airports.withColumns(
        {"target": col("airport_code"), "stays": lit(True)}
    )
    return broadcast_if_small(edges.unionByName(self_loops, allowMissingColumns=True))


def _previous_value(name: str) -> Column:
    return F.max(when(col("stays"), col(name)))


def _run_superstep(
    state: DataFrame, edges: DataFrame, **aggregations: Column
) -> DataFrame:
    messages = state.join(edges, "airport_code").groupBy(
        col("target").alias("airport_code")
    )
    return messages.agg(*(expr.alias(name) for name, expr in aggregations.items()))
