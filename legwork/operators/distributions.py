"""Arrival delay percentiles and approximate distinct aircraft counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from legwork.operators.joins import join_lookup
from legwork.operators.ordering import OrderedScan
from legwork.operators.rotations import ROTATION_KEY, has_tail_number
from legwork.workspace import materialize

# 2^14 registers give the distinct counts a standard error of about 0.8%.
HLL_PRECISION = 14


def delay_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles overall, per carrier and per origin.

    Delay values repeat, so flights are first aggregated into a histogram per group. Percentile p
    is the smallest delay whose cumulative count reaches p percent of the group.
    """
    scope = (
        when(grouping("Reporting_Airline") == 0, "carrier")
        .when(grouping("Origin") == 0, "origin")
        .otherwise("all")
    )
    histograms = materialize(
        flights.groupingSets(
            [["ArrDelay"], ["Reporting_Airline", "ArrDelay"], ["Origin", "ArrDelay"]],
            "Reporting_Airline",
            "Origin",
            "ArrDelay",
        )
        .agg(scope.alias("scope"), count("*").alias("at_delay"))
        .withColumn("item", coalesce("Reporting_Airline", "Origin", lit("ALL")))
        .select("scope", "item", "ArrDelay", "at_delay")
    )
    group_keys = ["scope", "item"]
    sizes = histograms.groupBy(*group_keys).agg(F.sum("at_delay").alias("flights"))
    cumulative_df = OrderedScan(
        group_keys, ["ArrDelay"], {"below": col("at_delay")}
    ).apply(histograms)
    cumulative_x100 = (col("below") + col("at_delay")) * 100
    agg_exprs = (
        F.min(when(cumulative_x100 >= col("flights") * p, col("ArrDelay"))).alias(
            f"p{p}"
        )
        for p in percentiles
    )
    return (
        join_lookup(cumulative_df, sizes, group_keys)
        .groupBy(*group_keys, "flights")
        .agg(*agg_exprs)
    )


def estimate_distinct_aircraft(flights: DataFrame) -> DataFrame:
    """Estimate distinct aircraft and aircraft-days per origin, by year and for ``ALL`` years.

    A single scan builds fixed-size HyperLogLog sketches per year, which are unioned for the
    overall estimates, so no tail numbers are shuffled.
    """
    sketch_inputs = {
        "aircraft": col("Tail_Number"),
        "aircraft_days": xxhash64(*ROTATION_KEY),
    }
    yearly_sketches = (
        flights.filter(has_tail_number())
        .groupBy("Origin", "Year")
        .agg(
            count("*").alias("flights"),
            *(
                hll_sketch_agg(expr, HLL_PRECISION).alias(name)
                for name, expr in sketch_inputs.items()
            ),
        )
    )
    period = explode(array(col("Year").cast("string"), lit("ALL")))
    by_period = yearly_sketches.withColumn("period", period).groupBy("Origin", "period")
    return by_period.agg(
        F.sum("flights").alias("flights"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
