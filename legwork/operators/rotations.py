"""Track aircraft rotations and delay propagation between consecutive legs.

A rotation is all legs with the same tail number and local date. Rotations are normally a handful
of rows, but a placeholder tail number or a heavily duplicated row can cause severe skew, so they
are processed with :class:`~legwork.operators.ordering.OrderedScan`, which splits oversized groups.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    try_sum,
    when,
    xxhash64,
    year,
)

from legwork.functions.clock import minute_of_day
from legwork.functions.figures import is_late, is_on_time, percent, rounded_mean
from legwork.operators.days import shard_key
from legwork.operators.joins import broadcast_if_small
from legwork.operators.months import MonthCounts, plan_month_shards
from legwork.operators.ordering import OrderedScan
from legwork.schemas import FLIGHT_COLUMNS, LEG_COLUMNS

ROTATION_KEY = ("Tail_Number", "FlightDate")

# Legs are sorted by scheduled departure; the other columns are deterministic tie-breakers.
LEG_ORDER = (
    "CRSDepTime",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "Dest",
    "ArrDelay",
)

# The minimal set of flight columns that gives the same leg order as sorting on the full row.
ROTATION_INPUTS = (*LEG_COLUMNS, "ArrDelay")

# Lower bounds of the turnaround report's buckets, in minutes of scheduled ground time.
TURNAROUND_THRESHOLDS = (0, 30, 45, 60, 90, 120)

# A westbound leg can arrive up to this much earlier in local time. More implies a next-day arrival.
MAX_CLOCK_GAIN_MINUTES = 180

_SPREAD, _SHARD = "_spread", "_shard"
_DECIMAL_TYPE = "decimal(38, 15)"


def has_tail_number() -> Column:
    """Return whether a leg has a non-empty tail number and so belongs to a rotation."""
    return col("Tail_Number").isNotNull() & (col("Tail_Number") != "")


def rotation_features(
    flights: DataFrame, by_month: MonthCounts | None = None
) -> DataFrame:
    """Add each leg's position in its rotation and its inherited, cumulative and recovered delay.

    ``flight_leg``
        1-based position in the rotation.
    ``prev_arr_delay``, ``prev_origin``, ``prev_dest``
        The previous leg's values, null on leg 1.
    ``cumulative_delay``, ``cumulative_delay_prior``
        Signed running sum of arrival delays, including and excluding this leg respectively.
    ``inherited_delay``
        The previous arrival delay if positive, else 0.
    ``delay_recovery``
        The previous arrival delay minus this one.

    ``cumulative_delay`` and ``delay_recovery`` include the leg's own outcome, so they are for
    analysis only and would leak the target in prediction. Legs without a tail number are kept:
    their prior delay is 0 and the other seven columns are null.

    If ``by_month`` provides monthly row counts, the shuffle also partitions by month, so the result
    can be written as a partitioned table without another shuffle. Flights already sharded by day
    skip both the shuffle and skew detection, because the shard bounds the size of a rotation.
    """
    scanned = _scan_rotations(
        flights,
        totals={"_legs_before": lit(1), "_delay_before": col("ArrDelay")},
        previous={
            "_delay": col("ArrDelay"),
            "_origin": col("Origin"),
            "_dest": col("Dest"),
        },
        by_month=by_month,
    )
    arr_delay = col("ArrDelay")
    prev_delay = col("_delay")
    prior_total = col("_delay_before")
    features = {
        "flight_leg": (col("_legs_before") + 1).try_cast("int"),
        "prev_arr_delay": prev_delay,
        "prev_origin": col("_origin"),
        "prev_dest": col("_dest"),
        "cumulative_delay": prior_total + arr_delay,
        "inherited_delay": greatest(prev_delay, lit(0.0)),
        "delay_recovery": prev_delay - arr_delay,
    }
    return scanned.select(
        *flights.columns,
        *(
            when(has_tail_number(), value).alias(name)
            for name, value in features.items()
        ),
        when(has_tail_number(), prior_total)
        .otherwise(0.0)
        .alias("cumulative_delay_prior"),
    )


def trace_rotation(flights: DataFrame, min_legs: int = 4, n: int = 1) -> DataFrame:
    """Return the legs of the first ``n`` rotations (by tail, date) with at least ``min_legs``."""
    leg_counts = flights.filter(has_tail_number()).groupBy(*ROTATION_KEY).count()
    selected_keys = (
        leg_counts.filter(col("count") >= min_legs).orderBy(*ROTATION_KEY).limit(n)
    )
    legs = flights.join(broadcast_if_small(selected_keys), list(ROTATION_KEY), "semi")
    return rotation_features(legs).select(
        *ROTATION_KEY,
        "flight_leg",
        "Origin",
        "Dest",
        "CRSDepTime",
        "DepDelay",
        "ArrDelay",
        "prev_arr_delay",
        "inherited_delay",
        "cumulative_delay",
        "delay_recovery",
    )


def delay_by_leg(legs: DataFrame) -> DataFrame:
    """Aggregate delay metrics by carrier and leg number. Requires rotation features."""
    is_prev_late = is_late("prev_arr_delay")
    grouped = legs.filter(has_tail_number()).groupBy(
        col("Reporting_Airline").alias("airline"), "flight_leg"
    )
    return grouped.agg(
        count("*").alias("flights"),
        rounded_mean("ArrDelay").alias("avg_arr_delay_min"),
        rounded_mean("inherited_delay").alias("avg_inherited_min"),
        rounded_mean("cumulative_delay").alias("avg_cumulative_min"),
        rounded_mean("delay_recovery").alias("avg_recovery_min"),
        count_if(is_prev_late).alias("after_late_flights"),
        percent(count_if(is_prev_late & is_late()), count_if(is_prev_late)).alias(
            "still_late_pct"
        ),
    )


def delay_chains(flights: DataFrame) -> DataFrame:
    """Return each run of two or more late legs with its origin, knock-on delay and recovery status.

    This is a gaps-and-islands grouping: legs with the same number of preceding on-time legs form a
    run of late legs followed by at most one on-time leg, which marks the chain's recovery.
    """
    scanned = _scan_rotations(
        flights.filter(has_tail_number()).select(*ROTATION_KEY, *LEG_ORDER),
        totals={"legs_before": lit(1), "run": is_on_time().cast("int")},
        previous={"after_late": is_late()},
    )
    late_leg_number = when(is_late(), col("legs_before") + 1)
    runs = scanned.groupBy(*ROTATION_KEY, _SPREAD, "run").agg(
        F.min(late_leg_number).cast("int").alias("first_leg"),
        count(late_leg_number).cast("int").alias("legs"),
        min_by("Origin", late_leg_number).alias("root_airport"),
        max_by("Dest", late_leg_number).alias("end_airport"),
        min_by("ArrDelay", late_leg_number).alias("root_delay_min"),
        F.sum(when(is_late() & col("after_late"), col("ArrDelay"))).alias(
            "knock_on_min"
        ),
        bool_or(is_on_time()).alias("recovered"),
    )
    return runs.filter(col("legs") >= 2).drop(_SPREAD, "run")


def turnaround_absorption(
    flights: DataFrame, thresholds: Sequence[int] = TURNAROUND_THRESHOLDS
) -> DataFrame:
    """Measure how well turnarounds absorb inbound delay, by carrier and scheduled ground time.

    A turnaround is two consecutive legs that connect at one airport, so both times are in its time
    zone. ``turn_from_min`` is the largest of ``thresholds`` that does not exceed the scheduled
    ground time. Legs are excluded if they are scheduled to depart before the previous leg's
    scheduled arrival, or if that arrival is past midnight.
    """
    dep_minute, arr_minute = (
        minute_of_day(col(name)) for name in ("CRSDepTime", "CRSArrTime")
    )
    is_overnight = coalesce(
        arr_minute < dep_minute - MAX_CLOCK_GAIN_MINUTES, lit(False)
    )
    scanned = _scan_rotations(
        flights.filter(has_tail_number()),
        totals={},
        previous={
            "inbound_delay": col("ArrDelay"),
            "inbound_dest": col("Dest"),
            "inbound_due": when(~is_overnight, arr_minute),
        },
    )
    ground_time = dep_minute - col("inbound_due")
    bucket = array_max(
        array(*(when(ground_time >= bound, bound) for bound in thresholds))
    )
    turnarounds = scanned.filter(
        (col("inbound_dest") == col("Origin")) & (ground_time >= min(thresholds))
    )
    is_inbound_late = is_late("inbound_delay")
    return turnarounds.groupBy(
        col("Reporting_Airline").alias("airline"), bucket.alias("turn_from_min")
    ).agg(
        count("*").alias("turns"),
        count_if(is_inbound_late).alias("late_inbound"),
        rounded_mean(when(is_inbound_late, col("inbound_delay"))).alias(
            "avg_inbound_delay_min"
        ),
        rounded_mean(when(is_inbound_late, col("DepDelay"))).alias(
            "avg_outbound_delay_min"
        ),
        percent(
            count_if(is_inbound_late & is_on_time("DepDelay")),
            count_if(is_inbound_late),
        ).alias("absorbed_pct"),
    )


def rotation_audit(legs: DataFrame) -> DataFrame:
    """Count missing tail numbers, duplicate legs and legs whose origin differs from the previous
    destination, by carrier and year. Requires rotation features.
    """
    has_prev_leg = col("flight_leg") > 1
    counts = {
        "flights": count("*"),
        "without_tail": count_if(~has_tail_number()),
        "repeated_reports": count("*") - 1,
        "linked_legs": count_if(has_prev_leg),
        "broken_links": count_if(has_prev_leg & (col("prev_dest") != col("Origin"))),
    }
    leg_key = [name for name in LEG_COLUMNS if name != "Tail_Number"]
    per_leg = legs.groupBy(*leg_key, *shard_key(legs)).agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    return per_leg.groupBy(
        col("Reporting_Airline").alias("airline"), year("FlightDate").alias("Year")
    ).agg(*(F.sum(name).alias(name) for name in counts))


def aggregate_aircraft_days(flights: DataFrame) -> DataFrame:
    """Return one row per rotation with the features needed to predict its next leg.

    Every aggregate is order-independent and has fixed-size state, so this also runs on a stream
    and never buffers a rotation's legs.
    """
    leg = struct(*LEG_ORDER)
    first_leg, last_leg = F.min(leg), F.max(leg)
    leg_delay, last_delay = (
        greatest(delay, lit(0.0)) for delay in ("ArrDelay", last_leg["ArrDelay"])
    )
    # The last leg is only known after aggregation. Subtract it in decimal to avoid rounding error.
    exact_total = try_sum(leg_delay.try_cast(_DECIMAL_TYPE)) - last_delay.try_cast(
        _DECIMAL_TYPE
    )
    fits_decimal = count(leg_delay.try_cast(_DECIMAL_TYPE)) == count("*")
    inherited_total = coalesce(
        when(fits_decimal, exact_total.cast("double")), F.sum(leg_delay) - last_delay
    )
    rotations = flights.filter(has_tail_number()).groupBy(*ROTATION_KEY)
    return rotations.agg(
        count("*").cast("int").alias("legs"),
        first_leg["Origin"].alias("first_origin"),
        last_leg["Dest"].alias("last_dest"),
        last_leg["ArrDelay"].alias("last_arr_delay"),
        F.sum("ArrDelay").alias("cumulative_delay"),
        inherited_total.alias("inherited_total"),
    )


def _scan_rotations(
    flights: DataFrame,
    totals: Mapping[str, Column],
    previous: Mapping[str, Column] | None = None,
    by_month: MonthCounts | None = None,
) -> DataFrame:
    sort_columns = (*ROTATION_KEY, *LEG_ORDER)
    tie_breakers = [
        name
        for name in FLIGHT_COLUMNS
        if name in flights.columns and name not in sort_columns
    ]
    # Legs without a tail number are not a rotation; salt them to avoid one large sort per day.
    salt = when(has_tail_number(), 0).otherwise(F.hash("Origin", "Dest", "CRSDepTime"))
    salted = flights.withColumn(_SPREAD, salt)
    keys = [*ROTATION_KEY, _SPREAD, *shard_key(flights)]
    scan = OrderedScan(keys, [*LEG_ORDER, *tie_breakers], totals, previous or {})
    if shard_key(flights):
        return scan.in_windows(salted)
    if by_month is None:
        return scan.apply(salted)
    num_partitions, shard_id = plan_month_shards(
        flights.sparkSession, by_month, xxhash64(*scan.keys)
    )
    sharded_scan = replace(
        scan, keys=[*scan.keys, _SHARD], placement=(num_partitions, _SHARD)
    )
    return sharded_scan.apply(salted.withColumn(_SHARD, shard_id))
