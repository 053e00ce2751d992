"""Punctuality reports over clean flights or the feature table.

Reports aggregate a few columns with partial aggregation before the shuffle, so skew towards one
carrier or airport adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    floor,
    grouping,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    year,
)

from legwork.functions import clock
from legwork.functions.figures import (
    bucketize,
    fixed_point_sum,
    is_late,
    is_on_time,
    mean_from_fixed_point_sum,
    percent,
    percent_where,
    rounded_mean,
)
from legwork.operators.ordering import rank_rows
from legwork.schemas import ROUTE_COLUMNS

# Carrier report column for the mean of each delay cause.
CAUSE_MEANS = {
    "CarrierDelay": "avg_carrier_delay",
    "WeatherDelay": "avg_weather_delay",
    "NASDelay": "avg_nas_delay",
    "SecurityDelay": "avg_security_delay",
    "LateAircraftDelay": "avg_late_aircraft_delay",
}

# Attribution report label for each delay cause.
CAUSE_LABELS = {
    "CarrierDelay": "Carrier",
    "WeatherDelay": "Weather",
    "NASDelay": "Nas",
    "SecurityDelay": "Security",
    "LateAircraftDelay": "Late Aircraft",
}

# Maps the feed's cancellation codes to their count columns.
CANCELLATION_REASONS = {
    "A": "by_carrier",
    "B": "by_weather",
    "C": "by_nas",
    "D": "by_security",
}

# Mean arrival delay thresholds, in minutes, for classifying a month as moderate or bad.
MONTHLY_DELAY_THRESHOLDS = (4, 8)


def overview(flights: DataFrame) -> DataFrame:
    """Return one row of network-wide metrics. Clean flights have no cancellations or diversions."""
    return flights.agg(
        *_punctuality_metrics(),
        percent_where(col("Cancelled") == 1).alias("cancellation_rate_pct"),
        percent_where(col("Diverted") == 1).alias("diversion_rate_pct"),
    )


def carrier_report(flights: DataFrame) -> DataFrame:
    """Compute flight count, mean delays, on-time rate and mean delay by cause for each carrier.

    Each cause is averaged over the flights that report it.
    """
    cause_means = (
        rounded_mean(cause).alias(name) for cause, name in CAUSE_MEANS.items()
    )
    return flights.groupBy(_airline()).agg(*_punctuality_metrics(), *cause_means)


def airport_report(flights: DataFrame) -> DataFrame:
    """Return the departure count, mean delays, delay rates and city for each origin airport."""
    # min() on a string column would make Spark sort all flights, so pre-aggregate by city first.
    delay_columns = {"dep": "DepDelay", "arr": "ArrDelay"}
    city_totals = flights.groupBy("Origin", "OriginCityName").agg(
        F.count("*").alias("flights"),
        *(
            fixed_point_sum(column).alias(f"{prefix}_total")
            for prefix, column in delay_columns.items()
        ),
        *(
            count_if(is_late(column)).alias(f"{prefix}_late")
            for prefix, column in delay_columns.items()
        ),
    )
    departure_count, metrics = F.sum("flights"), []
    for prefix in delay_columns:
        mean_delay = F.round(
            mean_from_fixed_point_sum(F.sum(f"{prefix}_total"), departure_count), 2
        )
        delay_rate = percent(F.sum(f"{prefix}_late"), departure_count)
        metrics += [
            mean_delay.alias(f"avg_{prefix}_delay_min"),
            delay_rate.alias(f"{prefix}_delay_rate_pct"),
        ]
    return city_totals.groupBy(col("Origin").alias("airport_code")).agg(
        departure_count.alias("total_departures"),
        *metrics,
        F.min("OriginCityName").alias("city"),
    )


def route_report(flights: DataFrame) -> DataFrame:
    """Return label, flight count, mean delays, on-time rate and mean distance by directed route."""
    return flights.groupBy(*ROUTE_COLUMNS).agg(
        concat_ws("-", *ROUTE_COLUMNS).alias("route"),
        *_punctuality_metrics(),
        rounded_mean("Distance", 1).alias("avg_distance_miles"),
    )


def top_delayed_origins(flights: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` origins by mean arrival delay, with no minimum flight count."""
    origin_delays = flights.groupBy("Origin").agg(
        rounded_mean("ArrDelay").alias("avg_arr_delay_min")
    )
    ranked = rank_rows(origin_delays, [desc("avg_arr_delay_min"), "Origin"], k)
    return ranked.select("rank", "Origin", "avg_arr_delay_min")


def delay_by_month(flights: DataFrame) -> DataFrame:
    """Compute flight count, mean arrival delay and on-time rate by calendar month, across years."""
    return (
        flights.groupBy("Month").agg(*_punctuality_metrics()).drop("avg_dep_delay_min")
    )


def delay_by_weekday(flights: DataFrame) -> DataFrame:
    """Compute flight count, mean arrival delay and on-time rate by day of week (1 = Sunday)."""
    return (
        flights.groupBy("DayOfWeek")
        .agg(*_punctuality_metrics())
        .drop("avg_dep_delay_min")
    )


def delay_by_hour(flights: DataFrame, drop_24: bool = False) -> DataFrame:
    """Compute flight count and mean delays by scheduled departure hour. 2400 maps to hour 24."""
    hourly_metrics = flights.groupBy(_scheduled_hour().alias("dep_hour")).agg(
        *_punctuality_metrics()
    )
    hourly_metrics = hourly_metrics.drop("on_time_rate_pct")
    return hourly_metrics.filter(col("dep_hour") < 24) if drop_24 else hourly_metrics


def add_calendar_labels(profile: DataFrame) -> DataFrame:
    """Add a display ``label`` for each ``bucket`` of a temporal profile."""
    section = col("section")
    bucket = col("bucket")
    label = (
        when(section == "by_month", clock.month_label(bucket))
        .when(section == "by_weekday", clock.weekday_label(bucket))
        .otherwise(clock.hour_label(bucket))
    )
    return profile.withColumn("label", label)


def temporal_profile(flights: DataFrame) -> DataFrame:
    """Aggregate delays by month, weekday and scheduled hour into labelled sections, in one scan."""
    dimensions = ("Month", "DayOfWeek", "dep_hour")
    section = (
        when(grouping("Month") == 0, "by_month")
        .when(grouping("DayOfWeek") == 0, "by_weekday")
        .otherwise("by_hour")
    )
    bucket_metrics = (
        flights.withColumn("dep_hour", _scheduled_hour())
        .groupingSets([[dimension] for dimension in dimensions], *dimensions)
        .agg(section.alias("section"), *_punctuality_metrics())
        .withColumn("bucket", coalesce(*dimensions))
    )
    is_hourly = col("section") == "by_hour"
    is_monthly = col("section") == "by_month"
    return add_calendar_labels(bucket_metrics).select(
        "section",
        "bucket",
        "label",
        "total_flights",
        "avg_arr_delay_min",
        when(is_hourly, col("avg_dep_delay_min")).alias("avg_dep_delay_min"),
        when(~is_hourly, col("on_time_rate_pct")).alias("on_time_rate_pct"),
        when(
            is_monthly, bucketize("avg_arr_delay_min", MONTHLY_DELAY_THRESHOLDS)
        ).alias("delay_band"),
    )


def cause_attribution(flights: DataFrame) -> DataFrame:
    """Rank the five delay causes by their share of the minutes reported for delayed flights."""
    cause_totals = _filter_delayed(flights).agg(
        *(
            F.round(coalesce(F.sum(cause), lit(0.0))).try_cast("long").alias(cause)
            for cause in CAUSE_LABELS
        )
    )
    total_minutes = sum(col(cause) for cause in CAUSE_LABELS)
    cause_structs = []
    for tie_order, (cause, label) in enumerate(CAUSE_LABELS.items()):
        share = coalesce(percent(col(cause), total_minutes), lit(0.0))
        cause_structs.append(
            struct(
                (-share).alias("largest_first"),
                lit(tie_order).alias("tie_order"),
                lit(label).alias("cause"),
                col(cause).alias("total_min"),
                share.alias("share_pct"),
            )
        )
    ranked = cause_totals.select(
        posexplode(sort_array(array(*cause_structs))).alias("index", "entry"),
        total_minutes.alias("total_delay_minutes"),
    )
    return ranked.select(
        "entry.cause",
        (col("index") + 1).alias("rank"),
        "entry.total_min",
        "entry.share_pct",
        "total_delay_minutes",
    )


def propagation_overall(flights: DataFrame) -> DataFrame:
    """Return one row of network-wide delay propagation metrics.

    Covers how many delayed flights had a late-aircraft delay and their mean in-flight recovery.
    """
    carrier_totals = _propagation_totals(flights).drop("airline")
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in carrier_totals.columns
    )
    return carrier_totals.agg(*sums).select(*_propagation_metrics())


def propagation_by_carrier(flights: DataFrame) -> DataFrame:
    """Compute the :func:`propagation_overall` metrics for each carrier with a delayed flight."""
    return _propagation_totals(flights).select("airline", *_propagation_metrics())


def propagation_report(flights: DataFrame) -> DataFrame:
    """Report delay propagation in two sections, ``overall`` and ``by_carrier``, from one scan."""
    overall = propagation_overall(flights).select(
        lit("overall").alias("section"), lit("ALL").alias("airline"), "*"
    )
    by_carrier = propagation_by_carrier(flights).withColumn(
        "section", lit("by_carrier")
    )
    return overall.unionByName(by_carrier)


def cancellation_report(typed: DataFrame) -> DataFrame:
    """Count cancellations by reason, and diversions, for each carrier and year.

    Expects typed but unfiltered legs, because cleaning removes the flights counted here.
    """
    is_cancelled = col("Cancelled") == 1
    is_diverted = col("Diverted") == 1
    reason_counts = {
        name: count_if(is_cancelled & (col("CancellationCode") == code))
        for code, name in CANCELLATION_REASONS.items()
    }
    scheduled_flights = typed.dropna(subset=["FlightDate", "Reporting_Airline"])
    return scheduled_flights.groupBy(_airline(), year("FlightDate").alias("Year")).agg(
        F.count("*").alias("scheduled_flights"),
        count_if(is_cancelled).alias("cancelled_flights"),
        count_if(is_diverted).alias("diverted_flights"),
        percent_where(is_cancelled).alias("cancellation_rate_pct"),
        percent_where(is_diverted).alias("diversion_rate_pct"),
        *(count.alias(name) for name, count in reason_counts.items()),
        (count_if(is_cancelled) - sum(reason_counts.values())).alias("by_unknown"),
    )


def carrier_monthly_trend(flights: DataFrame) -> DataFrame:
    """Compute monthly on-time rate, trailing 12-month rate, prior-year rate and rank by carrier.

    The window functions run on one aggregated row per carrier and month, not on individual flights.
    """
    monthly_metrics = flights.groupBy(_airline(), "Year", "Month").agg(
        F.count("*").alias("flights"),
        count_if(is_on_time()).alias("on_time"),
        percent_where(is_on_time()).alias("on_time_rate_pct"),
    )
    carrier_window = Window.partitionBy("airline").orderBy(
        col("Year") * 12 + col("Month")
    )
    trailing_window = carrier_window.rangeBetween(-11, 0)
    prior_year_window = carrier_window.rangeBetween(-12, -12)
    rank_window = Window.partitionBy("Year", "Month").orderBy(
        desc("on_time_rate_pct"), "airline"
    )
    trend_columns = {
        "trailing_12m_pct": percent(
            F.sum("on_time").over(trailing_window),
            F.sum("flights").over(trailing_window),
        ),
        "prior_year_pct": F.max("on_time_rate_pct").over(prior_year_window),
        "rank": row_number().over(rank_window),
    }
    return monthly_metrics.withColumns(trend_columns).drop("on_time")


def add_performance_bands(
    report: DataFrame,
    column: str,
    thresholds: Sequence[float],
    output_column: str = "band",
) -> DataFrame:
    """Add a band index: the number of ``thresholds`` that ``column`` meets or exceeds."""
    return report.withColumn(output_column, bucketize(column, thresholds))


def query_flights(
    flights: DataFrame, query: str, view_name: str = "flights"
) -> DataFrame:
    """Register ``flights`` as the temporary view ``view_name`` and run an ad hoc SQL query."""
    flights.createOrReplaceTempView(view_name)
    return flights.sparkSession.sql(query)


def _airline() -> Column:
    return col("Reporting_Airline").alias("airline")


def _scheduled_hour() -> Column:
    return floor(col("CRSDepTime") / 100).cast("int")


def _filter_delayed(flights: DataFrame) -> DataFrame:
    return flights.filter(col("ArrDelay") > 0)


def _punctuality_metrics() -> list[Column]:
    return [
        F.count("*").alias("total_flights"),
        rounded_mean("ArrDelay").alias("avg_arr_delay_min"),
        rounded_mean("DepDelay").alias("avg_dep_delay_min"),
        percent_where(is_on_time()).alias("on_time_rate_pct"),
    ]


def _propagation_totals(flights: DataFrame) -> DataFrame:
    has_late_aircraft = col("LateAircraftDelay") > 0
    recovered_minutes = when(has_late_aircraft, col("DepDelay") - col("ArrDelay"))
    return (
        _filter_delayed(flights)
        .groupBy(_airline())
        .agg(
            F.count("*").alias("delayed_flights"),
            count_if(has_late_aircraft).alias("ripple_flights"),
            fixed_point_sum(recovered_minutes).alias("made_up"),
            F.count(recovered_minutes).alias("recoveries"),
        )
    )


def _propagation_metrics() -> list[Column]:
    delayed_count = col("delayed_flights")
    propagated_count = col("ripple_flights")
    return [
        delayed_count,
        propagated_count,
        percent(propagated_count, delayed_count).alias("propagation_rate_pct"),
        F.round(mean_from_fixed_point_sum(col("made_up"), col("recoveries")), 2).alias(
            "avg_recovery_min"
        ),
    ]
