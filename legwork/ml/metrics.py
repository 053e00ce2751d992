"""Exact classification and regression metrics, returned as single-row DataFrames.

MLlib's evaluators rescore the data for every metric and approximate ROC AUC with bins. These
functions compute exact values in a single pass. All metrics are null for empty input.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from legwork.functions.figures import fraction_where, is_late, rounded_mean
from legwork.operators.ordering import OrderedScan

LATE_PROBABILITY_THRESHOLD = 0.5


def classification_metrics(
    scored: DataFrame, score: Column, late_above: float = LATE_PROBABILITY_THRESHOLD
) -> DataFrame:
    """Compute counts, ``auc``, class-weighted ``f1`` and ``accuracy`` for a late-arrival score.

    ``auc`` is the probability that a late flight scores higher than an on-time flight, with ties
    counting as half. It uses a cumulative count over distinct scores to avoid a pairwise join.
    """
    histogram = scored.groupBy(score.alias("score")).agg(
        count_if(is_late()).alias("late"), count_if(~is_late()).alias("other")
    )
    cumulative = OrderedScan([], ["score"], {"others_below": col("other")}).in_blocks(
        histogram
    )

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    predicted_late = col("score") > late_above
    positives = sum_or_zero(col("late"))
    negatives = sum_or_zero(col("other"))
    tp = sum_or_zero(when(predicted_late, col("late")))
    tn = sum_or_zero(when(~predicted_late, col("other")))
    n_flights = positives + negatives
    misclassified = n_flights - tp - tn
    u_statistic = F.sum(col("late") * (col("others_below") + col("other") / 2))

    def f1(correct: Column) -> Column:
        return coalesce(try_divide(2 * correct, 2 * correct + misclassified), lit(0.0))

    return cumulative.agg(
        n_flights.alias("flights"),
        positives.alias("late_flights"),
        F.round(try_divide(u_statistic, positives.cast("double") * negatives), 4).alias(
            "auc"
        ),
        F.round(
            try_divide(positives * f1(tp) + negatives * f1(tn), n_flights), 4
        ).alias("f1"),
        F.round(try_divide(tp + tn, n_flights), 4).alias("accuracy"),
    )


def regression_metrics(scored: DataFrame, prediction: Column) -> DataFrame:
    """Compute the row count, ``rmse``, ``mae`` and ``r2`` for an arrival delay prediction."""
    return scored.agg(*_regression_aggregates(prediction))


def compare_estimates(
    scored: DataFrame, predictions: Mapping[str, Column], name_col: str
) -> DataFrame:
    """Return one row of :func:`regression_metrics` per named prediction, in a single pass."""
    metric_structs = (
        struct(lit(name).alias(name_col), *_regression_aggregates(prediction))
        for name, prediction in predictions.items()
    )
    return scored.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def errors_by_carrier(predictions: DataFrame) -> DataFrame:
    """Compute ``probability`` calibration and ``minutes`` error per ``model_type`` and carrier."""
    probability_error = col("probability") - is_late().cast("int")
    return predictions.groupBy(
        "model_type", col("Reporting_Airline").alias("airline")
    ).agg(
        F.count("*").alias("flights"),
        fraction_where(is_late()).alias("late_rate"),
        avg("probability").alias("mean_probability"),
        avg(probability_error * probability_error).alias("brier"),
        avg(F.abs(col("minutes") - col("ArrDelay"))).alias("mae"),
    )


def _regression_aggregates(prediction: Column) -> list[Column]:
    error = prediction - col("ArrDelay")
    mse = avg(error * error)
    has_variance = F.max("ArrDelay") > F.min("ArrDelay")
    r2 = when(has_variance, 1 - try_divide(mse, var_pop("ArrDelay")))
    return [
        F.count("*").alias("flights"),
        F.round(sqrt(mse), 2).alias("rmse"),
        rounded_mean(F.abs(error)).alias("mae"),
        F.round(r2, 4).alias("r2"),
    ]
