"""Tests for comparing baseline arrival delay estimates in a single pass."""

from pyspark.sql.functions import col, lit

from legwork.ml.metrics import compare_estimates
from legwork.sources.tables import create_small_dataframe
from tests.support import rows


def compare_with_baseline(spark, delays):
    flights_df = create_small_dataframe(
        spark, delays, "ArrDelay double, DepDelay double"
    )
    estimates = {"departure": col("DepDelay"), "mean": lit(10.0)}
    return rows(compare_estimates(flights_df, estimates, "baseline"))


def test_computes_metrics_per_estimate(spark):
    assert compare_with_baseline(spark, [(0.0, 1.0), (20.0, 13.0)]) == [
        ("departure", 2, 5.0, 4.0, 0.75),
        ("mean", 2, 10.0, 10.0, 0.0),
    ]


def test_empty_input_returns_one_row_per_estimate(spark):
    assert compare_with_baseline(spark, []) == [
        (name, 0, None, None, None) for name in ("departure", "mean")
    ]
