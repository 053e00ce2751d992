"""Evaluate expensive column expressions only once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent inlining into downstream filters or lambdas.

    Spark inlines a column's expression into each pushed-down filter, and into lambdas that run
    per array element. It cannot inline generator output, so the values are produced by a
    single-row generator. Column pruning and predicate pushdown still apply to other columns.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    exploded = df.withColumn("_once", explode(array(values)))
    return exploded.withColumns({name: col("_once")[name] for name in columns}).drop(
        "_once"
    )
