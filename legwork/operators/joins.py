"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from legwork.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.legwork.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 << 20

_BYTES_PER_FIELD = 16
_KEY_HASH = "_key_hash"


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limit.

    The planner overestimates aggregates of large tables, and by the time adaptive query execution
    (AQE) has the real size, the other side of the join has been shuffled. Measuring first avoids
    that shuffle. A lookup above the limit gets a sort-merge join regardless of planner estimates.
    """
    configured_limit = lookup.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    limit_bytes = int(configured_limit or DEFAULT_BROADCAST_LIMIT_BYTES)
    materialized = materialize(lookup)
    size_bytes = (
        materialized.agg(F.sum(_estimate_row_bytes(materialized))).first()[0] or 0
    )
    return (
        broadcast(materialized)
        if size_bytes <= limit_bytes
        else materialized.hint("merge")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table on ``keys`` in a way that allows AQE skew join optimization.

    Spark splits a skewed join partition only if both sides come straight from a shuffle, and a
    lookup that was just grouped by the join keys is not shuffled again. Adding a hash of the keys
    to the join forces that shuffle. The columns of ``rows`` come first, in their original order.
    """
    key_hash = F.hash(*keys)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how
    )
    lookup_columns = [
        name for name in joined.columns if name not in (*rows.columns, _KEY_HASH)
    ]
    return joined.select(*rows.columns, *lookup_columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        _estimate_field_bytes(df[field.name], field.dataType) for field in df.schema
    )


def _estimate_field_bytes(value: Column, data_type: DataType) -> Column:
    zero = lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_field_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    else:
        payload_bytes = zero
    return coalesce(payload_bytes, zero) + _BYTES_PER_FIELD
