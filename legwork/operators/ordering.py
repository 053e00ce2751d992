"""Skew-resistant row numbers, running totals and lag values.

Spark sorts each window partition in a single task. To avoid that bottleneck, potentially large
groups are range-partitioned into consecutive blocks. Each block is windowed independently and then
adjusted by a carry, a one-row aggregate of the preceding blocks. The result matches that of a
single window.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from legwork.operators.joins import broadcast_if_small
from legwork.workspace import materialize

GROUP_LIMIT_SETTING = "spark.legwork.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 20_000
MAX_BLOCK_ROWS = 2_000_000

_GROUP = "_group"
_BLOCK = "_block"
_COPY = "_copy"
_SEQUENCE = "_sequence"
_CARRY = "_carry"

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class OrderedScan:
    """Running totals and lag columns to compute over ordered groups.

    ``totals`` defines sums over all preceding rows (0 for the first row). ``previous`` defines
    values lagged by one row (null for the first row). Null keys are grouped like any other value.
    ``placement`` is a partition count and the key column holding each small group's partition ID.
    """

    keys: Sequence[str]
    order: SortOrder
    totals: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)
    placement: tuple[int, str] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Scan small groups with a single window and skewed groups in blocks.

        Intended for data where most groups are small. Runs a job over the key columns to detect
        hot keys.
        """
        spark = df.sparkSession
        group_hash = xxhash64(*self.keys).alias(_GROUP)
        max_group_rows = int(
            spark.conf.get(GROUP_LIMIT_SETTING, None) or DEFAULT_MAX_GROUP_ROWS
        )
        group_sizes = df.groupBy(group_hash).count()
        hot_keys = materialize(group_sizes.filter(col("count") > max_group_rows))
        if not (skewed_row_count := hot_keys.agg(F.sum("count")).first()[0]):
            return self.in_windows(df)

        hot_keys = broadcast_if_small(hot_keys.select(_GROUP))
        hashed = df.select("*", group_hash)
        small_groups = self.in_windows(
            hashed.join(hot_keys, _GROUP, "anti").select(*df.columns)
        )
        # Range partitioning cannot split equal rows, so add a unique ID as a tiebreaker. Materialize
        # the IDs before the shuffle, or a recomputed task could send rows to different partitions.
        skewed_rows = hashed.join(hot_keys, _GROUP, "semi").select(*df.columns)
        with_ids = materialize(
            skewed_rows.withColumn(_COPY, monotonically_increasing_id())
        )
        num_blocks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(skewed_row_count / MAX_BLOCK_ROWS),
        )
        skewed_groups = replace(self, order=[*self.order, _COPY]).in_blocks(
            with_ids, num_blocks
        )
        return small_groups.unionByName(skewed_groups.drop(_COPY))

    def in_windows(self, df: DataFrame) -> DataFrame:
        """Scan groups that are known to be small, lazily and with one shuffle."""
        partitioned = df.repartitionById(*self.placement) if self.placement else df
        return partitioned.withColumns(
            self._over(Window.partitionBy(*self.keys).orderBy(*self.order))
        )

    def in_blocks(self, df: DataFrame, num_blocks: int | None = None) -> DataFrame:
        """Scan groups of any size. Sorts ``df`` eagerly, as range boundaries are randomly sampled.

        By default Spark sizes the blocks by their compressed bytes. Duplicate rows compress to
        almost nothing, so set ``num_blocks`` explicitly if there may be many duplicates.
        """
        sort_columns = [*self.keys, *self.order]
        partitioned = (
            df.repartitionByRange(num_blocks, *sort_columns)
            if num_blocks
            else df.repartitionByRange(*sort_columns)
        )
        position_columns = {
            _GROUP: struct(*self.keys),
            _BLOCK: spark_partition_id(),
            _SEQUENCE: monotonically_increasing_id(),
        }
        blocks = materialize(
            partitioned.sortWithinPartitions(*sort_columns).withColumns(
                position_columns
            )
        )
        # Safe to broadcast: only groups that cross a block boundary have a carry, so there are
        # fewer carry rows than blocks.
        with_carry = blocks.join(
            broadcast(self._carries(blocks)), [_GROUP, _BLOCK], "left"
        )
        if num_blocks:
            with_carry = with_carry.repartitionById(num_blocks, _BLOCK)

        block_window = Window.partitionBy(_BLOCK, _GROUP).orderBy(_SEQUENCE)
        local_columns = self._over(block_window)
        carry = col(_CARRY)
        is_first_in_block = row_number().over(block_window) == 1
        adjusted_columns = {
            name: local_columns[name] + coalesce(carry[name], lit(0))
            for name in self.totals
        }
        for name in self.previous:
            adjusted_columns[name] = when(is_first_in_block, carry[name]).otherwise(
                local_columns[name]
            )
        return with_carry.withColumns(adjusted_columns).select(
            *df.columns, *adjusted_columns
        )

    def _over(self, window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        running_totals = {
            name: coalesce(F.sum(expr).over(preceding_window), lit(0))
            for name, expr in self.totals.items()
        }
        return running_totals | {
            name: lag(expr).over(window) for name, expr in self.previous.items()
        }

    def _carries(self, blocks: DataFrame) -> DataFrame:
        block_summaries = blocks.groupBy(_GROUP, _BLOCK).agg(
            *(F.sum(expr).alias(name) for name, expr in self.totals.items()),
            *(
                max_by(expr, _SEQUENCE).alias(name)
                for name, expr in self.previous.items()
            ),
        )
        cross_block_scan = OrderedScan(
            keys=[_GROUP],
            order=[_BLOCK],
            totals={name: col(name) for name in self.totals},
            previous={name: col(name) for name in self.previous}
            | {"_follows": col(_BLOCK)},
        )
        carries = cross_block_scan.in_windows(block_summaries).filter(
            col("_follows").isNotNull()
        )
        return carries.select(
            _GROUP, _BLOCK, struct(*self.totals, *self.previous).alias(_CARRY)
        )


def number_rows(
    df: DataFrame,
    order_by: SortOrder,
    name: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number to each group defined by ``within``."""
    numbered = OrderedScan(within, order_by, totals={name: lit(1)}).in_blocks(df)
    return numbered.withColumn(name, col(name) + 1)


def rank_rows(
    df: DataFrame,
    order_by: SortOrder,
    k: int | None = None,
    name: str = "rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows (all by default) per ``within`` group, with a 1-based int rank.

    When ``k`` is set, each task keeps only its local top rows before the shuffle, so group size
    does not matter.
    """
    if k is None:
        return number_rows(df, order_by, name, within).withColumn(
            name, col(name).cast("int")
        )
    candidates = df if within else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return candidates.withColumn(name, rank).filter(col(name) <= k)
