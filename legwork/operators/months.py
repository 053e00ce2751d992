"""Filter, count and shard monthly table partitions."""

import json
import math
import statistics
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    from_json,
    lit,
    map_from_entries,
    pmod,
    replace,
    spark_partition_id,
    substring_index,
    translate,
)

from legwork.functions import clock, parsing
from legwork.schemas import MONTH_COLUMNS
from legwork.workspace import wide_rows

Month = tuple[int, int]
MonthCounts = Mapping[Month, int]

# Each shard is written as one data file. Small shards share a task.
MIN_SHARD_ROWS = 25_000
MAX_SHARD_ROWS = 2_000_000
MIN_TASK_ROWS = 100_000

# Repartition by month if the average data file would otherwise have fewer rows than this.
MIN_FILE_ROWS = 5_000

# Outlier dates can make the median month tiny; that alone must not produce more shards than this.
_SHARD_COUNT_THRESHOLD = 1000


def in_months(months: Iterable[Month]) -> Column:
    """Return a partition filter that matches the given (year, month) pairs."""
    return _year_month_key().isin([year * 100 + month for year, month in months])


def count_rows_by_month(df: DataFrame) -> dict[Month, int]:
    """Count the rows in each month. On a stored table this reads only file footers."""
    return _collect_month_counts(df.groupBy(*MONTH_COLUMNS).count())


def flights_per_month(raw: DataFrame) -> dict[Month, int]:
    """Estimate monthly row counts from raw flight legs, using only the date column."""
    return count_rows_by_month(
        raw.withColumns(
            clock.month_partition_columns(parsing.to_date(col("FlightDate")))
        )
    )


def observations_per_month(raw: DataFrame) -> dict[Month, int]:
    """Estimate monthly row counts from raw observations, parsing only the distinct dates."""
    daily_counts = raw.groupBy(substring_index("valid", " ", 1).alias("day")).count()
    with_month = daily_counts.withColumns(
        clock.month_partition_columns(translate("day", "/", "-").try_cast("date"))
    )
    return _collect_month_counts(with_month.groupBy(*MONTH_COLUMNS).sum("count"))


def is_clustered_by_month(raw: DataFrame, date_column: str) -> bool:
    """Check whether a raw feed's input splits are clustered enough by month to skip repartitioning.

    This is typical of monthly deliveries, even with late-arriving rows. Only the raw date strings
    are read.
    """
    month = substring_index(replace(col(date_column), lit("/"), lit("-")), "-", 2)
    rows_per_file = raw.groupBy(spark_partition_id(), month).count()
    with wide_rows(raw.sparkSession):
        return (rows_per_file.agg(avg("count")).first()[0] or 0) >= MIN_FILE_ROWS


def plan_month_shards(
    spark: SparkSession, counts: MonthCounts, spread: Column
) -> tuple[int, Column]:
    """Split months into similarly sized shards; return the partition count and a shard ID column.

    The target shard size is twice the median monthly row count. Typical months of a moderately
    sized table therefore get one shard, while a skewed month, or every month of a very large table,
    is split using the numeric ``spread`` column as a salt. Shards are assigned to partitions
    round-robin, because hash collisions would put several in the same task.
    """
    median_rows = statistics.median(counts.values()) if counts else 0
    total_rows = sum(counts.values())
    rows_per_shard = min(
        max(2 * median_rows, total_rows / _SHARD_COUNT_THRESHOLD, MIN_SHARD_ROWS),
        MAX_SHARD_ROWS,
    )
    layout, total_shards = [], 0
    for (year, month), row_count in sorted(counts.items()):
        num_shards = math.ceil(row_count / rows_per_shard)
        layout.append(
            {
                "month": year * 100 + month,
                "own": {"first": total_shards, "pieces": num_shards},
            }
        )
        total_shards += num_shards

    schema = "array<struct<month: int, own: struct<first: int, pieces: int>>>"
    shard_range = map_from_entries(from_json(lit(json.dumps(layout)), schema))[
        _year_month_key()
    ]
    shard_id = coalesce(
        shard_range["first"] + pmod(spread, shard_range["pieces"]).cast("int"), lit(0)
    )
    max_tasks = max(spark.sparkContext.defaultParallelism, total_rows // MIN_TASK_ROWS)
    return max(min(total_shards, max_tasks), 1), shard_id


def with_adjacent_months(months: Iterable[Month]) -> set[Month]:
    """Return the given months plus the month before and after each."""
    month_indices = {
        year * 12 + month - 1 + offset
        for year, month in months
        for offset in (-1, 0, 1)
    }
    return {(index // 12, index % 12 + 1) for index in month_indices}


def _collect_month_counts(counts: DataFrame) -> dict[Month, int]:
    return {
        (year, month): row_count for year, month, row_count in counts.dropna().collect()
    }


def _year_month_key() -> Column:
    return col("Year") * 100 + col("Month")
