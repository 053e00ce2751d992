"""Partition flights by date once, so that all date-local steps share a single shuffle.

Rotations, records of the same leg and a flight's weather each span at most a few days. Once rows
are partitioned by date, operations that include the shard ID in their keys need no further shuffle,
and the number of rows per task is bounded regardless of table size.
"""

import json
import statistics
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    dayofmonth,
    explode,
    from_json,
    get,
    lit,
    map_from_entries,
    year,
)

from legwork.functions.parsing import to_date
from legwork.operators.cleaning import project_as_strings
from legwork.operators.months import MAX_SHARD_ROWS, MIN_SHARD_ROWS, MIN_TASK_ROWS

DAY_SHARD = "_day_shard"

# Sized so that several sort operations over this many wide rows fit in task memory at once.
FULL_SHARD_ROWS = 250_000
SHARDS_PER_CORE = 4

# A day is considered skewed if its row count exceeds this multiple of the daily median.
HOT_DAY_FACTOR = 4


@dataclass(frozen=True)
class DayShards:
    """Shards of consecutive days within a month; maps YYYYMM to each non-empty day's shard ID."""

    partitions: int
    months: Mapping[int, Sequence[int | None]]

    @classmethod
    def of(cls, flights: DataFrame) -> "DayShards | None":
        """Plan shards from ``FlightDate`` counts; return None if a day is too large for a task."""
        date = col("FlightDate")
        cores = flights.sparkSession.sparkContext.defaultParallelism
        daily_counts = flights.groupBy(_month(date), dayofmonth(date)).count().collect()
        sizes = [row_count for _, _, row_count in daily_counts] or [0]
        target_rows = min(
            max(sum(sizes) / (SHARDS_PER_CORE * cores), MIN_SHARD_ROWS), FULL_SHARD_ROWS
        )
        if max(sizes) > max(
            target_rows, min(HOT_DAY_FACTOR * statistics.median(sizes), MAX_SHARD_ROWS)
        ):
            return None

        months, num_shards, shard_rows = {}, 0, 0
        for month, day, row_count in sorted(
            row for row in daily_counts if row[0] is not None
        ):
            if month not in months or shard_rows + row_count > target_rows:
                num_shards, shard_rows = num_shards + 1, 0
            months.setdefault(month, [None] * 32)[day] = num_shards - 1
            shard_rows += row_count
        if num_shards < cores and max(sizes) > target_rows:
            return None
        return cls(
            max(min(num_shards, max(cores, sum(sizes) // MIN_TASK_ROWS)), 1), months
        )

    @classmethod
    def of_raw(cls, raw: DataFrame) -> "DayShards | None":
        """Plan shards for raw legs and any table cleaned from them, reading only ``FlightDate``."""
        raw_dates = project_as_strings(
            raw, "flight input", ["FlightDate"], ["FlightDate"]
        )
        return cls.of(raw_dates.withColumn("FlightDate", to_date(col("FlightDate"))))

    def label(self, flights: DataFrame) -> DataFrame:
        """Add each flight's shard ID as ``DAY_SHARD``, without repartitioning."""
        return flights.withColumn(DAY_SHARD, self._number(col("FlightDate")))

    def around(
        self, rows: DataFrame, date: Column, offsets: Iterable[int]
    ) -> DataFrame:
        """Replicate each row once to every shard with flights on ``date`` plus a day offset."""
        shard_ids = array_distinct(
            array(*(self._number(date_add(date, n)) for n in offsets))
        )
        replicated = rows.withColumn(DAY_SHARD, explode(shard_ids)).dropna(
            subset=DAY_SHARD
        )
        return replicated.repartitionById(self.partitions, DAY_SHARD)

    def _number(self, date: Column) -> Column:
        entries_json = json.dumps(
            [
                {"month": month, "days": shard_ids}
                for month, shard_ids in self.months.items()
            ]
        )
        entries = from_json(
            lit(entries_json), "array<struct<month: int, days: array<int>>>"
        )
        return get(map_from_entries(entries)[_month(date)], dayofmonth(date))


def repartition_by_day(flights: DataFrame, by_day: DayShards | None) -> DataFrame:
    """Add ``DAY_SHARD`` and repartition by it; a no-op if ``by_day`` is None."""
    if by_day is None:
        return flights
    return by_day.label(flights).repartitionById(by_day.partitions, DAY_SHARD)


def shard_key(rows: DataFrame) -> list[str]:
    """Return the shard column, if any, to add to keys containing the date to avoid a shuffle."""
    return [DAY_SHARD] if DAY_SHARD in rows.columns else []


def _month(date: Column) -> Column:
    return year(date) * 100 + F.month(date)
