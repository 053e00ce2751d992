"""Versioned Parquet tables with atomic, crash-safe updates.

Parquet files are immutable, so each update is written to a new version directory and becomes
visible only once its commit file is written. Readers never see a partial update, and a retry
overwrites the same directory.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    max_by,
    month,
    struct,
    unix_date,
    year,
)
from pyspark.sql.types import StructType

from legwork.errors import MissingInputError
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.sources.files import Storage
from legwork.sources.tables import COMPRESSION
from legwork.workspace import wide_rows

MERGE_WIDTH = 8

_VERSION, _PERIOD = "version", "period"


class VersionStore:
    """Sequentially numbered version directories under one path, each visible once committed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._storage = Storage(spark)
        self._commits = f"{path}/_commits"
        self._latest: int | None = None

    def latest(self) -> int | None:
        """Return the latest committed version, if any. Only the first call lists all commits."""
        if self._latest is None:
            stems = (
                name.removesuffix(".json")
                for name in self._storage.names(self._commits)
            )
            self._latest = max(
                (int(stem) for stem in stems if stem.isdigit()), default=None
            )
        while self._latest is not None and self.note(self._latest + 1) is not None:
            self._latest += 1
        return self._latest

    def following(self) -> int:
        """Return the next version number, starting at 1."""
        return (self.latest() or 0) + 1

    def folder(self, version: int) -> str:
        """Return the data directory for a version."""
        return f"{self.path}/{_VERSION}={version}"

    def note(self, version: int) -> Any:
        """Return a version's commit metadata, or None if it has not been committed."""
        return self._storage.read_note(f"{self._commits}/{version}.json")

    def commit(self, version: int, metadata: dict[str, Any]) -> None:
        """Write a version's commit metadata, making the version visible to readers."""
        self._storage.write_note(f"{self._commits}/{version}.json", metadata)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, and a read returns the latest record for each key.
    Every eighth upsert compacts the previous seven, every 64th the previous 63, and so on, which
    keeps both read and write amplification low. If ``dated_by`` names a date column that is
    immutable per key, files are partitioned by month and sorted by date, so that reads filtered
    by date can skip unrelated data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        dated_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self.dated_by = dated_by
        self.versions = VersionStore(spark, path)

    def is_empty(self) -> bool:
        """Return True if no version has been committed."""
        return self.versions.latest() is None

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Update or insert the rows of ``df``, which must have at most one row per key.

        Streaming callers pass the batch ID as ``version``, which makes replays idempotent.
        """
        version = self.versions.following() if version is None else version
        if self.versions.note(version) is not None:
            return
        live_versions = [] if self.is_empty() else self._last_note()["live"]
        if to_compact := [
            v for v in live_versions if v > version - _compaction_span(version)
        ]:
            df = upsert_results(
                _get_latest_records(self._scan(to_compact), self.key), df, self.key
            )
        writer = df.write
        if self.dated_by:
            output_df = df.withColumn(_PERIOD, _month_number(self.dated_by))
            output_df = output_df.hint("rebalance", _PERIOD)
            writer = output_df.sortWithinPartitions(
                _PERIOD, self.dated_by
            ).write.partitionBy(_PERIOD)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(self.versions.folder(version), mode="overwrite")
        retained = [v for v in live_versions if v not in to_compact]
        self.versions.commit(
            version, {"live": [*retained, version], "schema": df.schema.jsonValue()}
        )

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``filter_df`` on all of its columns.

        ``filter_df`` may only contain columns that are immutable per key.
        """
        live_versions = self._last_note()["live"]
        df = self._scan(live_versions, filter_df)
        return (
            _get_latest_records(df, self.key)
            if len(live_versions) > 1
            else df.drop(_VERSION)
        )

    def _last_note(self) -> dict[str, Any]:
        if (latest_version := self.versions.latest()) is None:
            raise MissingInputError(f"nothing has been written to {self.versions.path}")
        return self.versions.note(latest_version)

    def _scan(
        self, versions: Sequence[int], filter_df: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self._last_note()["schema"])
        reader = self.spark.read.schema(
            schema.add(_VERSION, "long").add(_PERIOD, "integer")
        )
        reader = reader.option("basePath", self.versions.path)
        df = reader.parquet(*map(self.versions.folder, versions))
        if filter_df is not None:
            df = self._restrict(df, broadcast_if_small(filter_df.distinct()))
        return df.drop(_PERIOD)

    def _restrict(self, df: DataFrame, filter_df: DataFrame) -> DataFrame:
        if self.dated_by in filter_df.columns:
            pruning_cols = _month_number(self.dated_by), unix_date(self.dated_by)
            months, days = filter_df.agg(*map(collect_set, pruning_cols)).first()
            dates_sql = ", ".join(
                f"date_from_unix_date({day})" for day in days or ["NULL"]
            )
            date_filter = expr(f"{self.dated_by} IN ({dates_sql})")
            df = df.filter(col(_PERIOD).isin(months) & date_filter)
        return join_lookup(df, filter_df, filter_df.columns, "semi")


class DailyTable:
    """A table with no key, updated by overwriting whole days of the ``dated_by`` column.

    Each commit maps every day to its current version, so a read is a filter and needs no shuffle.
    Days are counted from the Unix epoch. Files are partitioned by month.
    """

    def __init__(self, spark: SparkSession, path: str, dated_by: str) -> None:
        self.spark = spark
        self.dated_by = dated_by
        self.versions = VersionStore(spark, path)

    def days(self) -> dict[int, int]:
        """Return a mapping from each stored day to the version that contains its rows."""
        latest_version = self.versions.latest()
        return (
            {}
            if latest_version is None
            else dict(self.versions.note(latest_version)["days"])
        )

    def replace(
        self, df: DataFrame, days: Iterable[int], version: int, by_month: bool = False
    ) -> None:
        """Overwrite ``days`` with ``df``, which must contain all rows for those days.

        Set ``by_month`` to skip the rebalance if ``df`` is already partitioned by month.
        """
        if self.versions.note(version) is not None:
            return
        day_versions = self.days() | dict.fromkeys(days, version)
        output_df = df.withColumn(_PERIOD, _month_number(self.dated_by))
        writer = (output_df if by_month else output_df.hint("rebalance", _PERIOD)).write
        writer = writer.options(
            partitionOverwriteMode="static", compression=COMPRESSION
        )
        with wide_rows(df.sparkSession):
            writer.parquet(self.versions.folder(version), "overwrite", _PERIOD)
        metadata = {
            "days": sorted(day_versions.items()),
            "schema": df.schema.jsonValue(),
        }
        self.versions.commit(version, metadata)

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``days`` with other months pruned."""
        if (latest_version := self.versions.latest()) is None:
            raise MissingInputError(f"nothing has been written to {self.versions.path}")
        day_versions = self.days()
        if days is not None:
            day_versions = {
                day: day_versions[day] for day in days if day in day_versions
            }
        schema = StructType.fromJson(self.versions.note(latest_version)["schema"])
        reader = self.spark.read.schema(
            schema.add(_VERSION, "long").add(_PERIOD, "integer")
        )
        paths = map(
            self.versions.folder, set(day_versions.values()) or [latest_version]
        )
        df = reader.option("basePath", self.versions.path).parquet(*paths)

        dates = (date(1970, 1, 1) + timedelta(day) for day in day_versions)
        months = {dt.year * 100 + dt.month for dt in dates}
        keys_sql = (
            ", ".join(f"{(v << 32) + day}L" for day, v in day_versions.items())
            or "NULL"
        )
        is_current = expr(
            f"shiftleft({_VERSION}, 32) + unix_date({self.dated_by}) IN ({keys_sql})"
        )
        return df.filter(col(_PERIOD).isin(*months) & is_current).drop(
            _VERSION, _PERIOD
        )


def upsert_results(
    current: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``current`` by key, replacing matched records in full."""
    old = current.withColumn(_VERSION, lit(0))
    new = updates.withColumn(_VERSION, lit(1))
    return _get_latest_records(new.unionByName(old), key)


def _month_number(date_col: str) -> Column:
    return year(date_col) * 100 + month(date_col)


def _compaction_span(version: int) -> int:
    """Return the number of upserts that a version covers after compaction.

    This is the largest power of ``MERGE_WIDTH`` that divides ``version + 1``.
    """
    span = 1
    while (version + 1) % (span * MERGE_WIDTH) == 0:
        span *= MERGE_WIDTH
    return span


def _get_latest_records(versioned_df: DataFrame, key: Sequence[str]) -> DataFrame:
    row = struct(*versioned_df.drop(_VERSION).columns)
    return (
        versioned_df.groupBy(*key)
        .agg(max_by(row, _VERSION).alias("row"))
        .select("row.*")
    )
