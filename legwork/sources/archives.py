"""Readers for monthly flight data, delivered as ZIP archives with one relevant CSV member.

Each archive is a row with ``archive_name`` and ``body``. Only the first member whose name ends in
``.csv`` is read. Archives that are corrupt or have no CSV member are logged and skipped.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from legwork.errors import MissingInputError
from legwork.operators.joins import broadcast_if_small
from legwork.schemas import FLIGHT_COLUMNS
from legwork.sources import delimited, task_io
from legwork.sources.files import Storage, list_files
from legwork.workspace import materialize, materialize_parquet

log = logging.getLogger(__name__)

_ROW_GROUP_BYTES = 2 << 20


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.zip`` files in ``folder``, using each relative path as the archive name."""
    relative_path_start = len(Storage(spark).qualified(folder)) + 2
    relative_path = substr(col("path"), lit(relative_path_start))
    files_df = list_files(spark, folder, "*.zip")
    return files_df.select(
        relative_path.alias("archive_name"), col("content").alias("body")
    )


def unpack_archives(archives_df: DataFrame, folder: str) -> DataFrame:
    """Extract each CSV member into ``folder`` unchanged and return one status row per archive.

    A file is renamed to its final name only once fully written. Reruns and retried tasks
    therefore skip existing files and never mistake a partial file for a complete one.
    """
    unpack = partial(
        task_io.unpack, folder=Storage(archives_df.sparkSession).qualified(folder)
    )
    schema = from_arrow_schema(task_io.OUTCOME_SCHEMA)
    outcomes_df = materialize(
        _repartition_archives(archives_df).mapInArrow(unpack, schema)
    )
    _report_outcomes(outcomes_df)
    return outcomes_df


def read_zipped_csv(archives_df: DataFrame) -> DataFrame:
    """Parse each archive's CSV member into ``archive_name`` and the 23 source columns as strings.

    Compressed members are not splittable, so the decompression step only materializes blocks of
    lines. Multiple tasks can then parse one large member in parallel, and corrupt archives and
    missing columns can be reported without reopening the archives.
    """
    schema = from_arrow_schema(task_io.BLOCK_SCHEMA)
    decompressed_df = _repartition_archives(archives_df).mapInArrow(
        task_io.inflate, schema
    )
    blocks_df = materialize_parquet(decompressed_df, "inflated", _ROW_GROUP_BYTES)
    outcomes_df = blocks_df.where(col("status").isNotNull())
    if not _report_outcomes(outcomes_df):
        raise MissingInputError("there are no flight archives")
    num_columns = delimited.inspect_headers(outcomes_df, "archive_name", FLIGHT_COLUMNS)
    corrupt_df = outcomes_df.where(col("status") == task_io.BAD_ARCHIVE).select(
        "archive_name"
    )
    valid_df = blocks_df.join(broadcast_if_small(corrupt_df), "archive_name", "anti")
    split_df = valid_df.withColumn("lines", delimited.split_lines(col("lines")))
    lines_df = delimited.explode_lines(split_df, "archive_name", FLIGHT_COLUMNS)
    return delimited.parse_lines(lines_df, "archive_name", FLIGHT_COLUMNS, num_columns)


def _repartition_archives(archives_df: DataFrame) -> DataFrame:
    """Repartition archives by name, since compressed size understates their processing cost."""
    num_partitions = int(
        archives_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return archives_df.select("archive_name", "body").repartition(
        num_partitions, "archive_name"
    )


def _report_outcomes(outcomes_df: DataFrame) -> dict[str, int]:
    summary = (
        outcomes_df.groupBy("status").agg(F.count("*"), F.min("archive_name")).collect()
    )
    for status, count, example in sorted(summary):
        level = logging.INFO if status == task_io.UNPACKED else logging.WARNING
        log.log(level, "%s: %d archive(s), such as %s", status, count, example)
    return {status: count for status, count, _ in summary}
