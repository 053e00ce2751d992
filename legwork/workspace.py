"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from legwork.errors import LegworkError
from legwork.sources.files import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Flight records are roughly 20x larger in task memory than in Parquet.
MAX_SPLIT_BYTES = 32 << 20
MAX_OPEN_FILES = 40
MAX_HASH_JOIN_BYTES = 64 << 20

_SETTINGS_LOCK = threading.Lock()
_WIDE_JOBS: Counter[SparkSession] = Counter()
_ORIGINAL_SETTINGS: dict[SparkSession, dict[str, str]] = {}
_FOLDER_LOCK = threading.Lock()
_TEMPORARY_FOLDER: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise LegworkError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="legwork-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_TEMPORARY_FOLDER.get() or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(
    df: DataFrame,
    purpose: str,
    row_group_bytes: int = 128 << 20,
    compression: str | None = None,
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to allow column pruning on wide tables."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("parquet.block.size", row_group_bytes).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Eagerly clean up the scratch and shuffle files created in this block.

    Scratch files are deleted on exit, so the block's result must be materialized. Shuffle files
    are deleted as soon as their query ends, instead of waiting for garbage collection.
    """
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with Storage(spark).staging(shared_folder(spark)) as staging_dir:
        token = _TEMPORARY_FOLDER.set(staging_dir)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)
            _TEMPORARY_FOLDER.reset(token)


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session to avoid spills when shuffling or writing wide rows.

    Caps the input split size and enables concurrent output writers, so tasks need not sort rows by
    table partition. Also prefers a shuffled hash join over a sort-merge join when all build-side
    partitions are small. Safe for concurrent use: the last thread to exit restores the settings.
    """
    with _SETTINGS_LOCK:
        if not _WIDE_JOBS[spark]:
            conf_keys = SPLIT_SETTING, OPEN_FILES_SETTING, HASH_JOIN_SETTING
            original = {key: spark.conf.get(key) for key in conf_keys}
            spark.conf.set(
                SPLIT_SETTING,
                min(_parse_byte_size(original[SPLIT_SETTING]), MAX_SPLIT_BYTES),
            )
            spark.conf.set(
                OPEN_FILES_SETTING, int(original[OPEN_FILES_SETTING]) or MAX_OPEN_FILES
            )
            hash_join_bytes = (
                _parse_byte_size(original[HASH_JOIN_SETTING]) or MAX_HASH_JOIN_BYTES
            )
            spark.conf.set(HASH_JOIN_SETTING, hash_join_bytes)
            _ORIGINAL_SETTINGS[spark] = original
        _WIDE_JOBS[spark] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _WIDE_JOBS[spark] -= 1
            if not _WIDE_JOBS[spark]:
                del _WIDE_JOBS[spark]
                for key, value in _ORIGINAL_SETTINGS.pop(spark).items():
                    spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
