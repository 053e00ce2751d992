"""Read and write Parquet tables partitioned by ``Year`` and ``Month``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.errors import MissingInputError, VerificationError
from legwork.operators.months import Month, MonthCounts, plan_month_shards
from legwork.schemas import MONTH_COLUMNS
from legwork.sources.files import Storage
from legwork.workspace import MAX_SPLIT_BYTES, materialize_parquet, wide_rows

# Written after the data. It preserves the column order, which partitioning loses, allows an empty
# table to be read, and acts as a commit marker that distinguishes complete from partial writes.
SCHEMA_FILE = "_schema.json"

COMPRESSION = "zstd"
ROW_GROUP_BYTES = MAX_SPLIT_BYTES // 2

_FINGERPRINT_COLUMNS = ("path", "length", "modificationTime")


def write_partitioned(
    df: DataFrame,
    path: str,
    row_counts: MonthCounts | None = None,
    by_month: bool = False,
) -> None:
    """Write a partitioned table, overwriting any existing data at ``path``.

    Rows are first repartitioned by month to avoid small files, unless ``by_month`` indicates that
    they already are. Spark splits a month across tasks by compressed size. Given approximate
    monthly ``row_counts``, row count is used instead, which also splits a month full of duplicates.
    """
    _write(df if by_month else _gathered(df, row_counts), path, "static")


def replace_months(
    df: DataFrame,
    path: str,
    row_counts: MonthCounts | None = None,
    by_month: bool = False,
) -> None:
    """Overwrite the month partitions present in ``df``, leaving the others untouched."""
    _write(df if by_month else _gathered(df, row_counts), path, "dynamic")


def stash_wide(df: DataFrame, label: str) -> DataFrame:
    """Materialize wide rows with the tables' Parquet settings, allowing small input splits."""
    with wide_rows(df.sparkSession):
        return materialize_parquet(df, label, ROW_GROUP_BYTES, COMPRESSION)


def write_schema(df: DataFrame, path: str) -> None:
    """Write the schema of ``df``, marking the table at ``path`` as complete."""
    Storage(df.sparkSession).write_note(f"{path}/{SCHEMA_FILE}", df.schema.jsonValue())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` has completed."""
    return Storage(spark).exists(f"{path}/{SCHEMA_FILE}")


def read_partitioned(
    spark: SparkSession,
    path: str,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Read a table, optionally pruning partitions to the given years and months."""
    schema_json = Storage(spark).read_note(f"{path}/{SCHEMA_FILE}")
    if schema_json is None:
        df = read_data_files(spark, path)
    else:
        schema = StructType.fromJson(schema_json)
        df = spark.read.schema(schema).parquet(path).select(*schema.names)
    for column, values in zip(MONTH_COLUMNS, (years, months)):
        if values is not None:
            df = df.where(col(column).isin(*values))
    return df


def read_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, inferring the schema from its data files; fail if there are none."""
    if not Storage(spark).exists(path):
        raise MissingInputError(f"table {path} does not exist")
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise MissingInputError(f"table {path} has no data files") from error


def verify_written(
    spark: SparkSession, path: str, schema: StructType, rows: int
) -> DataFrame:
    """Read a table back and verify that its files have the expected row count and schema."""
    df = read_partitioned(spark, path)
    if (actual_rows := df.count()) != rows:
        raise VerificationError(f"{path} holds {actual_rows} rows instead of {rows}")
    expected = {field.name: field.dataType.simpleString() for field in schema}
    actual = dict(read_data_files(spark, path).dtypes) if rows else expected
    if actual != expected:
        mismatched = sorted({name for name, _ in actual.items() ^ expected.items()})
        raise VerificationError(
            f"{path} differs in the columns {', '.join(mismatched)}"
        )
    return df


def file_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the paths, sizes and modification times of the data files under the given paths."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return content_fingerprint(files.select(*_FINGERPRINT_COLUMNS))


def month_fingerprints(spark: SparkSession, path: str) -> dict[Month, str]:
    """Hash the file metadata of each month partition without opening any data files."""
    files = spark.read.format("binaryFile").load(path)
    if not set(MONTH_COLUMNS) <= set(files.columns):
        return {}
    digests = files.groupBy(*MONTH_COLUMNS).agg(_digest(_FINGERPRINT_COLUMNS)).collect()
    return {(year, month): digest for year, month, digest in digests}


def content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash of a DataFrame's rows."""
    return df.agg(_digest(df.columns)).first()[0] or ""


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few result or config rows without starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _digest(columns: Sequence[str]) -> Column:
    return F.sum(xxhash64(*columns).cast("decimal(20, 0)")).cast("string")


def _gathered(df: DataFrame, row_counts: MonthCounts | None) -> DataFrame:
    if row_counts is None:
        return df.hint("rebalance", *MONTH_COLUMNS)
    # Hashing the values spreads the rows of one input split; the partition ID spreads duplicates.
    salt = xxhash64(spark_partition_id(), *df.columns)
    num_partitions, shard = plan_month_shards(df.sparkSession, row_counts, salt)
    return (
        df.withColumn("_shard", shard)
        .repartitionById(num_partitions, "_shard")
        .drop("_shard")
    )


def _write(df: DataFrame, path: str, overwrite_mode: str) -> None:
    writer = df.write.partitionBy(*MONTH_COLUMNS).option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
    with wide_rows(df.sparkSession):
        writer.parquet(path, mode="overwrite", compression=COMPRESSION)
    write_schema(df, path)
