"""Column expressions and join helpers shared by the corpus operators."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from legwork.operators.joins import broadcast_if_small

MAX_DOC_ID = (1 << 63) - 1


def select_id_and_bytes(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select task inputs: ``doc_id``, ``text`` as UTF-8 bytes (empty if null) and extra columns."""
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def hash_to_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so comparisons at the boundary are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether two sets meet the Jaccard similarity threshold; accepts numbers or columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``, preserving all columns.

    The join is null-safe: a null id in ``excluded`` drops every document with a null id.
    """
    ids = broadcast_if_small(
        excluded.select(col("doc_id").alias("unwanted_id")).distinct()
    )
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["unwanted_id"]), "anti")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
