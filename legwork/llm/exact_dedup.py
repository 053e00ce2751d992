"""Exact deduplication by tree-merging sorted runs of digests. Runs entirely in the JVM."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from legwork.llm.columns import MAX_DOC_ID
from legwork.operators.joins import join_lookup
from legwork.workspace import materialize_parquet

# The digest, plus the byte length and a second hash to guard against collisions.
_DEDUP_KEY = ("digest", "n_bytes", "witness")


def exact_duplicate_groups(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each input partition becomes a sorted run with one entry per SHA-256 digest. Each round merges
    every group of ``fan_in`` runs into its first run, forming a binomial tree of that radix.
    Entries are merged only if their text length and an independent hash also match, and the merged
    entry keeps the top-ranked id. Text is never shuffled, and each merge sees at most ``fan_in``
    entries per text, regardless of the number of duplicates.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. The row with the most characters is kept, with ties broken by smallest id.
    Null ids rank last, and exactly one of several identical rows is kept. Null text is treated as
    empty. Texts are not truncated. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    digests = materialize_parquet(_compute_digests(docs), "digests")
    run_count = (digests.agg(F.max("run")).first()[0] or 0) + 1
    merged = merge_runs(digests.withColumn("group_size", lit(1)), run_count, fan_in)
    duplicate_groups = merged.filter(col("group_size") > 1).withColumnRenamed(
        "rank", "best"
    )
    best_rank = coalesce("best", "rank")
    return join_lookup(digests, duplicate_groups.drop("run"), _DEDUP_KEY).select(
        col("rank.doc_id"),
        best_rank["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (best_rank["row"] == col("rank.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def merge_runs(entries: DataFrame, run_count: int, fan_in: int) -> DataFrame:
    """Merge zero-indexed runs into run 0, keeping the minimum ``rank`` per digest.

    Merged runs are range-partitioned by digest, so the last round has the same parallelism as
    the first.
    """
    runs, stride = _deduplicate_runs(entries), 1
    while stride < run_count:
        stride *= fan_in
        reassigned = runs.withColumn("run", col("run") - col("run") % stride)
        partitioned = reassigned.repartitionByRange("run", "digest")
        runs = _deduplicate_runs(partitioned.sortWithinPartitions("run", *_DEDUP_KEY))
    return runs


def _deduplicate_runs(entries: DataFrame) -> DataFrame:
    """Deduplicate each run by digest. Spark uses a sort-based aggregate for ``min`` of a struct."""
    return entries.groupBy("run", *_DEDUP_KEY).agg(
        F.min("rank").alias("rank"), F.sum("group_size").alias("group_size")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    stripped = docs.select(
        col("doc_id").cast("long"),
        length(text).alias("n_chars"),
        regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("content"),
    )
    rank = struct(
        (-col("n_chars")).alias("shortness"),
        coalesce("doc_id", lit(MAX_DOC_ID)).alias("id_order"),
        monotonically_increasing_id().alias("row"),
        "doc_id",
    )
    return stripped.select(
        spark_partition_id().cast("long").alias("run"),
        unhex(sha2("content", 256)).alias("digest"),
        octet_length("content").alias("n_bytes"),
        xxhash64("content").alias("witness"),
        rank.alias("rank"),
    )
