"""Resample sources to target weights using deterministic Poisson sampling."""

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    length,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from legwork.functions.once import with_columns_no_inline
from legwork.llm.columns import get_shuffle_partitions, hash_to_uniform
from legwork.operators.joins import broadcast_if_small
from legwork.sources.tables import create_small_dataframe
from legwork.workspace import materialize_parquet

COPY, SHUFFLE_KEY = "copy_index", "shuffle_key"
COPIES_PER_TASK = 1000

# At or above this count, Stirling's series approximates the factorial to nine digits.
_STIRLING_THRESHOLD = 200

# Input columns are preserved, so temporary columns get a UUID suffix to avoid name collisions.
_SOURCE, _RATE, _COUNT, _FIRST = (
    f"{name}_{uuid.uuid4().hex}" for name in ("source", "rate", "count", "first")
)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    A source's size is the sum of ``size`` over its documents (character count by default).
    ``weights`` need not sum to 1, and unlisted sources get zero weight. If omitted, each source is
    weighted by its size to the power ``1 / temperature``, which upsamples small sources. The
    expected output size is ``epochs`` times the input size. Null is treated as a regular source.
    A source of size 0 gets a rate of 0, and its share is redistributed to the other sources.
    """
    if temperature <= 0 or not 0 <= epochs < math.inf:
        raise ValueError(
            "temperature must be positive, and epochs finite and not negative"
        )
    if weights and not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    size_expr = length("text") if size is None else size
    sources = docs.groupBy(col("source").cast("string").alias("source")).agg(
        coalesce(F.sum(size_expr), lit(0)).alias("size")
    )
    if weights is None:
        target_weight = F.pow("size", 1 / temperature)
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_small_dataframe(
            docs.sparkSession, weight_rows, "name string, wanted double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
        target_weight = col("wanted")
    weight = coalesce(when(col("size") > 0, target_weight), lit(0.0))
    sources = materialize_parquet(
        sources.select("source", "size", weight.alias("weight")), "sources"
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = try_divide(share * (epochs * float(total_size or 0)), col("size"))
    return sources.select(
        "source",
        "size",
        share.alias("target_share"),
        coalesce(rate, lit(0.0)).alias("rate"),
    )


def mix_sources(docs: DataFrame, seed: int = 0, **rate_options) -> DataFrame:
    """Upsample and downsample documents to match the target source shares, then shuffle them.

    ``rate_options`` are passed to :func:`compute_sampling_rates`. Each document's copy count,
    possibly 0, is drawn from a Poisson distribution whose mean is the source's rate, using a hash
    of ``seed`` and ``doc_id``. The result is independent of partitioning and task retries.

    Returns the columns of ``docs`` followed by a zero-based ``copy_index`` and ``shuffle_key``,
    replacing any existing columns with those names. Rows are globally sorted by ``shuffle_key``.
    Null and empty texts are sampled at their source's rate. Rows with a null id are hashed by
    text, and duplicate rows get the same copy count. Empty input returns an empty DataFrame.
    """
    rates = compute_sampling_rates(docs, **rate_options).select("source", "rate")
    max_rate = rates.agg(F.max("rate")).first()[0] or 0.0
    join_condition = col("source").cast("string").eqNullSafe(col(_SOURCE))
    with_rates = docs.join(
        broadcast_if_small(rates.toDF(_SOURCE, _RATE)), join_condition
    )
    uniform_draw = hash_to_uniform(lit("count"), lit(seed), _document_key())
    with_counts = with_columns_no_inline(
        with_rates, {_COUNT: poisson_quantile(col(_RATE), uniform_draw)}
    )
    copies = _replicate_documents(
        with_counts.drop(_SOURCE, _RATE), seed, max_rate > COPIES_PER_TASK
    )
    # Keys are uniform, so partition bounds are known without the sampling pass of a global sort.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = copies.repartitionById(
        num_partitions, (col(SHUFFLE_KEY) * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions(SHUFFLE_KEY)


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count where the Poisson CDF with mean ``rate`` reaches ``probability``."""
    # The probability mass beyond ten standard deviations is below the precision of a uniform draw.
    margin = 10 * sqrt(rate) + 10
    lower = when(rate - margin >= _STIRLING_THRESHOLD, floor(rate - margin)).otherwise(
        0
    )
    log_factorial = (
        lower * (log(lower) - 1) + log(2 * math.pi * lower) / 2 + 1 / (12 * lower)
    )
    pmf = exp(when(lower > 0, lower * log(rate) - log_factorial).otherwise(0.0) - rate)

    def build_state(count: Column, pmf: Column, remaining: Column) -> Column:
        return struct(count.alias("count"), pmf.alias("mass"), remaining.alias("rest"))

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(
            count, acc["mass"] * rate / count, acc["rest"] - acc["mass"]
        )
        return when(acc["rest"] > acc["mass"], next_state).otherwise(acc)

    counts = sequence(lower + 1, ceil(rate + margin))
    return aggregate(counts, build_state(lower, pmf, probability), update_state)[
        "count"
    ]


def _document_key() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def _replicate_documents(docs: DataFrame, seed: int, repartition: bool) -> DataFrame:
    count, chunk_start = col(_COUNT), col(_FIRST)
    chunk_starts = when(count > 0, sequence(lit(0), count - 1, lit(COPIES_PER_TASK)))
    chunks = docs.drop(COPY, SHUFFLE_KEY).withColumn(_FIRST, explode(chunk_starts))
    if repartition:
        # Avoid skew: a small, heavily weighted source would otherwise be replicated by one task.
        chunks = chunks.repartition(
            get_shuffle_partitions(docs.sparkSession), _document_key(), chunk_start
        )
    copy_indices = sequence(
        chunk_start, least(chunk_start + COPIES_PER_TASK, count) - 1
    )
    shuffle_key = hash_to_uniform(lit("order"), lit(seed), _document_key(), COPY)
    copies = chunks.withColumn(COPY, explode(copy_indices)).drop(_COUNT, _FIRST)
    return copies.withColumn(SHUFFLE_KEY, shuffle_key)
