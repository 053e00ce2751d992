"""Document quality scoring that combines a text classifier with hierarchical site priors.

The hierarchy has three levels: corpus, host and path. Each level's fraction of high-quality
documents is a Beta posterior whose prior is centred on the parent level, with the shrinkage
strength estimated from the corpus (empirical Bayes). Sites with few documents fall back to the
corpus prior, while large sites rely on their own statistics.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_parse_url,
)

from legwork.llm.batches import (
    Batches,
    distinct,
    matrix_to_list_array,
    iter_text_chunks,
)
from legwork.llm.columns import drop_documents, select_id_and_bytes
from legwork.llm.learning import bounded_sample, sigmoid
from legwork.llm.words import SPLIT_ON_WHITESPACE, combine_hashes, split_words
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.workspace import materialize_parquet, temporary_results

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{}~",
    "bars": "|",
    "line_breaks": "\n",
}
WORD_SIGNALS = (
    "echoed_words",
    "repeated_words",
    "repeated_triples",
    "short_words",
    "long_words",
)
SIGNALS = (*CHARACTER_CLASSES, *WORD_SIGNALS)

# Smoothing terms added to the word and byte denominators to avoid extreme ratios for short texts.
_SPARE_WORDS, _SPARE_BYTES = 5, 30
# Site priors have a pseudo-count of at least one document and shift the odds by a bounded factor.
_STRENGTH_RANGE = (1.0, 1e9)
_PRIOR_RANGE = (0.02, 0.98)
_RIDGE, _NEWTON_STEPS = 0.5, 30


class QualityModel(NamedTuple):
    """Logistic regression over ``SIGNALS``, with the positive class rate of its training data."""

    weights: list[float]
    intercept: float
    base_rate: float

    def log_odds(self, signals: Column) -> Column:
        """Return the log-odds that a document with the given signals is high quality."""
        terms = (signals[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))


def host_and_path_columns(url: Column | str) -> dict[str, Column]:
    """Parse a URL into the ``host`` and ``path`` (first directory) for :func:`score_quality`."""
    path = try_parse_url(url, lit("PATH"))
    return {
        "host": lower(try_parse_url(url, lit("HOST"))),
        "path": regexp_extract(path, "^/([^/]*)/", 1),
    }


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Estimate the probability that each document is high quality from its text, path and host.

    The classifier is trained on at most ``max_training_rows`` documents that have a ``quality``
    of 0 or 1 in ``labels``. Site statistics cover both labelled and unlabelled documents, and are
    computed leave-one-out so that the scored document's text is not counted twice.

    Returns one row per input row with ``doc_id``, ``text_score`` (classifier only),
    ``host_quality``, ``path_quality``, ``score`` and ``kept`` (``score >= threshold``).
    Texts that are null or have no words score 0. A null host or path is treated as a regular site.
    Null labels are ignored; with no labels, every text containing words scores 0.5. Duplicate rows
    each contribute to site statistics. Texts are not truncated. Empty input returns an empty
    DataFrame.
    """
    site = struct(host, path).cast("struct<host: string, path: string>").alias("site")
    features = select_id_and_bytes(docs, site).select("doc_id", "text", "site.*")
    schema = (
        "doc_id long, host string, path string, has_words boolean, signals array<float>"
    )
    features = materialize_parquet(
        features.mapInArrow(_compute_signals, schema), "signals"
    )
    model = fit_quality(features.filter("has_words"), labels, max_training_rows)

    weight = col("has_words").cast("double")
    scored_docs = features.withColumn("log_odds", model.log_odds(col("signals"))).drop(
        "signals"
    )
    scored_docs = scored_docs.withColumns(
        {"weight": weight, "text_score": weight * _sigmoid(col("log_odds"))}
    )
    scored_docs = with_site_posteriors(scored_docs, model.base_rate)

    prior = greatest(least("path_quality", lit(_PRIOR_RANGE[1])), lit(_PRIOR_RANGE[0]))
    log_likelihood_ratio = col("log_odds") - math.log(
        model.base_rate / (1 - model.base_rate)
    )
    score = F.round(
        weight * _sigmoid(log_likelihood_ratio + log(prior / (1 - prior))), 9
    )
    return scored_docs.select(
        "doc_id",
        *(
            F.round(name, 9).alias(name)
            for name in ("text_score", "host_quality", "path_quality")
        ),
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop rows whose id :func:`score_quality` rejects at least once, preserving all columns."""
    with temporary_results(docs.sparkSession):
        return drop_documents(
            docs, score_quality(docs, labels, **options).filter(~col("kept"))
        )


def fit_quality(features: DataFrame, labels: DataFrame, max_rows: int) -> QualityModel:
    """Fit the classifier to the ``signals`` of at most ``max_rows`` labelled documents."""
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sampled_labels = bounded_sample(
        valid_labels.join(features, "doc_id", "semi"), max_rows
    )
    sample = features.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "quality"
    )
    sample = sample.agg(F.min("signals").alias("signals")).toArrow()
    if not len(sample):
        return QualityModel([0.0] * len(SIGNALS), 0.0, 0.5)
    sample = sample.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    targets = sample["quality"].to_numpy()
    signals = (
        sample["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(targets), -1)
    )
    mean = signals.mean(axis=0, dtype=float)
    scale = signals.std(axis=0, dtype=float) + 0.02
    design = np.column_stack([(signals - mean) / scale, np.ones(len(targets))])
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (probs - targets) + _RIDGE * coefs
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    weights = coefs[:-1] / scale
    base_rate = np.clip((targets.sum() + 1) / (len(targets) + 2), *_PRIOR_RANGE)
    return QualityModel(
        weights.tolist(), float(coefs[-1] - weights @ mean), float(base_rate)
    )


def with_site_posteriors(scored_docs: DataFrame, base_rate: float) -> DataFrame:
    """Add ``host_quality`` and ``path_quality`` to rows with a ``text_score`` and a 0/1 ``weight``.

    The input is aggregated once by host and path. All other statistics derive from that aggregate.
    """
    score = col("text_score")
    count = col("count")
    total = col("total")
    path_stats = scored_docs.groupBy("host", "path").agg(
        F.sum("weight").alias("count"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    )
    path_stats = materialize_parquet(path_stats, "paths").withColumn(
        "host_key", struct("host")
    )
    host_stats = path_stats.groupBy("host_key").agg(
        F.sum(count).alias("host_count"), F.sum(total).alias("host_total")
    )
    site_stats = materialize_parquet(
        join_lookup(path_stats, host_stats, ["host_key"]), "sites"
    )
    mean, host_strength, path_strength = _estimate_hyperparameters(
        site_stats.filter(count > 0), base_rate
    )

    site = struct("host", "path").alias("site")
    lookup = broadcast_if_small(
        site_stats.select(site, count, total, "host_count", "host_total")
    )

    def compute_posterior(
        total: Column, count: Column, prior: Column, strength: float
    ) -> Column:
        return (total - score + strength * prior) / (count - col("weight") + strength)

    host_posterior = compute_posterior(
        col("host_total"), col("host_count"), lit(mean), host_strength
    )
    path_posterior = compute_posterior(total, count, host_posterior, path_strength)
    joined = scored_docs.select("*", site).join(lookup, "site")
    posteriors = host_posterior.alias("host_quality"), path_posterior.alias(
        "path_quality"
    )
    return joined.select(*scored_docs.columns, *posteriors)


def _estimate_hyperparameters(
    site_stats: DataFrame, base_rate: float
) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths, as document pseudo-counts.

    The variances within paths, between paths of a host and between hosts are method-of-moments
    estimates from an unbalanced nested ANOVA. Each prior strength is the ratio of the within-path
    variance to the between-group variance at that level.
    """
    count = col("count")
    total = col("total")
    host_count = col("host_count")
    sums = site_stats.agg(
        F.sum(count).alias("n"),
        F.sum(total).alias("total"),
        F.sum("squares").alias("squares"),
        F.count("*").alias("paths"),
        F.round(F.sum(count / host_count)).alias("hosts"),
        F.sum(total * total / count).alias("by_path"),
        F.sum(total * col("host_total") / host_count).alias("by_host"),
        F.sum(count * count / host_count).alias("nested_sizes"),
        F.sum(count * count).alias("path_sizes"),
        F.sum(count * host_count).alias("host_sizes"),
    ).first()
    if not sums.n:
        return base_rate, _STRENGTH_RANGE[1], _STRENGTH_RANGE[1]

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return sum_squares / dof if min(sum_squares, dof) > 1e-9 else 0.0

    within_var = estimate_variance(sums.squares - sums.by_path, sums.n - sums.paths)
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var,
        sums.n - sums.nested_sizes,
    )
    explained = (sums.hosts - 1) * within_var
    explained += (sums.nested_sizes - sums.path_sizes / sums.n) * path_var
    host_var = estimate_variance(
        sums.by_host - sums.total**2 / sums.n - explained,
        sums.n - sums.host_sizes / sums.n,
    )
    host_strength, path_strength = (
        float(
            np.clip(
                within_var / between_var if between_var else math.inf, *_STRENGTH_RANGE
            )
        )
        for between_var in (host_var, path_var)
    )
    return (sums.total + base_rate) / (sums.n + 1), host_strength, path_strength


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _compute_signals(batches: Batches) -> Iterator[pa.RecordBatch]:
    char_class_matrix = np.array(
        [
            [chr(code) in chars for chars in CHARACTER_CLASSES.values()]
            for code in range(256)
        ],
        float,
    )
    for chunk, texts in iter_text_chunks(batches):
        byte_counts = np.array(
            [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
        )
        char_ratios = (
            byte_counts
            @ char_class_matrix
            / (byte_counts.sum(axis=1, keepdims=True) + _SPARE_BYTES)
        )
        word_counts, signal_counts = _count_word_signals(texts)
        signals = np.hstack(
            [char_ratios, signal_counts / (word_counts[:, None] + _SPARE_WORDS)]
        )
        output_batch = chunk.drop_columns("text").append_column(
            "has_words", pa.array(word_counts > 0)
        )
        yield output_batch.append_column(
            "signals", matrix_to_list_array(signals.astype(np.float32))
        )


def _count_word_signals(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and its count for each signal in ``WORD_SIGNALS``."""
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    hashes = words.hashes()
    text_idx = words.owners()
    word_counts = words.counts()

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def count_duplicates(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        unique_keys = distinct(indices << 40 | (values >> 24).view(np.int64))
        return count_per_text(indices) - count_per_text(unique_keys >> 40)

    in_same_text = text_idx[2:] == text_idx[:-2]
    trigrams = combine_hashes([hashes[:-2], hashes[1:-1], hashes[2:]])[in_same_text]
    signal_counts = [
        count_per_text(
            text_idx[1:][(hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])]
        ),
        count_duplicates(hashes, text_idx),
        count_duplicates(trigrams, text_idx[2:][in_same_text]),
        count_per_text(text_idx[words.lengths <= 3]),
        count_per_text(text_idx[words.lengths > 24]),
    ]
    return word_counts, np.column_stack(signal_counts)
