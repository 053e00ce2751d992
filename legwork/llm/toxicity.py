"""Toxicity scoring with positive-unlabelled (PU) learning from confirmed toxic documents.

Moderators label toxic text but rarely label clean text. The risk on clean text is therefore
estimated as the risk on unlabelled text minus the toxic class's contribution. It is constrained to
be non-negative to prevent overfitting to the confirmed examples (Kiryo et al., 2017).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log

from legwork.llm.batches import (
    Batches,
    distinct,
    to_list_array,
    group_offsets,
    iter_text_chunks,
)
from legwork.llm.columns import select_id_and_bytes
from legwork.llm.learning import bounded_sample, minimise_with_adam, sigmoid
from legwork.llm.words import SPLIT_ON_PUNCTUATION, split_words
from legwork.workspace import materialize_parquet

STEM_BYTES = (4, 5, 6, 7)

_MIN_EXAMPLES, _MIN_SURPRISE = 2, 4.0
_LENGTH_SMOOTHING_WORDS = 20
_STEPS, _RATE, _RIDGE = 300, 0.15, 0.002
_COUNT_BATCH_BYTES = 2 << 20


class TermMatrix(NamedTuple):
    """Sparse document-term matrix in COO format: one row per text, one column per known term."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


class ToxicityModel(NamedTuple):
    """Linear model over hashed words and word stems, with non-negative weights."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    class_prior: float,
    max_positives: int = 4_000,
    max_unlabelled: int = 16_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model with the IDs in ``confirmed`` as positives and all ``docs`` as unlabelled data.

    ``class_prior`` is the fraction of toxic documents in ``docs``. Training uses at most
    ``max_positives`` confirmed and ``max_unlabelled`` unlabelled documents, without truncation.
    Spark selects the ``max_terms`` words and stems most overrepresented in the positives, and only
    their counts are collected to the driver.

    Rows with a null ``doc_id`` are ignored, and duplicate IDs are deduplicated by keeping the
    lexicographically greatest text. With no confirmed documents, the model predicts the class
    prior for every text.
    """
    if not 0 < class_prior < 1:
        raise ValueError(f"class_prior must lie between 0 and 1, not {class_prior}")
    texts = select_id_and_bytes(docs)
    ids = texts.select("doc_id")
    positives = bounded_sample(ids.join(confirmed, "doc_id", "semi"), max_positives)
    labels = positives.withColumn("positive", lit(True)).unionByName(
        bounded_sample(ids, max_unlabelled).withColumn("positive", lit(False))
    )
    sample = texts.join(broadcast(labels), "doc_id").groupBy("doc_id", "positive")
    sample = materialize_parquet(
        sample.agg(F.max("text").alias("text")), "toxicity-sample"
    )

    terms = _select_discriminative_terms(sample, max_terms)
    if not len(terms):
        return ToxicityModel(
            terms, np.zeros(0), float(np.log(class_prior / (1 - class_prior)))
        )
    schema = "doc_id long, positive boolean, columns array<int>, values array<float>"
    table = sample.mapInArrow(partial(_vectorise, terms=terms), schema).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("positive", "ascending")])
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    matrix = TermMatrix(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
        (len(table), len(terms)),
    )
    params = minimise_pu_risk(matrix, table["positive"].to_numpy(), class_prior)
    is_nonzero = params[:-1] > 0
    return ToxicityModel(terms[is_nonzero], params[:-1][is_nonzero], float(params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, in one pass with no shuffle.

    The score depends only on the full text, so IDs may be null or duplicated. A null or empty text
    gets the model's lowest score. Empty input produces an empty result.
    """
    return select_id_and_bytes(docs).mapInArrow(
        partial(_score_batches, model=model), "doc_id long, score double"
    )


def minimise_pu_risk(
    matrix: TermMatrix, is_positive: np.ndarray, class_prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk and return the weights followed by the intercept."""
    toxic_weights = class_prior * is_positive / is_positive.sum()
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights
    ridge = _RIDGE * class_prior / is_positive.sum() ** 0.5

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        log_odds = matrix.times(params[:-1]) + params[-1]
        probs = sigmoid(log_odds)
        clean_risk = clean_weights @ np.logaddexp(0, log_odds)
        # A negative clean risk indicates overfitting, so switch to gradient ascent on that term.
        logit_grad = (
            clean_weights * probs - toxic_weights * (1 - probs)
            if clean_risk >= 0
            else -clean_weights * probs
        )
        return np.append(
            matrix.transposed_times(logit_grad) + ridge * params[:-1], logit_grad.sum()
        )

    # Weights are non-negative, so a text with no known terms must score no higher than the prior.
    zeros = np.zeros(matrix.shape[1])
    prior_log_odds = np.log(class_prior / (1 - class_prior))
    bounds = np.append(zeros, -np.inf), np.append(zeros + np.inf, prior_log_odds)
    return minimise_with_adam(
        compute_gradient, np.append(zeros, prior_log_odds), _STEPS, _RATE, bounds
    )


def _select_discriminative_terms(sample: DataFrame, limit: int) -> np.ndarray:
    """Select terms that are overrepresented in positive documents relative to unlabelled ones."""
    label_counts = dict(sample.groupBy("positive").count().collect())
    if len(label_counts) < 2:
        return np.zeros(0, np.int64)
    term_counts = sample.mapInArrow(
        _count_terms, "term long, toxic long, unlabelled long"
    )
    term_counts = term_counts.groupBy("term").agg(
        *(F.sum(n).alias(n) for n in ("toxic", "unlabelled"))
    )
    observed = col("toxic")
    expected = (col("unlabelled") + 0.5) * label_counts[True] / label_counts[False]
    log_likelihood_ratio = observed * log(observed / expected) - observed + expected
    is_discriminative = (
        (observed >= _MIN_EXAMPLES)
        & (observed > 2 * expected)
        & (log_likelihood_ratio >= _MIN_SURPRISE)
    )
    top_terms = (
        term_counts.where(is_discriminative)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(limit)
    )
    return np.array(sorted(row.term for row in top_terms.collect()), np.int64)


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word and stem hashes, the text index of each hash, and each text's word count."""
    words = split_words(texts, SPLIT_ON_PUNCTUATION)
    hashes = [words.hashes()]
    text_indices = [words.owners()]
    for length in STEM_BYTES:
        long_enough = words.lengths >= length
        hashes.append(words.stems(length)[long_enough])
        text_indices.append(text_indices[0][long_enough])
    return (
        np.concatenate(hashes).view(np.int64),
        np.concatenate(text_indices),
        words.counts(),
    )


def _build_term_matrix(texts: list[bytes], vocabulary: pd.Index) -> TermMatrix:
    """Build a matrix of log-scaled counts of ``vocabulary`` terms, normalised by text length."""
    hashes, text_indices, word_counts = _hash_terms(texts)
    columns = vocabulary.get_indexer(hashes)
    cell_keys = np.sort(text_indices[columns >= 0] << 32 | columns[columns >= 0])
    offsets = group_offsets(cell_keys)
    rows, columns = np.divmod(cell_keys[offsets[:-1]], 1 << 32)
    values = (
        10
        * np.log1p(np.diff(offsets))
        / np.sqrt(word_counts[rows] + _LENGTH_SMOOTHING_WORDS)
    )
    return TermMatrix(rows, columns, values, (len(texts), len(vocabulary)))


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches, _COUNT_BATCH_BYTES):
        hashes, text_indices, _ = _hash_terms(texts)
        term_indices, terms = pd.factorize(hashes)
        rows, columns = np.divmod(distinct(text_indices << 32 | term_indices), 1 << 32)
        is_positive = chunk["positive"].to_numpy(zero_copy_only=False)[rows]
        toxic_counts = np.bincount(columns[is_positive], minlength=len(terms))
        unlabelled_counts = np.bincount(columns[~is_positive], minlength=len(terms))
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "unlabelled": unlabelled_counts}
        )


def _vectorise(batches: Batches, terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(terms)
    for chunk, texts in iter_text_chunks(batches):
        matrix = _build_term_matrix(texts, vocabulary)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "positive": chunk["positive"],
                "columns": to_list_array(offsets, matrix.columns.astype(np.int32)),
                "values": to_list_array(offsets, matrix.values.astype(np.float32)),
            }
        )


def _score_batches(batches: Batches, model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(model.terms)
    for chunk, texts in iter_text_chunks(batches):
        log_odds = (
            _build_term_matrix(texts, vocabulary).times(model.weights) + model.intercept
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": sigmoid(log_odds)})
