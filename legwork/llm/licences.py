"""Detect licence notices with a paragraph classifier. The scan runs entirely in the JVM.

The classifier is a multinomial logistic regression on binary unigram and bigram features. Its
weights fit in a small table, so scoring is a broadcast join on n-grams and a sum per paragraph.
"""

import json
import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from legwork.functions.once import with_columns_no_inline
from legwork.llm.learning import bounded_sample, minimise_with_adam
from legwork.llm.licence_notices import UNKNOWN_FAMILY, build_hard_negatives, templates
from legwork.workspace import materialize_parquet

# English stop words. N-grams consisting only of these are excluded from the features.
STOP_WORDS = frozenset(
    "a an and are as at be by for from he in is it of on or she that the then this to was "
    "with".split()
)

_EXAMPLES_PER_FAMILY = 160
_WORD_DROPOUT = 0.08
_CALIBRATION_FRACTION = 0.2
_STEPS, _RATE, _RIDGE = 150, 0.2, 2e-5
_PARAGRAPH_KEY = ["document", "paragraph"]


class LicenceModel(NamedTuple):
    """Calibrated n-gram weights per licence family. ``families[0]`` is the unknown class.

    ``templates`` holds rows of (family, template id, n-gram, normalised weight in the template).
    """

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: list[tuple[str, int, str, float]]


def fit_licence_model(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    max_background_documents: int = 300,
    max_background_paragraphs: int = 2_000,
    separator: str = r"\n",
) -> LicenceModel:
    """Train a classifier on ``notices``, (family, text) pairs that default to the common licences.

    The notices are augmented with word dropout and copyright lines. The unknown class is trained
    on hard negatives and a bounded sample of paragraphs from ``docs``, excluding those that
    resemble a notice. A fifth of the examples is held out to calibrate the probabilities and the
    intercept of the unknown class. ``docs`` may be empty.
    """
    notices = templates() if notices is None else list(notices)
    examples = [
        *notices,
        *_augment_notices(notices),
        *((UNKNOWN_FAMILY, text) for text in 3 * build_hard_negatives()),
    ]
    indexed_texts = ((i, text) for i, (_, text) in enumerate(examples))
    examples_df = _literal_table(
        docs.sparkSession, indexed_texts, "number int, words string"
    )
    ngrams_by_example = dict(
        _extract_ngrams(examples_df, ["number"])
        .groupBy("number")
        .agg(collect_set("gram"))
        .collect()
    )
    labelled = [
        (family, _drop_stop_word_ngrams(ngrams_by_example.get(i, ())))
        for i, (family, _) in enumerate(examples)
    ]
    vocabulary = sorted(set().union(*(ngrams for _, ngrams in labelled)))
    template_weights = _compute_template_weights(labelled[: len(notices)])

    sampled_ids = broadcast(
        bounded_sample(docs.select("doc_id"), max_background_documents)
    )
    paragraphs = _split_paragraphs(
        docs.select("doc_id", "text").join(sampled_ids, "doc_id"), separator
    )
    known_ngrams = _extract_ngrams(paragraphs, _PARAGRAPH_KEY).filter(
        col("gram").isin(vocabulary)
    )
    ngram_sets = known_ngrams.groupBy(*_PARAGRAPH_KEY).agg(
        collect_set("gram").alias("grams")
    )
    for row in (
        ngram_sets.orderBy(xxhash64(*_PARAGRAPH_KEY))
        .limit(max_background_paragraphs)
        .collect()
    ):
        if all(
            sum(ngram_weights.get(ngram, 0) for ngram in row.grams) < 0.5
            for ngram_weights in template_weights
        ):
            labelled.append((UNKNOWN_FAMILY, set(row.grams)))
    labelled += [(UNKNOWN_FAMILY, set())] * _EXAMPLES_PER_FAMILY

    families = [UNKNOWN_FAMILY, *sorted({family for family, _ in notices})]
    *weights, intercepts = _train(labelled, vocabulary, families).tolist()
    template_rows = [
        (family, template_id, ngram, weight)
        for template_id, ((family, _), ngram_weights) in enumerate(
            zip(notices, template_weights)
        )
        for ngram, weight in ngram_weights.items()
    ]
    return LicenceModel(
        families, dict(zip(vocabulary, weights)), intercepts, template_rows
    )


def classify_paragraphs(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.7, separator: str = r"\n"
) -> DataFrame:
    """Return the paragraphs whose probability of being a licence notice exceeds 0.5.

    Text is split into paragraphs on the regex ``separator``. Returns ``doc_id``, ``paragraph``
    (zero-based), the predicted ``family``, its ``probability``, ``template_match`` and
    ``confirmed``. The match score is the weighted fraction of the family's closest template found
    in the paragraph, with each n-gram weighted inversely to the number of families that use it.
    A prediction is confirmed if its score is at least ``min_match``.
    """
    classified = _classify(docs, model, min_match, separator)
    return classified.select("document.doc_id", "*").drop("document")


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.7, separator: str = r"\n"
) -> DataFrame:
    """Detect each document's licence from the paragraphs confirmed by :func:`classify_paragraphs`.

    Returns one row per input row with ``doc_id``, ``licence`` (the most probable confirmed family,
    with ties going to the name that sorts last, or ``unknown``), its ``probability`` and
    ``template_match`` (null if unknown), all confirmed ``families``, their ``paragraphs`` and the
    number of ``unconfirmed`` predictions. Null or empty text is classified as unknown. Rows with
    null or duplicate ids are classified by their own text. Paragraphs are not truncated. Empty
    input produces empty output.
    """
    confirmed = col("confirmed")
    notice = when(confirmed, struct("probability", "family", "template_match"))
    detections = _classify(docs, model, min_match, separator).groupBy("document")
    detections = detections.agg(
        F.max(notice).alias("best"),
        sort_array(collect_set(notice["family"])).alias("families"),
        sort_array(collect_list(when(confirmed, col("paragraph")))).alias("paragraphs"),
        count_if(~confirmed).alias("unconfirmed"),
    )
    joined = (
        _with_document_key(docs).select("document").join(detections, "document", "left")
    )
    return joined.select(
        "document.doc_id",
        coalesce("best.family", lit(UNKNOWN_FAMILY)).alias("licence"),
        "best.probability",
        "best.template_match",
        *(coalesce(name, array()).alias(name) for name in ("families", "paragraphs")),
        coalesce("unconfirmed", lit(0)).alias("unconfirmed"),
    )


def _classify(
    docs: DataFrame, model: LicenceModel, min_match: float, separator: str
) -> DataFrame:
    spark = docs.sparkSession
    # Both tables scale with the notices rather than the corpus, so they are safe to broadcast.
    weights = _literal_table(
        spark, model.weights.items(), "gram string, weights array<double>"
    )
    template_weights = _literal_table(
        spark, model.templates, "family string, template int, gram string, share double"
    )
    ngrams = _extract_ngrams(_split_paragraphs(docs, separator), _PARAGRAPH_KEY)
    features = materialize_parquet(
        ngrams.join(broadcast(weights), "gram", "semi").distinct(), "licence-grams"
    )

    logit_exprs = [
        F.sum(col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    scored = features.join(broadcast(weights), "gram").groupBy(*_PARAGRAPH_KEY)
    scored = scored.agg(array(*logit_exprs).alias("logits"))
    logits = col("logits")
    family_logits = F.slice(logits, 2, len(model.families))
    best_logit = array_max(family_logits)
    exp_sum = sum(exp(logits[i] - best_logit) for i in range(len(model.families)))
    predictions = scored.filter(exp(logits[0] - best_logit) < exp_sum / 2).select(
        *_PARAGRAPH_KEY,
        lit(model.families)[array_position(family_logits, best_logit)].alias("family"),
        F.round(1 / exp_sum, 6).alias("probability"),
    )

    candidate_ngrams = predictions.join(features, _PARAGRAPH_KEY)
    weighted_ngrams = candidate_ngrams.join(
        broadcast(template_weights), ["family", "gram"], "left"
    )
    matches = weighted_ngrams.groupBy(*predictions.columns, "template").agg(
        F.sum("share").alias("match")
    )
    best_match = F.round(coalesce(F.max("match"), lit(0.0)), 6)
    return matches.groupBy(*predictions.columns).agg(
        best_match.alias("template_match"), (best_match >= min_match).alias("confirmed")
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    text = col("text").cast("string")
    document_key = struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("version")
    )
    return docs.select(document_key.alias("document"), text.alias("text"))


def _split_paragraphs(docs: DataFrame, separator: str) -> DataFrame:
    paragraphs = posexplode(split("text", separator)).alias("paragraph", "words")
    return _with_document_key(docs).select("document", paragraphs)


def _extract_ngrams(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the ``words`` text column into one row per unigram and bigram."""
    normalised = regexp_replace(lower("words"), "licenc", "licens")
    tokens = regexp_extract_all(normalised, lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)
    words = col("words")
    next_words = F.slice(words, 2, size(words))
    adjacent_words = inline(arrays_zip(words.alias("word"), next_words.alias("next")))
    pairs = with_columns_no_inline(texts, {"words": tokens}).select(
        *keys, adjacent_words
    )
    ngrams = array("word", concat("word", lit(" "), "next"))
    return pairs.select(*keys, explode(ngrams).alias("gram"))


def _drop_stop_word_ngrams(ngrams: Iterable[str]) -> set[str]:
    return {ngram for ngram in ngrams if not STOP_WORDS.issuperset(ngram.split())}


def _literal_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Build a small DataFrame whose rows are embedded in the query plan as a literal."""
    column_names = StructType.fromDDL(ddl).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{ddl}>>"))
    )


def _augment_notices(notices: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """Generate the same number of augmented notices for each family."""
    rng = random.Random(0)
    texts_by_family = defaultdict(list)
    augmented = []
    for family, text in notices:
        texts_by_family[family].append(text)
    for family, texts in texts_by_family.items():
        for text in islice(cycle(texts), _EXAMPLES_PER_FAMILY):
            # Never drop names or numbers, since they distinguish the families.
            words = [
                w
                for w in text.split()
                if not w.islower() or rng.random() > _WORD_DROPOUT
            ]
            prefix = rng.choice(
                ["", "", "Copyright the authors.", "All rights reserved."]
            )
            augmented.append((family, " ".join([prefix, *words])))
    return augmented


def _compute_template_weights(
    notices: Sequence[tuple[str, set[str]]],
) -> list[dict[str, float]]:
    family_counts = Counter(
        ngram
        for _, ngram in {
            (family, ngram) for family, ngrams in notices for ngram in ngrams
        }
    )
    template_weights = []
    for _, ngrams in notices:
        total = sum(1 / family_counts[ngram] for ngram in sorted(ngrams))
        template_weights.append(
            {ngram: 1 / family_counts[ngram] / total for ngram in sorted(ngrams)}
        )
    return template_weights


def _train(
    examples: Sequence[tuple[str, set[str]]], vocabulary: list[str], families: list[str]
) -> np.ndarray:
    """Fit and calibrate the model. Returns a weight row per n-gram, then a row of intercepts."""
    feature_index = {ngram: i for i, ngram in enumerate(vocabulary)}
    features = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
    for row, (_, ngrams) in zip(features, examples):
        row[[-1, *map(feature_index.get, ngrams)]] = 1
    labels = np.eye(len(families), dtype=np.float32)[
        [families.index(family) for family, _ in examples]
    ]
    holdout_mask = (
        np.random.default_rng(0).random(len(examples)) < _CALIBRATION_FRACTION
    )
    inputs = features[~holdout_mask]
    targets = labels[~holdout_mask]

    def loss_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            inputs.T @ (_softmax(inputs @ weights) - targets) / len(inputs)
            + _RIDGE * weights
        )

    initial_weights = np.zeros((features.shape[1], len(families)), np.float32)
    weights = minimise_with_adam(loss_gradient, initial_weights, _STEPS, _RATE).astype(
        float
    )

    # Smooth the labels, as in Platt scaling, to avoid overconfidence at perfect holdout accuracy.
    logits = features[holdout_mask] @ weights
    unknown_one_hot = np.eye(len(families))[0]
    smoothing = len(families) / (holdout_mask.sum() + len(families))
    smoothed_labels = labels[holdout_mask] * (1 - smoothing) + smoothing / len(families)

    def calibration_gradient(scale_and_shift: np.ndarray) -> np.ndarray:
        errors = (
            _softmax(logits * scale_and_shift[0] + unknown_one_hot * scale_and_shift[1])
            - smoothed_labels
        )
        return np.array([(errors * logits).sum(), errors[:, 0].sum()])

    scale, shift = minimise_with_adam(
        calibration_gradient, np.array([1.0, 0.0]), _STEPS, 0.05
    )
    weights *= scale
    weights[-1] += unknown_one_hot * shift
    return weights.round(5)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
