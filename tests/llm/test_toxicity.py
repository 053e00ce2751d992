import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from legwork.llm.queries import table, toxicity_scores
from legwork.llm.toxicity import fit_toxicity, score_toxicity
from legwork.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, prose
from tests.support import get_data_dir, rows

# Synthetic insults used only for testing.
INSULTS = ["grobnik", "grobnikov", "snarlwit", "xyxxer", "blurgh"]


def insulting(chance, count):
    return (
        f"{prose(chance, count)} {' '.join(chance.choices(INSULTS, k=2 + count // 50))}"
    )


def test_learns_from_partial_positive_labels_and_handles_edge_case_rows(spark):
    rng = random.Random(0)
    generators = [insulting if n % 10 == 0 else prose for n in range(1500)]
    texts = [generate(rng, rng.randint(20, 200)) for generate in generators]
    train_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0]), (-1, None)]
    )
    positives_df = create_small_dataframe(
        spark, zip([None, 0, 9999, *range(0, 1500, 30)]), "doc_id long"
    )
    model = fit_toxicity(train_df, positives_df, class_prior=0.1, max_unlabelled=1000)

    test_docs = [(n, (insulting if n % 2 else prose)(rng, 100)) for n in range(400)]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, prose(rng, 100_000)),
        (-4, insulting(rng, 100_000)),
    ]
    edge_cases += [(None, "Grobnik, SNARLWIT!")] * 2
    scored_rows = rows(score_toxicity(documents(spark, test_docs + edge_cases), model))
    scores = dict(scored_rows)
    assert len(scored_rows) == 406 and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[n] >= 0.5) == n % 2 for n in range(400)]) >= 0.97
    assert scores[-1] == scores[-2] == min(scores.values())
    assert scores[-3] < 0.5 < min(scores[-4], scores[None])


def test_falls_back_to_class_prior_without_training_examples(spark):
    docs_df = documents(spark, [(1, "some words")])
    empty_df = documents(spark, [])
    scored_df = score_toxicity(docs_df, fit_toxicity(docs_df, empty_df, 0.2))
    assert rows(scored_df, "score") == pytest.approx([0.2])
    assert score_toxicity(empty_df, fit_toxicity(empty_df, docs_df, 0.2)).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    labels_df = table(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    scored_df = toxicity_scores(spark, data_dir)
    assert rows(scored_df) == rows(toxicity_scores(spark, str(tmp_path)))
    predictions = rows(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert np.mean([predicted for toxic, predicted in predictions if toxic]) >= 0.9
    assert np.mean([predicted for toxic, predicted in predictions if not toxic]) <= 0.01
