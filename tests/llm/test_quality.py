import random

import numpy as np
import pytest

from legwork.llm.quality import (
    drop_low_quality,
    score_quality,
    host_and_path_columns,
    with_site_posteriors,
)
from legwork.llm.queries import SITE_COLUMNS, table
from legwork.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, prose
from tests.support import get_data_dir, rows

DOCS_WITH_URL_SCHEMA = "doc_id long, text string, url string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_match_labels(spark):
    docs_df, labels_df = (
        table(spark, get_data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0"), **SITE_COLUMNS
    )
    predictions = rows(
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert np.mean([kept for label, kept in predictions if label]) >= 0.99
    assert np.mean([kept for label, kept in predictions if not label]) <= 0.1


def test_sparse_site_posteriors_shrink_towards_parent_level(spark):
    def make_site_rows(host, path, num_good, num_bad):
        return [
            (host, path, score, 1.0) for score in [1.0] * num_good + [0.0] * num_bad
        ]

    scored_rows = [
        *make_site_rows("good", "a", 190, 10),
        *make_site_rows("good", "b", 180, 20),
        *make_site_rows("good", "forum", 100, 100),
        *make_site_rows("good", "new", 0, 1),
        *make_site_rows("spam", "a", 10, 190),
        *make_site_rows("spam", "b", 20, 180),
        *make_site_rows("spam", "few", 3, 0),
        *make_site_rows("lone", "a", 0, 1),
    ]
    schema = "host string, path string, text_score double, weight double"
    grouped = with_site_posteriors(
        create_small_dataframe(spark, scored_rows, schema), 0.5
    ).groupBy("host", "path")
    means = {
        row[:2]: row[2:] for row in rows(grouped.avg("host_quality", "path_quality"))
    }
    corpus_mean = np.mean([row[2] for row in scored_rows])
    assert means["lone", "a"] == pytest.approx((corpus_mean, corpus_mean), abs=0.001)
    assert means["good", "new"][1] == pytest.approx(means["good", "new"][0])
    assert means["good", "forum"] == pytest.approx((0.78, 0.5), abs=0.02)
    assert means["spam", "few"][0] + 0.1 < means["spam", "few"][1] < 0.6


def test_site_quality_determines_outcome_for_ambiguous_text(spark):
    rng = random.Random(0)

    def make_text(num_uppercase):
        return f"{prose(rng, 40 - num_uppercase)} {prose(rng, num_uppercase).upper()}"

    doc_specs = [("good", 0, 1), ("spam", 40, 0)] * 100 + [
        ("mixed", 20, 0),
        ("mixed", 20, 1),
    ] * 20
    docs = [
        (n, make_text(spec[1]), f"http://{spec[0]}.test/a/{n}")
        for n, spec in enumerate(doc_specs)
    ]
    ambiguous_text = make_text(20)
    docs += [
        (-1, ambiguous_text, "http://GOOD.test/b/"),
        (-2, ambiguous_text, "http://spam.test/b/"),
    ]
    labels_df = create_small_dataframe(
        spark, [(n, spec[2]) for n, spec in enumerate(doc_specs)], LABELS_SCHEMA
    )
    scored_df = score_quality(
        documents(spark, docs, DOCS_WITH_URL_SCHEMA),
        labels_df,
        **host_and_path_columns("url"),
    )
    spam_site_row, good_site_row = rows(
        scored_df.filter("doc_id < 0"), "doc_id", "text_score", "kept"
    )
    assert spam_site_row[1] == good_site_row[1] and (
        spam_site_row[2],
        good_site_row[2],
    ) == (False, True)


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    docs = [
        (n, "buy!!! " * 50 if n % 4 == 0 else prose(rng, 80), None) for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    duplicate = (-3, prose(rng, 80), "no url")
    edge_cases = [
        (-1, None, None),
        (-2, " ", ""),
        duplicate,
        duplicate,
        (None, prose(rng, 80), None),
    ]
    edge_cases.append((-4, f"{prose(rng, 2000)} {'buy!!! ' * 200_000}", None))
    docs = documents(spark, docs + edge_cases, DOCS_WITH_URL_SCHEMA)
    filtered_df = drop_low_quality(
        docs,
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        **host_and_path_columns("url"),
    )
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == [
        None,
        -3,
        -3,
        *(n for n in range(80) if n % 4),
    ]


def test_handles_empty_tables(spark):
    empty_labels_df = create_small_dataframe(spark, [], LABELS_SCHEMA)
    site_columns = host_and_path_columns("url")
    assert score_quality(
        documents(spark, [], DOCS_WITH_URL_SCHEMA), empty_labels_df, **site_columns
    ).isEmpty()
    docs_df = documents(
        spark, [(1, "some words", None), (2, "", None)], DOCS_WITH_URL_SCHEMA
    )
    scored_df = score_quality(docs_df, empty_labels_df, **site_columns)
    assert rows(scored_df, "score", "kept") == [(0, False), (0.5, True)]
