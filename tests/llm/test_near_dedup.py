import random
from itertools import combinations

from legwork.llm import near_dedup
from legwork.llm.components import connected_components
from legwork.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from legwork.operators.joins import BROADCAST_LIMIT_SETTING
from legwork.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, replace_random_words, prose
from tests.support import rows, settings


def brute_force_near_dedup(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(t[i : i + 5]) for i in range(max(len(t) - 4, 1))} - {()}
        for t in tokenized
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 4 * overlap >= 3 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((groups[left], groups[right]))
            if low != high:
                groups = [low if group == high else group for group in groups]
    return [(n, len(shingles[n]), group, group == n) for n, group in enumerate(groups)]


def generate_skewed_texts(rng):
    """Generate a large near-duplicate group with borderline members, and texts sharing a prefix."""
    base_text = prose(rng, 120)
    prefix = prose(rng, 80)
    variants = [
        replace_random_words(rng, base_text, rng.randint(0, 5)) for _ in range(300)
    ]
    return variants + [f"{prefix} {prose(rng, rng.randint(5, 60))}" for _ in range(200)]


def test_groups_match_brute_force_with_broadcast_disabled(spark):
    rng = random.Random(1)
    texts = generate_skewed_texts(rng)
    for _ in range(60):
        texts.append(prose(rng, 100))
        texts.append(replace_random_words(rng, texts[-1], rng.randint(1, 4)))
    for _ in range(12):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)
    with settings(
        spark, {BROADCAST_LIMIT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert rows(
            near_duplicate_groups(documents(spark, enumerate(texts)))
        ) == brute_force_near_dedup(texts)


def test_hot_buckets_generate_few_pairs_and_exact_filter_recovers_missed_pairs(
    spark, monkeypatch
):
    texts = generate_skewed_texts(random.Random(2))
    original_confirm = near_dedup._confirmed_links
    pair_counts = []

    def drop_hot_bucket_pairs(pairs, **kwargs):
        if "crowded" in pairs.columns:
            pair_counts.append(pairs.count())
            pairs = pairs.filter("NOT crowded")
        return original_confirm(pairs, **kwargs)

    monkeypatch.setattr(near_dedup, "_confirmed_links", drop_hot_bucket_pairs)
    assert rows(
        near_duplicate_groups(documents(spark, enumerate(texts)))
    ) == brute_force_near_dedup(texts)
    assert pair_counts[0] < 60 * len(texts)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    long_text = prose(rng, 150_000)
    threshold_text = "a b c d e f g h"
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (9, replace_random_words(rng, long_text, 100)),
        (10, threshold_text),
        (11, threshold_text[:-2]),
        (11, threshold_text[:-2]),
        (12, f"{long_text[:5000]} {prose(rng, 2000)}"),
        (None, "two words"),
    ]
    result = near_duplicate_groups(documents(spark, edge_cases))
    dropped = rows(result.filter("NOT kept"), "doc_id", "component_id")
    assert dropped == [(5, 4), (9, 8), (11, 10), (11, 10)]
    assert rows(result.filter("doc_id < 6"), "n_shingles") == [0, 0, 0, 1, 1]
    assert result.count() == len(edge_cases)


def test_empty_input_returns_empty_result_with_same_columns(spark):
    empty_df = documents(spark, [])
    result = drop_near_duplicates(empty_df)
    assert result.columns == empty_df.columns and result.isEmpty()


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)]
    result = connected_components(
        create_small_dataframe(spark, edges, "node long, parent long")
    )
    expected_star = [(node, 500) for node in (*range(501, 600), 999)]
    assert rows(result) == [(node, 0) for node in range(1, 100)] + expected_star
