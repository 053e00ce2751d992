import random
from fractions import Fraction

import pytest

from legwork.llm import line_dedup
from legwork.llm.line_dedup import remove_repeated_lines
from legwork.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import documents, replace_random_words, prose
from tests.support import get_physical_plan, rows, settings


def brute_force_line_dedup(texts, width):
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            words = line.lower().split()
            shingles = {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, 1))
            }
            if words and any(
                4 * len(shingles & prev) >= 3 * len(shingles | prev) for prev in seen
            ):
                removed.append(line_no)
            seen.append(shingles)
        deduped = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((doc_id, deduped, len(lines), removed))
    return results


@pytest.mark.parametrize(("width", "broadcast_limit"), [(5, 1 << 20), (1, -1)])
def test_line_dedup_matches_brute_force(spark, width, broadcast_limit):
    rng = random.Random(width)
    lines = [prose(rng, rng.randint(1, 90)) for _ in range(60)]
    for _ in range(700):
        words = rng.choice(lines).split(" ")
        truncated = words[: max(1, len(words) - rng.randint(0, 4))]
        lines.append(
            replace_random_words(
                rng, " ".join(truncated), min(len(truncated), rng.randint(0, 3))
            )
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        result = remove_repeated_lines(
            documents(spark, enumerate(texts)), shingle_words=width
        )
        assert rows(result) == brute_force_line_dedup(texts, width)


def test_large_near_duplicate_group_generates_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    base_text = prose(rng, 100)
    docs = documents(
        spark, [(n, replace_random_words(rng, base_text, 1)) for n in range(1000)]
    )
    assert rows(remove_repeated_lines(docs).filter("text <> ''"), "doc_id") == [0]
    assert sum(pair_counts) < 10_000


def test_matches_brute_force_with_shared_passage_and_repetitive_lines(spark):
    rng = random.Random(2)
    passage = prose(rng, 40)
    lines = [f"{prose(rng, rng.randint(1, 12))} {passage}" for _ in range(150)]
    for _ in range(40):
        phrase, suffix = prose(rng, rng.randint(1, 9)), prose(rng, rng.randint(1, 20))
        lines += [" ".join([phrase] * rng.randint(1, 30) + [suffix]) for _ in range(3)]
    lines += [f" {line.upper()}" for line in lines[::9]]
    rng.shuffle(lines)
    texts = [f"{line}\n{line}" if i % 7 == 0 else line for i, line in enumerate(lines)]
    assert rows(
        remove_repeated_lines(documents(spark, enumerate(texts)))
    ) == brute_force_line_dedup(texts, 5)


def test_prefilter_keeps_similar_lines_without_sorting_words(spark):
    rng = random.Random(3)
    texts = [prose(rng, 80) for _ in range(200)]
    # A line whose words are in ascending order has no anchor positions for its sketch.
    ascending = " ".join(f"w{i:02}" for i in range(40))
    texts += [replace_random_words(rng, texts[0], 1), ascending, f"{ascending} z"]
    lines = documents(spark, enumerate(texts)).selectExpr(
        "doc_id AS id_order", "0 AS text_hash", "0 AS line_no", "text AS line"
    )
    sketches = line_dedup._build_sketches(lines, 5, Fraction(3, 4))
    assert "sort_array" not in get_physical_plan(sketches)
    assert rows(line_dedup._prefilter_lines(sketches), "id_order") == [0, 200, 201, 202]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = prose(rng, 60_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "Home\n\n \nhome\r\n\nkeep me"),
        (4, "a b c d e f g h"),
        (5, "a b c d e f g\nown"),
        (5, "a b c d e f g\nown"),
        (6, long_text),
        (7, f"{replace_random_words(rng, long_text, 50)}\nend"),
        (None, "keep\tme"),
    ]
    assert rows(remove_repeated_lines(documents(spark, edge_cases))) == [
        (None, "", 1, [0]),
        (1, None, 0, []),
        (2, "", 1, []),
        (3, "Home\n\n \n\nkeep me", 6, [3]),
        (4, "a b c d e f g h", 1, []),
        (5, "own", 2, [0]),
        (5, "own", 2, [0]),
        (6, long_text, 1, []),
        (7, "end", 2, [0]),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
