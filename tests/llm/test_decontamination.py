import random

import pytest

from legwork.llm.decontamination import measure_contamination, drop_contaminated
from legwork.llm.phrase_index import find_window_matches, write_index
from legwork.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, prose
from tests.support import rows


def create_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def brute_force_matches(texts, items, width, slop):
    matches = []
    for item_id, item in enumerate(map(str.split, items)):
        windows = {}
        for offset in range(max(len(item) - width + 1, 1)):
            windows.setdefault(tuple(item[offset : offset + width]), offset)
        for doc_id, doc in enumerate(map(str.split, texts)):
            for window, offset in windows.items():
                for start in (pos for pos, word in enumerate(doc) if word == window[0]):
                    span = enumerate(doc[start : start + len(window) + slop], start + 1)
                    ends = [
                        next((end for end, word in span if word == w), None)
                        for w in window
                    ]
                    if all(ends):
                        is_exact = ends[-1] - start == len(window)
                        matches.append(
                            (doc_id, item_id, offset, start, ends[-1], is_exact)
                        )
    return sorted(matches)


@pytest.mark.parametrize("slop", [0, 2])
def test_window_search_matches_brute_force_across_segments_and_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aaabbcd", k=rng.randint(0, 60))) for _ in range(80)]
    items = [" ".join(rng.choices("aabcde", k=rng.randint(1, 9))) for _ in range(25)]
    index = write_index(
        documents(spark, enumerate(texts)), str(tmp_path / "index"), 300
    )
    result = find_window_matches(
        index, create_benchmark_df(spark, enumerate(items)), 5, slop, block_bytes=100
    )
    assert index.count() > 10
    assert rows(result.drop("segment", "slot")) == brute_force_matches(
        texts, items, 5, slop
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item_words = [f"w{i}" for i in range(14)]
    passage = " ".join(item_words)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, f"x {'-'.join(item_words).upper()} y, short item"),
        (4, " ".join(item_words[:9])),
        (5, " ".join(item_words[9:])),
        (6, f"{prose(rng, 200_000)} {' '.join(item_words[4:])}"),
        (7, "nameless"),
        (7, "nameless"),
        (7, "clean"),
        (None, "Short item short item"),
    ]
    items = [
        *[(10, passage)] * 2,
        (9, "short item"),
        (8, None),
        (7, "?!"),
        (None, "nameless"),
    ]
    result = measure_contamination(
        documents(spark, edge_cases), create_benchmark_df(spark, items)
    )
    result = result.selectExpr("* EXCEPT (spans)", "spans.start", "spans.end")
    assert rows(result) == [
        (None, 4, 4, [9], [0], [4]),
        (1, 0, 0, [], [], []),
        (2, 0, 0, [], [], []),
        (3, 18, 16, [9, 10], [1, 16], [15, 18]),
        (4, 9, 0, [], [], []),
        (5, 5, 0, [], [], []),
        (6, 200_010, 10, [10], [200_000], [200_010]),
        (7, 1, 0, [], [], []),
        (7, 1, 1, [], [0], [1]),
        (7, 1, 1, [], [0], [1]),
    ]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    items = create_benchmark_df(spark, [(1, "a b")])
    assert measure_contamination(documents(spark, []), items).isEmpty()
    assert rows(drop_contaminated(docs, create_benchmark_df(spark, []))) == rows(docs)
    assert rows(drop_contaminated(docs, items), "doc_id") == [2]
