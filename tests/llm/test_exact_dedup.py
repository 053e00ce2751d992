import hashlib

import pytest

from legwork.llm.exact_dedup import exact_duplicate_groups, merge_runs
from legwork.sources.tables import create_small_dataframe
from tests.llm.corpus import documents
from tests.support import get_physical_plan, rows


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "a b"),
        (5, "a\nb"),
        (6, "ab"),
        (None, "a\tb"),
        (7, "a\xa0b"),
        (8, "twice"),
        (8, "twice"),
        (9, long_text),
        (10, long_text + " "),
        (11, long_text + "!"),
    ]
    result = exact_duplicate_groups(documents(spark, edge_cases))
    assert rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 4, 4, False),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 4, True),
        (5, 4, 4, False),
        (6, 4, 4, False),
        (7, 7, 1, True),
        (8, 8, 2, False),
        (8, 8, 2, True),
        (9, 10, 2, False),
        (10, 10, 2, True),
        (11, 11, 1, True),
    ]
    assert rows(result.filter("doc_id = 5"), "text_sha256") == [
        hashlib.sha256(b"ab").hexdigest()
    ]


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 4), (8, 2)])
def test_merges_hot_key_in_logarithmic_rounds_without_python_udfs(
    spark, fan_in, rounds
):
    docs = spark.range(3000, numPartitions=11).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    result = exact_duplicate_groups(docs, fan_in)
    plan = get_physical_plan(result)
    assert plan.count("Arguments: rangepartitioning") == rounds
    assert "SortAggregate" in plan and "Python" not in plan
    assert rows(result.filter("kept AND group_size > 1"), "doc_id", "group_size") == [
        (1, 1000)
    ]
    assert result.filter("kept").count() == 2001


def test_does_not_merge_digest_collisions(spark):
    entries = [
        (run, b"same", 4, checksum, (run,), 1) for run, checksum in enumerate([7, 8, 7])
    ]
    schema = "run long, digest binary, n_bytes int, witness long, rank struct<id: int>, group_size int"
    merged = merge_runs(
        create_small_dataframe(spark, entries, schema), run_count=3, fan_in=2
    )
    assert rows(merged, "run", "rank.id", "group_size") == [(0, 0, 2), (0, 1, 1)]


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()
