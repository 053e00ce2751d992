import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from legwork.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpus import documents
from tests.support import get_physical_plan, rows, values

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantiles(rate, num_samples):
        counts = poisson_quantile(lit(rate), (col("id") + 0.5) / num_samples)
        return np.array(
            values(spark.range(num_samples).select(counts.alias("count")), "count")
        )

    counts = Counter(compute_quantiles(2.5, 20_000))
    for count in range(10):
        probability = math.exp(-2.5) * 2.5**count / math.factorial(count)
        assert counts[count] == pytest.approx(20_000 * probability, abs=1)
    for rate in (350.0, 500.0, 1e6):
        support = range(max(0, int(rate) - 9000), int(rate) + 9000)
        log_pmf = [
            count * math.log(rate) - rate - math.lgamma(count + 1) for count in support
        ]
        cdf = np.cumsum(np.exp(log_pmf))
        expected = support[0] + np.searchsorted(cdf, (np.arange(40) + 0.5) / 40)
        assert compute_quantiles(rate, 40).tolist() == expected.tolist()
    assert (
        not compute_quantiles(0.0, 50).any() and not compute_quantiles(1e-9, 50).any()
    )


def test_mix_matches_target_weights_and_shuffles_deterministically(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "repeat('x', 1 + id % 7) AS text",
        "CASE WHEN id < 2 THEN 'tiny' WHEN id < 1000 THEN 'books' WHEN id < 8000 THEN 'web' END"
        " AS source",
    )
    mix_kwargs = {
        "weights": {"tiny": 2, "books": 5, "web": 3, "absent": 9},
        "epochs": 2,
    }
    mixed = mix_sources(docs, **mix_kwargs)
    sizes = dict(values(mixed.groupBy("source").agg(F.sum(length("text")))))
    assert sizes == pytest.approx(
        {"tiny": 14_400, "books": 36_000, "web": 21_600}, rel=0.05
    )

    mixed_rows = values(mixed)
    assert [row[-1] for row in mixed_rows] == sorted(row[-1] for row in mixed_rows)
    assert len({row[2] for row in mixed_rows[:50]}) == 3
    assert len({(row[0], row[3]) for row in mixed_rows}) == len(mixed_rows)
    assert mixed_rows == values(mix_sources(docs.repartition(5), **mix_kwargs))
    assert mixed_rows != values(mix_sources(docs, seed=1, **mix_kwargs))


def test_temperature_sampling_upweights_small_sources(spark):
    docs = documents(
        spark,
        [(1, "x" * 90, "a"), (2, "x" * 10, None), (3, None, "c")],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    shares = dict(rows(compute_sampling_rates(docs), "source", "target_share"))
    assert shares == pytest.approx({"a": 0.75, None: 0.25, "c": 0})
    assert get_physical_plan(mix_sources(docs.checkpoint())).count(") Exchange") == 1


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    edge_cases = [
        (1, None, None),
        (2, "", None),
        (3, long_text, None),
        (None, "y", None),
    ]
    edge_cases += [(4, "z", None)] * 2
    docs = documents(
        spark, [*edge_cases, (5, None, "nothing")], DOCS_WITH_SOURCE_SCHEMA
    )
    mixed = mix_sources(docs.withColumn("copy_index", lit("old")), epochs=15)
    assert mixed.columns == [*docs.columns, "copy_index", "shuffle_key"]
    assert set(values(mixed, "doc_id", "text", "source")) == set(edge_cases)
    assert set(Counter(values(mixed.filter("doc_id = 4"), "copy_index")).values()) == {
        2
    }
    assert mix_sources(documents(spark, [], DOCS_WITH_SOURCE_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        mix_sources(docs, weights={"a": -1})
