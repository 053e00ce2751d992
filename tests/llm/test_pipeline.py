import random

import corpus_pipeline
from legwork.sources.tables import create_small_dataframe
from legwork.workspace import materialize_parquet
from tests.llm.corpus import documents, replace_random_words, prose
from tests.support import rows, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, docs, labels, benchmark_items):
    documents(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_stages_filter_expected_documents_and_token_stream_preserves_mix_order(
    spark, tmp_path
):
    rng = random.Random(0)
    texts, benchmark_text = [prose(rng, 150) for _ in range(100)], prose(rng, 20)
    texts += ["buy!!! " * (50 + n) for n in range(20)] + [None, ""]
    texts += [
        texts[0],
        replace_random_words(rng, texts[1], 2),
        f"{prose(rng, 99)} {benchmark_text}",
    ]
    texts += [prose(rng, 30_000)]
    docs = [
        (n, text, None, ["a", "a", "b", None][n % 4], None)
        for n, text in enumerate(texts)
    ]
    docs += [docs[2], (None, prose(rng, 150), "xx", "b", 1)]
    write_tables(
        spark,
        tmp_path,
        docs,
        [(n, int(n < 100)) for n in range(120)],
        [(1, benchmark_text)],
    )

    results = {}
    current_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = current_df.columns
    for name, stage in corpus_pipeline.STAGES:
        results[name] = stage(spark, current_df, str(tmp_path))
        current_df = materialize_parquet(results[name], name)
        assert name == "tokens" or current_df.columns == columns

    clean_ids = [None, 0, 1, 2, *range(2, 100)]
    assert rows(results["quality"], "doc_id") == [*clean_ids, 122, 123, 124, 125]
    assert rows(results["near_dedup"], "doc_id") == [*clean_ids, 124, 125]
    assert rows(results["decontamination"], "doc_id") == [*clean_ids, 125]
    mixed_ids = values(results["mixing"], "doc_id")
    stream = rows(current_df, "start", "n_tokens", "doc_id")
    assert len(set(mixed_ids)) < len(mixed_ids) == len(stream) and set(mixed_ids) <= {
        *clean_ids,
        125,
    }
    assert [row[2] for row in stream] == mixed_ids
    assert [start + count for start, count, _ in stream[:-1]] == [
        row[0] for row in stream[1:]
    ]


def test_empty_tables_produce_empty_token_stream(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
