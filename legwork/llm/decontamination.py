"""Detect and drop training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    lit,
    sort_array,
    when,
)

from legwork.llm.columns import drop_documents
from legwork.llm.phrase_index import (
    find_window_matches,
    list_indexed_documents,
    write_index,
)
from legwork.workspace import scratch_folder, temporary_results

_ROW_KEY = ["segment", "slot"]


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Measure each document's overlap with the benchmark ``text`` and list the matching items.

    Builds a positional index of the documents and searches it for each item's word windows.
    ``search_options`` are passed to :func:`legwork.llm.phrase_index.find_window_matches`.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (the number of words in
    any match), sorted ``item_ids`` and merged word ``spans`` as ``[start, end)`` intervals.
    Null texts have zero words. Rows with null or duplicate ids are evaluated independently.
    Duplicate items count once, and items with a null id produce hits but are omitted from
    ``item_ids``. Texts are never truncated. An empty benchmark produces no hits, and an empty
    ``docs`` produces no rows.
    """
    index = write_index(docs, scratch_folder(docs.sparkSession, "phrase-index"))
    matches = find_window_matches(index, benchmark, **search_options)
    items = matches.groupBy(*_ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = _merge_spans(matches).join(items, _ROW_KEY)
    joined = list_indexed_documents(index).join(hits, _ROW_KEY, "left")
    return joined.select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Drop rows of ``docs`` whose id has a benchmark match, preserving all columns."""
    with temporary_results(docs.sparkSession):
        index = write_index(docs, scratch_folder(docs.sparkSession, "phrase-index"))
        return drop_documents(
            docs, find_window_matches(index, benchmark, **search_options)
        )


def _merge_spans(matches: DataFrame) -> DataFrame:
    start = col("start")
    end = col("end")
    prev_max_end = col("covered")
    preceding = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_matches = matches.groupBy(*_ROW_KEY, start).agg(F.max(end).alias("end"))
    intervals = longest_matches.withColumn("covered", F.max(end).over(preceding))
    is_new_span = prev_max_end.isNull() | (start > prev_max_end)
    starts = sort_array(collect_list(when(is_new_span, start)))
    ends = array_append(
        sort_array(collect_list(when(is_new_span, prev_max_end))), F.max(end)
    )
    return intervals.groupBy(*_ROW_KEY).agg(
        F.sum(greatest(end - greatest(start, prev_max_end), lit(0))).alias("n_hit"),
        arrays_zip(starts, ends)
        .cast("array<struct<start: long, end: long>>")
        .alias("spans"),
    )
