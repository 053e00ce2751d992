"""Positional inverted index with phrase and proximity search.

The index is partitioned by document. Each row of its Parquet table is a *segment*: a few megabytes
of consecutive documents with their own term dictionary and posting lists. Indexing and searching
therefore need no shuffle, and the segment size bounds posting lists even for frequent terms.

Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from legwork.llm.batches import (
    Batches,
    slice_by_budget,
    counts_to_indices,
    to_list_array,
    offsets_from_counts,
    release_memory,
    iter_text_chunks,
)
from legwork.llm.columns import select_id_and_bytes
from legwork.llm.words import SPLIT_ON_PUNCTUATION, split_words
from legwork.operators.joins import union_all
from legwork.workspace import materialize_parquet

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 2 << 20

# ``gaps`` stores all posting lists in ``terms`` order as delta-encoded 32-bit positions.
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, n_words array<long>, terms array<binary>, frequencies array<int>, "
    "gaps binary"
)
# Segment rows are large, so Parquet must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_CANDIDATE_BATCH_SIZE = 1 << 19
_POSITION_BITS = 32


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word in ``docs``, write the index to a new table at ``path`` and return it."""
    build_segments = partial(_build_segments, segment_bytes=segment_bytes)
    segments = select_id_and_bytes(docs).mapInArrow(build_segments, _SEGMENT_SCHEMA)
    segments_with_ids = segments.withColumn("segment", monotonically_increasing_id())
    segments_with_ids.write.options(**_PARQUET_OPTIONS).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored index, which can be reused across benchmarks."""
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(path)


def list_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for each indexed row, keyed by ``segment`` and ``slot``."""
    documents = posexplode(arrays_zip("doc_ids", "n_words")).alias("slot", "document")
    return index.select("segment", documents).select(
        "segment", "slot", col("document.doc_ids").alias("doc_id"), "document.n_words"
    )


def find_window_matches(
    index: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of each sliding window of ``window_words`` words from ``items``.

    A shorter item is a single window, and an item with no words has none. ``slop`` is the total
    number of extra words allowed between a window's words. The rarest term generates candidate
    positions, which are intersected with the other terms' offset-adjusted posting lists, rarest
    first. Items are broadcast in blocks of about ``block_bytes`` to support large item sets.

    Returns ``segment``, ``slot``, ``doc_id``, ``item_id``, ``item_start`` (the window's first
    offset in the item), the document word range ``start`` to ``end`` (exclusive), and ``exact``.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive, and slop must not be negative")
    text_bytes = col("text").cast("string").cast("binary")
    texts = items.select("item_id", text_bytes).dropna(subset="text")
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0]
    block_count = math.ceil((total_bytes or 1) / block_bytes)
    schema = (
        f"segment long, slot int, doc_id long, item_id {dict(texts.dtypes)['item_id']}, "
        "item_start long, start long, end long, exact boolean"
    )
    block_matches = []
    for block_id in range(block_count):
        block = texts.filter(
            pmod(xxhash64("item_id", "text"), lit(block_count)) == block_id
        )
        windows = index.sparkSession.sparkContext.broadcast(
            _build_query_windows(block.toArrow(), window_words)
        )
        search_segments = partial(_search_segments, windows=windows, slop=slop)
        block_matches.append(
            materialize_parquet(index.mapInArrow(search_segments, schema), "matches")
        )
        windows.destroy()
    return union_all(block_matches)


class _Postings:
    """A segment's posting lists, stored as one sorted array of packed (term, position) keys."""

    def __init__(self, segment: pa.RecordBatch) -> None:
        self.frequencies = segment["frequencies"].flatten().to_numpy()
        self._starts = offsets_from_counts(self.frequencies)
        gaps = np.frombuffer(segment["gaps"][0].as_buffer(), "<u4")
        self._positions = np.cumsum(gaps, dtype=np.uint32)
        terms = np.repeat(
            np.arange(len(self.frequencies)) << _POSITION_BITS, self.frequencies
        )
        self._keys = np.append(terms | self._positions, np.iinfo(np.int64).max)

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``terms`` and the position of every occurrence of those terms."""
        term_idx, posting_idx = counts_to_indices(self.frequencies[terms])
        return term_idx, self._positions[
            self._starts[terms][term_idx] + posting_idx
        ].astype(np.int64)

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's first occurrence at or after the given position.

        The distance is very large if there is no such occurrence.
        """
        search_keys = (terms << _POSITION_BITS) + positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys


def _build_segments(batches: Batches, segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches, segment_bytes):
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        encoded = words.to_arrow().dictionary_encode()
        terms = encoded.indices.to_numpy().astype(np.int64)
        positions = np.sort(terms << _POSITION_BITS | np.arange(len(terms))).astype(
            np.uint32
        )
        columns = {
            "doc_ids": chunk["doc_id"],
            "n_words": words.counts(),
            "terms": encoded.dictionary,
            "frequencies": np.bincount(terms).astype(np.int32),
        }
        row = {
            name: to_list_array([0, len(values)], values)
            for name, values in columns.items()
        }
        gaps = np.diff(positions, prepend=np.uint32(0)).astype("<u4")
        yield pa.record_batch(row | {"gaps": [gaps.tobytes()]})


def _build_query_windows(items: pa.Table, width: int) -> dict:
    """Encode each item's distinct windows as rows of term ids, padding short items with -1."""
    words = split_words(items["text"].to_pylist(), SPLIT_ON_PUNCTUATION)
    encoded = words.to_arrow().dictionary_encode()
    word_counts = words.counts()
    item_idx, start = counts_to_indices(
        np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    )
    positions = start[:, None] + np.arange(width)
    term_ids = np.append(encoded.indices.to_numpy(), np.int32(-1))
    terms = term_ids[
        np.where(
            positions < word_counts[item_idx, None],
            words.bounds[item_idx, None] + positions,
            -1,
        )
    ]
    _, unique_idx = np.unique(
        np.column_stack([item_idx, terms]), axis=0, return_index=True
    )
    return {
        "vocabulary": encoded.dictionary,
        "terms": terms[unique_idx],
        "item_id": items["item_id"].combine_chunks().take(item_idx[unique_idx]),
        "item_start": start[unique_idx],
    }


def _search_segments(
    batches: Batches, windows: Broadcast, slop: int
) -> Iterator[pa.RecordBatch]:
    block = windows.value
    lengths = (block["terms"] >= 0).sum(axis=1)
    for segment in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        postings = _Postings(segment)
        doc_offsets = offsets_from_counts(segment["n_words"].flatten().to_numpy())
        segment_term_ids = pc.index_in(block["vocabulary"], segment["terms"].flatten())
        segment_term_ids = segment_term_ids.fill_null(-1).to_numpy().astype(np.int64)
        for length in np.unique(lengths):
            window_idx = np.flatnonzero(lengths == length)
            terms = segment_term_ids[block["terms"][window_idx, :length]]
            has_all_terms = (terms >= 0).all(axis=1)
            for row, start, end in _intersect_postings(
                postings, terms[has_all_terms], slop
            ):
                matched_idx = window_idx[has_all_terms][row]
                slot = np.searchsorted(doc_offsets, start, side="right") - 1
                matches = {
                    "segment": np.full(len(row), segment["segment"][0].as_py()),
                    "slot": slot.astype(np.int32),
                    "doc_id": segment["doc_ids"].flatten().take(slot),
                    "item_id": block["item_id"].take(matched_idx),
                    "item_start": block["item_start"][matched_idx],
                    "start": start - doc_offsets[slot],
                    "end": end - doc_offsets[slot],
                    "exact": end - start == length,
                }
                yield pa.record_batch(matches).filter(end <= doc_offsets[slot + 1])
    release_memory()


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row index, start and earliest end of each match for equal-length windows."""
    frequencies = postings.frequencies[terms]
    frequency_order = np.argsort(frequencies, axis=1)
    for batch_slice in slice_by_budget(
        frequencies.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        rows = np.arange(batch_slice.start, batch_slice.stop)
        term_idx, position = postings.of(terms[rows, frequency_order[rows, 0]])
        starts = (position - frequency_order[rows[term_idx], 0])[:, None] - np.arange(
            slop + 1
        )
        candidates = np.unique(
            ((rows[term_idx, None] << _POSITION_BITS) + starts)[starts >= 0]
        )
        row, start = np.divmod(candidates, 1 << _POSITION_BITS)
        for rank in range(1, terms.shape[1]):
            offset = frequency_order[row, rank]
            within_slop = postings.distance(terms[row, offset], start + offset) <= slop
            row, start = row[within_slop], start[within_slop]
        # Each term is within slop of its expected position. Now verify term order and total slop.
        end = start
        for offset in range(terms.shape[1]):
            skipped = postings.distance(terms[row, offset], end)
            is_match = skipped <= (slop - (end - start - offset) if offset else 0)
            row = row[is_match]
            start = start[is_match]
            end = end[is_match] + skipped[is_match] + 1
        yield row, start, end
