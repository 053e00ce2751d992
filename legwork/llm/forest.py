"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree uses its own MinHash values as a path and is stored as documents sorted by that path, so
documents with a long common prefix are adjacent. A *region* is the shallowest subtree with at most
``region_size`` documents. Its depth adapts to the data: it stays at the root where documents are
sparse and increases where they are dense.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    inline,
    lit,
    log2,
    pmod,
    xxhash64,
)

from legwork.llm.batches import (
    Batches,
    counts_to_indices,
    group_offsets,
    rebatch_by_key,
)
from legwork.llm.words import combine_hashes, mix64
from legwork.operators.joins import broadcast_if_small

PART_SIZE = 64

_PATH_DEPTH = 4
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LSHForest:
    """Parameters of an LSH forest.

    The probability that two sets with similarity ``s`` do not share a root in any tree is
    ``(1 - s ** root_depth) ** trees``: by default 5e-6 at 0.75 and 5e-8 at 0.8. Lower thresholds
    need more trees or a smaller ``root_depth``.
    """

    trees: int = 32
    root_depth: int = 4
    region_size: int = 8
    seed: int = 0

    def labels(
        self, shingle_sets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the root hash and path (one byte per level below the root) per set and tree."""
        depth = self.root_depth + _PATH_DEPTH
        hash_ids = np.arange(1, self.trees * depth + 1, dtype=np.uint64)
        multipliers = (
            mix64(mix64(hash_ids) + np.uint64(self.seed)).astype(np.uint32) | 1
        )
        signatures = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = odd_hashes[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        levels = mix64(signatures + (hash_ids << 32)).reshape(
            len(shingle_sets), self.trees, depth
        )
        roots = combine_hashes(
            [levels[:, :, level] for level in range(self.root_depth)]
        )
        paths = levels[:, :, self.root_depth :].astype(np.uint8).view(">i4")[:, :, 0]
        return roots.view(np.int64), paths.astype(np.int32)


def find_candidate_pairs(labelled_docs: DataFrame, forest: LSHForest) -> DataFrame:
    """Generate candidate pairs from documents with ``doc_id``, ``roots`` and ``paths`` columns.

    Returns ``left``, ``right``, ``crowded`` and ``cell``. All documents that share a root are
    paired, unless the root has more than ``region_size`` documents (``crowded``). In that case,
    each document is paired with the others in its deeper region, the next document in sort order
    and the most central document, so the pair count is linear in the document count. Pairs found
    together share a ``cell``, which covers at most about ``PART_SIZE`` documents per tree.
    """
    labels = arrays_zip(col("roots").alias("root"), col("paths").alias("path"))
    entries = labelled_docs.select("doc_id", inline(labels))
    root_sizes = entries.groupBy("root").agg(
        count("*").alias("size"), F.min("doc_id").alias("anchor")
    )
    large_roots = broadcast_if_small(root_sizes.filter(col("size") > PART_SIZE))
    # Salt large roots into a power-of-two number of parts so that parts align across trees.
    num_parts = F.pow(lit(2), ceil(log2(col("size") / PART_SIZE))).cast("long")
    salted = entries.join(large_roots, "root", "left").select(
        xxhash64("root", pmod(xxhash64("doc_id"), num_parts)).alias("part"),
        "path",
        "doc_id",
        "anchor",
    )
    sorted_entries = salted.repartition("part").sortWithinPartitions(
        "part", "path", "doc_id"
    )
    pairs = sorted_entries.mapInArrow(
        partial(_scan, region_size=forest.region_size),
        "left long, right long, crowded boolean, cell long",
    )
    return pairs.groupBy("left", "right").agg(
        F.max("crowded").alias("crowded"), F.min("cell").alias("cell")
    )


def _scan(batches: Batches, region_size: int) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "part"):
        doc_ids = table["doc_id"].to_numpy()
        paths = table["path"].to_numpy()
        offsets = group_offsets(table["part"].to_numpy())
        part_sizes = np.diff(offsets)
        part_ids, _ = counts_to_indices(part_sizes)
        is_salted = table["anchor"].is_valid().to_numpy()
        is_oversized = (part_sizes[part_ids] > region_size) | is_salted
        region_ids, centrality = _assign_regions(part_ids, paths, region_size)
        pivots = np.lexsort((-centrality, part_ids))[offsets[:-1]]

        row_chunks = [np.flatnonzero(is_oversized)]
        candidate_chunks = [doc_ids[pivots[part_ids[is_oversized]]]]
        for distance in range(1, max(region_size, 2)):
            group_ids = part_ids if distance == 1 else region_ids
            row_chunks.append(
                np.flatnonzero(group_ids[:-distance] == group_ids[distance:])
            )
            candidate_chunks.append(doc_ids[row_chunks[-1] + distance])
        # Connect the parts of a salted root through the root's minimum doc_id.
        row_chunks.append(pivots[is_salted[pivots]])
        candidate_chunks.append(table["anchor"].fill_null(0).to_numpy()[row_chunks[-1]])

        row_indices = np.concatenate(row_chunks)
        candidate_ids = np.concatenate(candidate_chunks)
        pairs = {
            "left": np.minimum(doc_ids[row_indices], candidate_ids),
            "right": np.maximum(doc_ids[row_indices], candidate_ids),
            "crowded": is_oversized[row_indices],
            "cell": np.minimum.reduceat(doc_ids, offsets[:-1])[part_ids[row_indices]],
        }
        yield pa.record_batch(pairs).filter(doc_ids[row_indices] != candidate_ids)


def _assign_regions(
    part_ids: np.ndarray, paths: np.ndarray, region_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted row's region start index and centrality (the sum of its subtree sizes)."""
    region_ids = np.full(len(part_ids), -1)
    centrality = np.zeros(len(part_ids), np.int64)
    unsigned_paths = paths.view(np.uint32).astype(np.int64)
    for depth in range(_PATH_DEPTH + 1):
        offsets = group_offsets(part_ids, unsigned_paths >> 8 * (_PATH_DEPTH - depth))
        sizes = np.diff(offsets)
        subtree_size = np.repeat(sizes, sizes)
        subtree_start = np.repeat(offsets[:-1], sizes)
        region_ids = np.where(
            (region_ids < 0) & (subtree_size <= region_size), subtree_start, region_ids
        )
        centrality += subtree_size
    return np.where(region_ids < 0, np.arange(len(part_ids)), region_ids), centrality
