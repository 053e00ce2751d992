"""Near-duplicate detection using LSH forest candidates verified on their full shingle sets."""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from legwork.llm.batches import (
    Batches,
    to_list_array,
    matrix_to_list_array,
    offsets_from_counts,
    iter_text_chunks,
)
from legwork.llm.columns import (
    as_fraction,
    drop_documents,
    select_id_and_bytes,
    meets_jaccard_threshold,
)
from legwork.llm.components import connected_components
from legwork.llm.forest import PART_SIZE, LSHForest, find_candidate_pairs
from legwork.llm.words import build_shingle_sets
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.workspace import materialize, materialize_parquet, temporary_results

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, roots array<long>, paths array<int>"
)


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Group near-duplicate documents into connected components of their similarity graph.

    Each document is represented by its set of ``shingle_words``-word shingles, split on whitespace
    with A-Z lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash.
    Two documents share an edge if their Jaccard similarity is at least ``threshold``.

    Identical shingle sets are deduplicated first. The LSH forest then generates candidate pairs,
    which are verified on the full sets. Where a bucket is too large to emit every pair, an exact
    prefix filter finds the remaining edges between components.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the component) and ``kept`` (whether the two ids match). Texts that are null or have no
    words are never matched. Rows with a null id are never matched and are kept. Rows that share an
    id are treated as one document and can match on any of their texts. Texts are not truncated.
    Empty input returns an empty DataFrame.
    """
    ratio = as_fraction(threshold)
    texts = select_id_and_bytes(docs)
    compute_sketches = partial(_sketch_batches, width=shingle_words, forest=forest)
    sketches = materialize_parquet(
        texts.mapInArrow(compute_sketches, _SKETCH_SCHEMA), "sketches"
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives = (
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("roots", "paths")),
        )
    )
    representatives = materialize_parquet(representatives, "originals")
    with temporary_results(docs.sparkSession):
        groups = materialize(
            _cluster_documents(representatives, texts, ratio, shingle_words, forest)
        )

    duplicate_digests = representatives.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("first")
    )
    doc_nodes = join_lookup(
        sketches.select("doc_id", "n_shingles", "digest"), duplicate_digests, ["digest"]
    )
    doc_nodes = doc_nodes.withColumn(
        "node", coalesce(when(is_eligible, col("first")), "doc_id")
    )
    component_id = coalesce("parent", "node")
    return join_lookup(doc_nodes, groups, ["node"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` using :func:`near_duplicate_groups`, preserving all columns."""
    with temporary_results(docs.sparkSession):
        return drop_documents(
            docs, near_duplicate_groups(docs, **options).filter(~col("kept"))
        )


def _cluster_documents(
    representatives: DataFrame,
    texts: DataFrame,
    ratio: Fraction,
    width: int,
    forest: LSHForest,
) -> DataFrame:
    """Map each matched representative (``node``) to its component's smallest id (``parent``)."""
    candidates = materialize_parquet(
        find_candidate_pairs(representatives, forest), "candidates"
    )
    endpoints = candidates.select(
        explode(array("left", "right")).alias("doc_id"), "crowded"
    )
    candidate_ids = broadcast_if_small(
        endpoints.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    )
    texts = materialize_parquet(
        texts.join(candidate_ids, "doc_id").distinct(), "candidate-texts"
    )

    verify_pairs = partial(_confirmed_links, texts=texts, ratio=ratio, width=width)
    groups = connected_components(verify_pairs(candidates))
    overflow_docs = texts.filter("crowded")
    if not overflow_docs.isEmpty():
        missed_pairs = materialize_parquet(
            _find_cross_group_pairs(overflow_docs, groups, ratio, width), "missed"
        )
        if not missed_pairs.isEmpty():
            groups = connected_components(
                groups.unionByName(verify_pairs(missed_pairs))
            )
    return groups


def _confirmed_links(
    pairs: DataFrame, texts: DataFrame, ratio: Fraction, width: int
) -> DataFrame:
    """Verify candidate pairs and return edges with the same connectivity as the matching pairs.

    Each text is shuffled to a given cell only once.
    """
    endpoints = array(
        struct(col("left").alias("doc_id"), col("right").alias("partner")),
        struct(col("right").alias("doc_id"), lit(None).cast("long").alias("partner")),
    )
    members = pairs.select("cell", inline(endpoints)).groupBy("cell", "doc_id")
    members = members.agg(collect_list("partner").alias("partners"))
    cells = members.join(
        texts.select("doc_id", "text").hint("merge"), "doc_id"
    ).groupBy("cell")

    def build_edges(cell: pa.Table) -> pa.Table:
        return _build_cell_edges(cell, ratio, width)

    return cells.applyInArrow(build_edges, "node long, parent long")


def _find_cross_group_pairs(
    docs: DataFrame, groups: DataFrame, ratio: Fraction, width: int
) -> DataFrame:
    """Find all candidate pairs that span two groups using prefix filtering.

    With shingles sorted by ascending frequency, a pair can only match if enough shingles remain
    from the first shared one onward. Boilerplate sorts last, so it generates no candidates. The
    largest group for each shingle is probed but never self-joined, so the cost of a very large
    group depends on the number of documents outside it.
    """
    members = (
        docs.select(col("doc_id").alias("node")).distinct().join(groups, "node", "left")
    )
    members = members.select(
        col("node").alias("doc_id"), coalesce("parent", "node").alias("group")
    )
    members = broadcast_if_small(
        join_lookup(members, members.groupBy("group").count(), ["group"])
    )
    shingle_sets = docs.select("doc_id", "text").mapInArrow(
        partial(_shingle_batches, width=width), "doc_id long, shingles array<long>"
    )
    postings = shingle_sets.join(members, "doc_id").select(
        "doc_id",
        "group",
        col("count").alias("group_size"),
        F.hash("shingles").alias("version"),
        F.size("shingles").cast("long").alias("size"),
        "shingles",
    )
    postings = postings.withColumn("shingle", explode("shingles")).drop("shingles")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"),
        max_by("group", "group_size").alias("largest_group"),
        F.min("size").alias("least_size"),
        (F.min("group") != F.max("group")).alias("spans_groups"),
    )
    shared_postings = join_lookup(
        postings, shingle_stats.filter("spans_groups"), ["shingle"], "inner"
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("frequency"), desc("shingle")
    )
    remaining, size = col("rest"), col("size")
    prefixes = shared_postings.withColumn(
        "rest", row_number().over(frequency_window).cast("long")
    )
    prefixes = prefixes.filter(
        meets_jaccard_threshold(
            remaining, size, greatest(remaining, "least_size"), ratio
        )
    )
    outside_largest_group = (col("group") != col("largest_group")).alias("is_outsider")
    prefixes = materialize_parquet(
        prefixes.select(
            "shingle",
            "frequency",
            "doc_id",
            "group",
            size,
            remaining,
            outside_largest_group,
        ),
        "prefixes",
    )

    other_prefixes = prefixes.select(
        "shingle", struct("doc_id", "group", size, remaining).alias("other")
    )
    other = col("other")
    pairs = prefixes.filter("is_outsider").join(other_prefixes, "shingle")
    pairs = pairs.filter(col("group") != other["group"]).filter(
        meets_jaccard_threshold(
            least(remaining, other["rest"]), size, other["size"], ratio
        )
    )
    salt = pmod(xxhash64(other["doc_id"]), ceil(col("frequency") / PART_SIZE))
    return pairs.groupBy(
        least("doc_id", other["doc_id"]).alias("left"),
        greatest("doc_id", other["doc_id"]).alias("right"),
    ).agg(F.min(xxhash64("doc_id", "shingle", salt)).alias("cell"))


def _sketch_batches(
    batches: Batches, width: int, forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches):
        shingle_sets = build_shingle_sets(texts, width)
        roots, paths = forest.labels(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "roots": matrix_to_list_array(roots),
                "paths": matrix_to_list_array(paths),
            }
        )


def _shingle_batches(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches):
        shingle_sets = build_shingle_sets(texts, width)
        shingles = to_list_array(
            offsets_from_counts(list(map(len, shingle_sets))),
            np.concatenate(shingle_sets).view(np.int64),
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingles})


def _build_cell_edges(cell: pa.Table, ratio: Fraction, width: int) -> pa.Table:
    shingle_sets = defaultdict(list)
    for chunk, texts in iter_text_chunks(cell.to_batches()):
        for doc_id, shingles in zip(
            chunk["doc_id"].to_pylist(), build_shingle_sets(texts, width)
        ):
            shingle_sets[doc_id].append(shingles)
    parents = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return (
            meets_jaccard_threshold(overlap, len(left), len(right), ratio)
            and overlap > 0
        )

    for doc_id, candidate_ids in zip(
        cell["doc_id"].to_pylist(), cell["partners"].to_pylist()
    ):
        for candidate_id in candidate_ids:
            min_root, max_root = sorted((find_root(doc_id), find_root(candidate_id)))
            if min_root != max_root and any(
                is_similar(*pair)
                for pair in product(shingle_sets[doc_id], shingle_sets[candidate_id])
            ):
                parents[max_root] = min_root
    edges = [
        (node, find_root(node)) for node in shingle_sets if find_root(node) != node
    ]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )
