"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of each host are merged by DOM node. A node with the same layout and text on every page
has low entropy and is part of the site's template. A node that varies across pages has high
entropy and is treated as content.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.llm.batches import Batches, iter_text_chunks
from legwork.llm.dom import extract_text_blocks
from legwork.operators.joins import broadcast_if_small
from legwork.workspace import materialize_parquet

_PAGE_SCHEMA = (
    "page_id long, url string, "
    "nodes array<struct<node: long, path: string, style: long, chars: long, weight: double, "
    "is_authored: boolean>>, "
    "block_nodes array<int>, blocks array<string>"
)
# Controls how slowly the weight of layout entropy grows with a node's number of distinct layouts.
_ATTENUATION = 0.9
# Pseudocount of pages on which a node differs, so small samples don't mark it as boilerplate.
_IMPORTANCE_SMOOTHING = 1.5


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Extract each page's main text, removing menus, notices, ads and comments.

    A node's importance on a page is its importance from :func:`build_site_style_tree` multiplied
    by its markup weight. Markup handles the cases entropy misses: hosts with few pages, and ads
    and comments that differ on every page. Plain text directly inside an ``<article>`` is always
    treated as important. A branch is pruned if none of its nodes exceeds ``threshold`` times the
    importance of the page's most prominent node.

    Returns one row per input row with ``page_id``, ``url``, ``text`` (the retained blocks, joined
    by blank lines) and ``removed_blocks``. Null or empty ``html`` produces empty text. Pages with
    no host in their ``url`` are scored on markup alone. IDs may be null or duplicated. Pages are
    not truncated. Empty input produces an empty result.
    """
    parsed = parse_pages(pages)
    tree = (
        build_site_style_tree(parsed)
        .where(col("pages") > 1)
        .select("host", "node", "importance")
    )
    page_nodes = parsed.select(
        "page", "host", posexplode("nodes").alias("place", "own")
    )
    page_nodes = page_nodes.select("page", "host", "place", "own.*")
    scored_nodes = page_nodes.join(broadcast_if_small(tree), ["host", "node"], "left")
    site_importance = coalesce(when(~col("is_authored"), col("importance")), lit(1.0))
    scored_nodes = scored_nodes.withColumn(
        "importance", F.round(col("weight") * site_importance, 9)
    )

    prominence = struct(col("importance") * col("chars"), "place")
    page_scores = scored_nodes.groupBy("page").agg(
        sort_array(collect_list(struct("place", "importance"))).alias("ratings"),
        max_by("importance", prominence).alias("leading"),
    )
    keep_mask = transform(
        "ratings", lambda node: node["importance"] > threshold * col("leading")
    )
    page_masks = broadcast_if_small(
        page_scores.select("page", keep_mask.alias("stays"))
    )

    retained_blocks = F.filter(
        "blocks", lambda _, i: col("stays")[col("block_nodes")[i]]
    )
    pruned = parsed.join(page_masks, "page", "left").withColumn("kept", retained_blocks)
    return pruned.select(
        "page_id",
        "url",
        array_join("kept", "\n\n").alias("text"),
        (size("blocks") - size("kept")).alias("removed_blocks"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once and materialize its ``host``, text-bearing ``nodes`` and ``blocks``."""
    html = coalesce(col("html").cast("string"), lit("")).cast("binary").alias("text")
    raw = pages.select(col("page_id").cast("long"), col("url").cast("string"), html)
    schema = StructType.fromDDL(_PAGE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    parsed = raw.mapInArrow(
        lambda batches: _parse_batches(batches, arrow_schema), schema
    )
    keys = {"page": monotonically_increasing_id(), "host": _extract_host(col("url"))}
    return materialize_parquet(parsed.withColumns(keys), "pages", compression="zstd")


def build_site_style_tree(parsed: DataFrame) -> DataFrame:
    """Compute importance scores from 0 to 1 per ``host`` and ``node`` of :func:`parse_pages`.

    ``presentation`` is the entropy of the node's layouts, and ``content`` is one minus the entropy
    of its text blocks' distribution across pages. Both use the node's ``pages`` count as the log
    base. ``importance`` is high if either is high. Pages are merged with two partial aggregations,
    so no single task has to hold an entire host.
    """
    nodes = col("nodes")

    def build_feature(node: Column, value: Column, chars: Column) -> Column:
        return struct(node["node"], node["path"], value, chars).cast(
            "struct<node: long, path: string, feature: long, chars: long>"
        )

    layout_features = transform(
        nodes, lambda node: build_feature(node, node["style"], lit(None))
    )
    content_features = zip_with(
        "block_nodes",
        "blocks",
        lambda node_index, text: build_feature(
            nodes[node_index], xxhash64(text), length(text)
        ),
    )
    features = parsed.where(col("host").isNotNull()).select(
        "host", inline(concat(layout_features, _distinct_structs(content_features)))
    )
    feature_counts = features.groupBy(
        "host", "node", "path", "feature", "chars"
    ).count()

    count = col("count")
    chars = col("chars")
    is_layout = col("chars").isNull()
    node_stats = feature_counts.groupBy("host", "node", "path").agg(
        F.sum(when(is_layout, count)).alias("pages"),
        count_if(is_layout).alias("styles"),
        _weighted_mean(log(count), when(is_layout, count)).alias("layout_spread"),
        _weighted_mean(log(count), count * chars).alias("text_spread"),
    )
    presentation, content = (
        1 - coalesce(try_divide(spread, log("pages")), lit(0.0))
        for spread in (col("layout_spread"), col("text_spread"))
    )
    layout_diversity = (1 - F.pow(lit(_ATTENUATION), "styles")) * presentation
    confidence = col("pages") / (col("pages") + _IMPORTANCE_SMOOTHING)
    return node_stats.select(
        "host",
        "node",
        "path",
        "pages",
        "styles",
        presentation.alias("presentation"),
        content.alias("content"),
        (1 - confidence * (1 - content) * (1 - layout_diversity)).alias("importance"),
    )


def _extract_host(url: Column) -> Column:
    host = regexp_extract(
        lower(url), r"^\s*(?:[a-z0-9+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return nullif(host, lit(""))


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)


def _distinct_structs(structs: Column) -> Column:
    """Deduplicate a struct array by sorting, since ``array_distinct`` is quadratic for structs."""

    def drop_adjacent_duplicates(sorted_structs: Column) -> Column:
        return F.filter(
            sorted_structs, lambda item, i: ~item.eqNullSafe(get(sorted_structs, i - 1))
        )

    return transform(array(sort_array(structs)), drop_adjacent_duplicates)[0]


def _parse_batches(batches: Batches, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for chunk, html_docs in iter_text_chunks(batches):
        nodes, block_nodes, texts = [], [], []
        for html in html_docs:
            blocks, node_indices = (
                extract_text_blocks(html.decode(errors="replace")),
                {},
            )
            block_nodes.append(
                [node_indices.setdefault(node, len(node_indices)) for node, _ in blocks]
            )
            texts.append([text for _, text in blocks])
            nodes.append(
                [
                    (
                        n.key,
                        "/".join(n.path),
                        n.style(),
                        n.chars,
                        n.weight,
                        n.is_authored,
                    )
                    for n in node_indices
                ]
            )
        yield pa.record_batch(
            [chunk["page_id"], chunk["url"], nodes, block_nodes, texts], schema
        )
