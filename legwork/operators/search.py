"""Batch substring and prefix search without a cross join between terms and rows.

Texts are indexed by their n-grams, so a search is an equi-join on an n-gram followed by an exact
check of the full term. Terms match literally: ``%``, ``_`` and ``(`` have no special meaning.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    exists,
    explode,
    flatten,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    upper,
    when,
)

from legwork.functions.parsing import airport_code
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.operators.ordering import rank_rows
from legwork.session import run_concurrently
from legwork.workspace import materialize

# Long enough for a full route label, so most terms produce no false-positive candidates.
GRAM_LENGTH = 8

_GRAM, _ROW, _TERM = "_gram", "_row", "_term"


def search_airports(
    searches: DataFrame,
    airports: DataFrame,
    shown: Sequence[str] = ("total_departures",),
) -> DataFrame:
    """Match each distinct ``term`` to airports whose code or city contains it, ignoring case."""
    matches = match_substrings(
        _count_search_terms(searches),
        lower("term"),
        airports.select("airport_code", "city", *shown),
        [lower("airport_code"), lower("city")],
    )
    return matches.select("term", "airport_code", "city", *shown, "lookups")


def search_routes(
    searches: DataFrame,
    routes: DataFrame,
    shown: Sequence[str] = ("total_flights", "on_time_rate_pct"),
) -> DataFrame:
    """Match each distinct ``term``, trimmed and upper-cased, to routes whose label contains it.

    A label includes both airport codes, so this covers searches by origin or destination.
    """
    matches = match_substrings(
        _count_search_terms(searches),
        airport_code(col("term")),
        routes.select("Origin", "Dest", *shown, col("route").alias("_label")),
        [col("_label")],
    )
    return matches.select("term", "Origin", "Dest", *shown, "lookups")


def match_airport_prefix(lookups: DataFrame, codes: DataFrame, k: int = 8) -> DataFrame:
    """Return the first ``k`` codes that start with each lookup's upper-cased ``term``."""
    code = col("airport_code")
    prefix = col("typed")
    queries = lookups.select("lookup_id", upper("term").alias("typed")).filter(
        prefix != ""
    )
    terms = (
        queries.select(prefix)
        .distinct()
        .withColumn(_GRAM, substring(prefix, 1, GRAM_LENGTH))
    )
    index = codes.select(code, explode(_prefixes(code)).alias(_GRAM))
    matches = (
        index.join(broadcast_if_small(terms), _GRAM)
        .filter(code.startswith(prefix))
        .drop(_GRAM)
    )
    suggestions = broadcast_if_small(rank_rows(matches, [code], k, within=["typed"]))
    return join_lookup(queries, suggestions, ["typed"], "inner").select(
        "lookup_id", "rank", code
    )


def match_substrings(
    terms: DataFrame, search_expr: Column, df: DataFrame, texts: list[Column]
) -> DataFrame:
    """Join each term to the rows of ``df`` where one of ``texts`` contains its ``search_expr``.

    A search string of up to ``GRAM_LENGTH`` characters is looked up directly. A longer one is
    looked up by its rarest n-gram of that length, which any matching text must also contain. The
    empty string matches every row. The exploded n-grams carry only numeric IDs, so the cost stays
    linear in the length of texts and terms.
    """
    unique_id = monotonically_increasing_id()
    non_null_texts = array_compact(array(*texts))
    repartitioned = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    documents, queries = run_concurrently(
        df.sparkSession,
        partial(
            materialize,
            repartitioned.withColumns({_ROW: unique_id, "_texts": non_null_texts}),
        ),
        partial(
            materialize, terms.withColumns({_TERM: unique_id, "_needle": search_expr})
        ),
    )

    query_text = col("_needle")
    is_short = F.length(query_text) <= GRAM_LENGTH
    grams = when(is_short, array(query_text)).otherwise(
        _ngrams(query_text, GRAM_LENGTH)
    )
    query_grams = queries.select(_TERM, explode(grams).alias(_GRAM))
    postings = documents.select(
        _ROW, explode(_short_substrings(col("_texts"))).alias(_GRAM)
    )
    distinct_grams = broadcast_if_small(query_grams.select(_GRAM).distinct())
    index = materialize(join_lookup(postings, distinct_grams, [_GRAM], "semi"))

    gram_counts = join_lookup(query_grams, index.groupBy(_GRAM).count(), [_GRAM])
    rarest_grams = gram_counts.groupBy(_TERM).agg(
        F.min(struct("count", _GRAM))[_GRAM].alias(_GRAM)
    )
    keyed_queries = broadcast_if_small(queries.join(rarest_grams, _TERM))
    candidates = index.join(keyed_queries, _GRAM).join(documents, _ROW)
    matches = candidates.filter(
        exists("_texts", lambda text: text.contains(query_text))
    )
    return matches.select(*terms.columns, *df.columns)


def _count_search_terms(searches: DataFrame) -> DataFrame:
    term = coalesce("term", lit("")).alias("term")
    return searches.groupBy(term).agg(count("*").alias("lookups"))


def _ngrams(text: Column, min_length: int) -> Column:
    """Return each position's longest n-gram (``min_length`` to ``GRAM_LENGTH``), deduplicated."""
    pattern = f"(?s)(?=(.{{{min_length},{GRAM_LENGTH}}}))."
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))


def _prefixes(text: Column) -> Column:
    lengths = sequence(lit(0), least(F.length(text), lit(GRAM_LENGTH)))
    return transform(lengths, lambda length: substring(text, 1, length))


def _short_substrings(texts: Column) -> Column:
    """Return the distinct substrings of up to ``GRAM_LENGTH`` characters, including ``""``."""
    grams = flatten(transform(texts, lambda text: _ngrams(text, 1)))
    return array_union(flatten(transform(grams, _prefixes)), array(lit("")))
