"""Remove exact and near-duplicate lines across a corpus. Runs entirely in the JVM.

Matching uses an exact set-similarity join with the prefix, length and positional filters of
Xiao, Wang, Lin and Yu (2008).
"""

import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    reflect,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from legwork.functions.once import with_columns_no_inline
from legwork.llm.columns import MAX_DOC_ID, as_fraction, meets_jaccard_threshold
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.workspace import materialize_parquet, temporary_results

_DOCUMENT_KEY = ["id_order", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]

# Substrings indicating that a line needs whitespace normalisation.
_IRREGULAR_WHITESPACE = ("\t", "\v", "\f", "\r", "  ")


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Remove every line that is similar to an earlier line in the corpus.

    A line's tokens are its distinct shingles of ``shingle_words`` lowercased words, compared by
    64-bit hash; a shorter line is one token, and ``shingle_words=1`` compares single words. Lines
    are ordered by ``doc_id`` and then by position. A line is removed if its Jaccard similarity with
    any earlier line, removed or not, is at least ``threshold``. There are no false negatives.

    Exact duplicates are found with one aggregation. A count-based prefilter then excludes lines
    that provably have too little overlap with any other line. The remaining candidates are passed
    to :func:`find_near_duplicate_sets`.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines`` before
    removal and the zero-based ``removed_lines``. Blank lines are always kept. Null text stays null
    and has no lines. Null ids sort last, equal ids are ordered by text hash, and identical rows are
    treated as one document, so each gets the same result. Lines are not truncated. Empty input
    produces empty output.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).withColumns(
        {"id_order": coalesce("doc_id", lit(MAX_DOC_ID)), "text_hash": F.hash("text")}
    )
    lines = keyed_docs.select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    with temporary_results(docs.sparkSession):
        duplicates = _find_duplicate_lines(lines, threshold, shingle_words).groupBy(
            *_DOCUMENT_KEY
        )
        line_numbers = sort_array(collect_list("line_no"))
        duplicates = broadcast_if_small(duplicates.agg(line_numbers.alias("removed")))
    return _rebuild_text(keyed_docs.join(duplicates, _DOCUMENT_KEY, "left"))


def find_near_duplicate_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``set_id`` of each set of distinct ``tokens`` similar to one with a smaller id.

    One match is enough to mark a set as a duplicate, so the first pass compares each set with only
    two pivots per prefix token: the earliest set and the most typical one. This resolves a cluster
    of near duplicates in linear time. The second pass compares only the unmatched sets with all
    earlier sets that pass the filters.
    """
    ratio = as_fraction(threshold)
    prefixes = materialize_parquet(_extract_prefix_tokens(sets, ratio), "prefixes")
    fields = ("set_id", "size", "rest")
    # The most typical set has the fewest rarer tokens; the fractional term breaks ties by lowest id.
    pivot_rank = col("size") - col("rest") + col("set_id") / float(MAX_DOC_ID)
    pivot_exprs = (
        struct(*(min_by(name, sort_key).alias(name) for name in fields))
        for sort_key in (col("set_id"), pivot_rank)
    )
    pivots = prefixes.groupBy("token").agg(
        array_distinct(array(*pivot_exprs)).alias("pivots")
    )
    pivots = pivots.select("token", explode("pivots").alias("earlier")).hint(
        "shuffle_hash"
    )
    pivot_matches = materialize_parquet(
        _verified(_find_candidate_pairs(prefixes, pivots, ratio), sets, ratio),
        "settled",
    )

    unmatched = prefixes.join(broadcast_if_small(pivot_matches), "set_id", "anti").hint(
        "shuffle_hash"
    )
    index = prefixes.select("token", struct(*fields).alias("earlier"))
    return pivot_matches.unionByName(
        _verified(_find_candidate_pairs(unmatched, index, ratio), sets, ratio)
    )


def _find_duplicate_lines(lines: DataFrame, threshold: float, width: int) -> DataFrame:
    ratio = as_fraction(threshold)
    sketches = _flag_exact_duplicates(
        materialize_parquet(
            _build_sketches(_normalise_lines(lines), width, ratio), "lines"
        )
    )
    candidates = _prefilter_lines(sketches.filter(~col("is_copy"))).orderBy(*_LINE_KEY)
    candidates = materialize_parquet(
        candidates.withColumn("set_id", monotonically_increasing_id()), "suspects"
    )
    sets = _build_token_sets(
        _normalise_lines(lines.join(broadcast_if_small(candidates), _LINE_KEY)), width
    )
    matched_ids = find_near_duplicate_sets(
        materialize_parquet(sets, "token-sets"), threshold
    )
    near_duplicates = candidates.join(matched_ids, "set_id", "semi").select(*_LINE_KEY)
    return (
        sketches.filter("is_copy")
        .select(*_LINE_KEY)
        .unionByName(near_duplicates)
        .distinct()
    )


def _extract_prefix_tokens(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each set's prefix (rarest) tokens, with ``rest`` as the suffix length from each one.

    Tokens unique to one set sort first and cannot match, so they are omitted.
    """
    postings = sets.select(
        "set_id",
        F.size("tokens").cast("long").alias("size"),
        explode("tokens").alias("token"),
    )
    frequencies = postings.groupBy("token").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("count"), desc("token")
    )
    ranked = join_lookup(
        postings, frequencies.hint("shuffle_hash"), ["token"], "inner"
    ).select(
        "token",
        "set_id",
        "size",
        row_number().over(frequency_window).cast("long").alias("rest"),
    )
    return ranked.filter(col("rest") >= _min_overlap(col("size"), ratio))


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, ratio: Fraction
) -> DataFrame:
    size, earlier = col("size"), col("earlier")
    length_filter = meets_jaccard_threshold(
        least(size, earlier["size"]), size, earlier["size"], ratio
    )
    positional_filter = meets_jaccard_threshold(
        least("rest", earlier["rest"]), size, earlier["size"], ratio
    )
    pairs = join_lookup(probes, index, ["token"], "inner")
    pairs = pairs.filter(
        (earlier["set_id"] < col("set_id")) & length_filter & positional_filter
    )
    return pairs.select("set_id", earlier["set_id"].alias("earlier_id")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    earlier_sets = sets.select(
        col("set_id").alias("earlier_id"), col("tokens").alias("others")
    )
    joined = pairs.join(earlier_sets, "earlier_id").join(sets, "set_id")
    overlap = F.size(array_intersect("tokens", "others")).cast("long")
    joined = with_columns_no_inline(joined, {"overlap": overlap})
    is_similar = meets_jaccard_threshold(
        col("overlap"), F.size("tokens"), F.size("others"), ratio
    )
    return joined.filter(is_similar).select("set_id").distinct()


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Lowercase each line, trim and collapse whitespace, and drop blank lines."""
    line = col("line")
    # Java's own lowercasing is several times faster than ICU's, which ``lower`` would use.
    lowercased = reflect(
        lit("org.apache.hadoop.util.StringUtils"), lit("toLowerCase"), line
    )
    has_irregular_whitespace = reduce(
        operator.or_, map(line.contains, _IRREGULAR_WHITESPACE)
    )
    collapsed = when(
        has_irregular_whitespace, regexp_replace(line, r"\s+", " ")
    ).otherwise(line)
    non_blank_lines = with_columns_no_inline(lines, {"line": trim(collapsed)}).filter(
        line != ""
    )
    return non_blank_lines.withColumn("line", lowercased)


def _token_count(words: Column | str, width: int) -> Column:
    return greatest(F.size(words) - width + 1, lit(1))


def _build_token_sets(lines: DataFrame, width: int) -> DataFrame:
    """Return each line's ``set_id`` and its distinct shingle hashes as ``tokens``.

    The ``ahead_<n>`` columns hold the word array shifted by ``n``, so a shingle's words share an
    index. Spark interprets lambdas, so shifting whole arrays is cheaper than doing index
    arithmetic inside a lambda.
    """
    word_hashes = transform(split("line", " "), lambda word: xxhash64(word))
    token_count = _token_count("words", width)
    shifted = {
        f"ahead_{offset}": F.slice("words", offset + 1, token_count)
        for offset in range(1, width)
    }
    hashed = with_columns_no_inline(lines, {"words": word_hashes})
    aligned = with_columns_no_inline(
        hashed, {"starts": F.slice("words", 1, token_count), **shifted}
    )
    tokens = transform(
        "starts", lambda word, i: xxhash64(word, *(get(name, i) for name in shifted))
    )
    return aligned.select("set_id", array_distinct(tokens).alias("tokens"))


def _build_sketches(lines: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Compute each line's digest, ``landmarks`` and required landmark overlap (``needs``)."""

    def build_sketch(words: Column) -> Column:
        token_count = _token_count(words, width)
        max_missing = token_count - _min_overlap(token_count.cast("long"), ratio)
        return struct(
            _select_landmarks(words, width).alias("landmarks"),
            max_missing.alias("may_lack"),
        )

    # Bind the words to a lambda argument so they are split once and never copied into a row.
    sketch_columns = inline(transform(array(split("line", " ")), build_sketch))
    digest_columns = (
        xxhash64(lit(name), "line").alias(name) for name in _DIGEST_COLUMNS
    )
    min_shared = (F.size("landmarks") - col("may_lack")).alias("needs")
    return lines.select(*_LINE_KEY, "line", sketch_columns).select(
        *_LINE_KEY, *digest_columns, "landmarks", min_shared
    )


def _select_landmarks(words: Column, width: int) -> Column:
    """Select the tokens whose second word is a local minimum in sort order.

    All tokens are selected if ``width`` is below 3 or the line has fewer than ``width`` words.
    Otherwise this samples about a third of a line's tokens, far more evenly than hash-based
    sampling. It requires no sort, and unselected tokens are never computed.
    """

    def hash_if_landmark(second_word: Column, i: Column) -> Column:
        first_word = get(words, i)
        remaining_words = [get(words, i + offset) for offset in range(2, width)]
        return when(
            (second_word < first_word) & (second_word <= remaining_words[0]),
            xxhash64(first_word, second_word, *remaining_words),
        )

    token_count = _token_count(words, width)
    if width < 3:
        starts = sequence(lit(1), token_count)
        return transform(starts, lambda start: xxhash64(F.slice(words, start, width)))
    landmarks = F.filter(
        transform(F.slice(words, 2, token_count), hash_if_landmark), isnotnull
    )
    return when(F.size(words) < width, array(xxhash64(words))).otherwise(landmarks)


def _flag_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Add an ``is_copy`` flag marking lines whose normalised text matches an earlier line."""
    line_key = struct(*_LINE_KEY)
    # Finding the first occurrence requires a sort, so filter to duplicate digests beforehand.
    duplicate_digests = (
        sketches.groupBy(_DIGEST_COLUMNS[0])
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    candidates = sketches.join(
        broadcast_if_small(duplicate_digests), _DIGEST_COLUMNS[0], "semi"
    )
    first_occurrences = broadcast_if_small(
        candidates.groupBy(*_DIGEST_COLUMNS).agg(F.min(line_key).alias("first"))
    )
    is_duplicate = coalesce(line_key != col("first"), lit(False))
    return sketches.join(first_occurrences, _DIGEST_COLUMNS, "left").withColumn(
        "is_copy", is_duplicate
    )


def _prefilter_lines(sketches: DataFrame) -> DataFrame:
    """Return the keys of lines that may have a near duplicate.

    Landmark selection depends only on the token itself, so a landmark that occurs once cannot
    appear in any other line. Counting shared landmarks is enough to rule out most lines.
    """
    min_shared = col("needs")
    landmarks = sketches.select(
        *_LINE_KEY, min_shared, explode("landmarks").alias("token")
    )
    shared_tokens = (
        landmarks.groupBy("token").count().filter(col("count") > 1).select("token")
    )
    hits = landmarks.filter(min_shared > 0).join(
        broadcast_if_small(shared_tokens), "token", "semi"
    )
    candidates = (
        hits.groupBy(*_LINE_KEY, min_shared)
        .count()
        .filter(col("count") >= min_shared)
        .select(*_LINE_KEY)
    )
    return candidates.unionByName(
        sketches.filter(min_shared <= 0).select(*_LINE_KEY).distinct()
    )


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    """Return the minimum token overlap a set of this size needs to meet the Jaccard threshold."""
    return ceil(size * ratio.numerator / ratio.denominator)


def _rebuild_text(docs: DataFrame) -> DataFrame:
    lines = col("lines")
    removed_indices = col("removed")
    retained_indices = array_except(
        sequence(lit(0), F.size(lines) - 1), removed_indices
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: lines[i]), "\n"
    )
    return docs.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        when(removed_indices.isNull(), col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce(array_size(lines), lit(0)).alias("n_lines"),
        coalesce(removed_indices, array().cast("array<int>")).alias("removed_lines"),
    )
