"""Run each corpus operator on a full table from a data directory, using production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from legwork.llm.decontamination import measure_contamination
from legwork.llm.exact_dedup import exact_duplicate_groups
from legwork.llm.licences import fit_licence_model, scan_licences
from legwork.llm.line_dedup import remove_repeated_lines
from legwork.llm.mixing import mix_sources
from legwork.llm.near_dedup import near_duplicate_groups
from legwork.llm.quality import score_quality
from legwork.llm.style_tree import extract_main_text
from legwork.llm.token_files import read_tokens, write_tokens
from legwork.llm.tokenizing import Encoder
from legwork.llm.toxicity import fit_toxicity, score_toxicity
from legwork.workspace import scratch_folder

# The documents have no URL, so source is used as the host and language as the path.
SITE_COLUMNS = {"host": "source", "path": "lang"}
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
NUM_FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text, source and language."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    return score_quality(docs, labels, **SITE_COLUMNS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one fold ``held_out`` from training for evaluation.

    Toxic labels in the training folds are the positive examples. Non-toxic labels are only used
    to estimate the class prior.
    """
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(
        ~_is_held_out() & col("toxic").isin(0, 1)
    )
    toxic_count, label_count = labels.agg(
        count_if(col("toxic") == 1), count("*")
    ).first()
    positives = labels.filter(col("toxic") == 1)
    prior = (toxic_count + 0.1) / (label_count + 1)
    model = fit_toxicity(docs.filter(~_is_held_out()), positives, prior)
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram match with a benchmark item."""
    contamination = measure_contamination(
        *(table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_repeated_lines(table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", "n_lines", size("removed_lines").alias("n_removed")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and identify the one to keep."""
    return exact_duplicate_groups(table(spark, data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence family.

    All matched families and their paragraphs are returned as comma-separated strings.
    """
    docs = table(spark, data_dir, "documents")
    licences = scan_licences(docs, fit_licence_model(docs))
    array_columns = ("families", "paragraphs")
    return licences.withColumns(
        {c: concat_ws(",", col(c).cast("array<string>")) for c in array_columns}
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by the square root of its size.

    The expected output size equals the input size.
    """
    return mix_sources(table(spark, data_dir, "documents"))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset and checksum."""
    return store_tokens(table(spark, data_dir, "documents"))


def store_tokens(
    docs: DataFrame,
    order: Sequence[str] | None = ("doc_id",),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to the shared scratch directory and read back per-document metadata.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_path = scratch_folder(spark, "tokens")
    write_tokens(
        docs, output_path, Encoder(spark, tokenizer_path, by_word=True), END_ID, order
    )
    stored_tokens = read_tokens(spark, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "file"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
