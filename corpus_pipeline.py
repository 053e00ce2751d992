"""Five-stage pipeline that converts raw documents into a shuffled stream of training tokens.

The data folder contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes
the previous stage's full output. Every result is materialized to the shared folder, so losing an
executor requires recomputing at most part of one stage.

Edge cases: texts that are null or have no words are rejected by the first stage, but pass the next
two if those run on their own. Rows with the same id, including null, are kept or dropped together.
Other columns pass through, except ``copy_index`` and ``shuffle_key``, which the mixing stage
reserves. Texts are never truncated, and an empty table produces an empty stream.
"""

from pyspark.sql import DataFrame, SparkSession

from legwork.llm.decontamination import drop_contaminated
from legwork.llm.mixing import COPY, SHUFFLE_KEY, mix_sources
from legwork.llm.near_dedup import drop_near_duplicates
from legwork.llm.quality import drop_low_quality
from legwork.llm.queries import SITE_COLUMNS, store_tokens, table
from legwork.workspace import materialize_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, table(spark, sf_dir, "labels"), **SITE_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source is weighted by the square root of its size."""
    return mix_sources(docs).drop(COPY, SHUFFLE_KEY)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's tokens in mixing order and return a manifest of their locations.

    The mixing output is already stored in that order, so the texts are not shuffled again.
    """
    return store_tokens(docs, order=None)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents and return the final manifest of stored documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
