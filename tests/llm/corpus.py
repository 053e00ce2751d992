"""Helpers for building small test corpora. All generated text uses synthetic words."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from legwork.sources.tables import create_small_dataframe

SYLLABLES = "ba be di do fa fu ga go ka ki la lo ma mu na ne pa po ra ri sa su ta te va zo".split()

# Column names used internally by the operators.
CLASHING_NAMES = (
    "count size rank run row digest score kept node parent tokens words line first site "
    "segment start end page weight rate positive document paragraph gram key_0 unwanted_id"
).split()


def generate_words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    return " ".join(generate_words(chance, count))


def replace_random_words(chance: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in chance.sample(range(len(words)), num_edits):
        words[index] = f"{prose(chance, 1)}x"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))
