"""Synthetic text generators and brute-force reference helpers shared by the tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickstrata.session import create_small_dataframe


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocabulary: int = 500) -> str:
    """Generate synthetic text with a few frequent words and a long tail of rare ones."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to ``text``."""
    mutated_words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(mutated_words))
        new_word = f"new{rng.randrange(10**6)}"
        mutated_words[index : index + 1] = rng.choice(
            [
                [new_word],
                [mutated_words[index], new_word],
                [] if len(mutated_words) > 1 else [new_word],
            ]
        )
    return " ".join(mutated_words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schema)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name requires quoting."""
    return df.withColumns(dict.fromkeys((*names, "a.b"), lit("clash")))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
