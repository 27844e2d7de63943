"""Small synthetic corpora and pure-Python reference implementations of word tokenization."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanmart.sources.small_tables import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "Über ÜBER über x",
    "a\x00b a\x00 a a\x00b",
    "😀 😀 😀 😀 😀 😀 漢字",
    "x" * 70_000,
    "line\nline\n\n \n \nline\r\nline",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ne ri so mu ka lo pe"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_small_table(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses internally."""
    common_names = ("computed", "group", "key", "salt", "salts", "count", "a.b")
    return df.withColumns(dict.fromkeys([*common_names, *column_names], lit("clash")))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
