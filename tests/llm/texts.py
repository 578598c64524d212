"""Synthetic texts and DataFrames for the corpus operator tests."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÉCOLE école\xa0İstanbul ß \u2028 \x00 \x1c",
    "🙂 日本語のテキスト e\u0301 🙂",
    "same line\n" * 30,
    "a " * 9,
    "x" * 20_000,
]


def vocabulary(rng: random.Random, size: int = 3000) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(size)
    ]


WORDS = vocabulary(random.Random(0))


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word insertions, deletions or substitutions to ``text``."""
    words = text.split()
    for _ in range(n_edits):
        index, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + n_removed] = rng.choices(WORDS, k=n_added)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def make_benchmark_df(spark: SparkSession, items: list) -> DataFrame:
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
