"""Build a training mix: drop toxic, near-duplicate and contaminated documents, redact secrets, and mix sources.

Each stage takes (spark, docs, sf_dir), where the directory ``sf_dir`` contains ``documents``, ``labels`` and
``benchmark``. All stages but the last preserve the columns of ``docs``. Null or empty text passes every filter unless
the toxicity model rejects text without words. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gavel.llm import (
    decontamination,
    mixing,
    near_duplicates,
    queries,
    secrets,
    toxicity,
)
from gavel.session import build_session, milestones


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the dataset's labels."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the dataset's benchmark."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``."""
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix config, tagging each copy with its ``epoch``."""
    return mixing.mix(docs, queries.MIX_CONFIG)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the training mix.

    Each stage's output is kept in the shared directory until the next is written, so at most two exist at a time.
    """
    docs = queries.read(spark, sf_dir, "documents")
    with milestones() as checkpoint:
        for _, stage in STAGES:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on the dataset given in ``argv`` and write the training mix as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="dataset folder, which holds <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix, as Parquet"
    )
    args = parser.parse_args(argv)
    run_pipeline(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
