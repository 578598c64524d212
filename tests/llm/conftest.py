"""Shared fixtures for the tokenizer files and the standard test corpus."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files.",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(medium_dir):
    return (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pandas()
    )


@pytest.fixture(scope="session")
def labels(medium_dir):
    return pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
