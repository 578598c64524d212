"""Tests for benchmark decontamination against a brute-force edit distance reference."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gavel.llm import cgk, queries
from gavel.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.texts import (
    make_benchmark_df,
    make_documents_df,
    apply_random_edits,
    random_text,
)


def test_closest_passage_minimizes_edit_distance():
    rng = np.random.default_rng(1)
    for _ in range(200):
        pattern = rng.integers(3, size=rng.integers(1, 9))
        text = rng.integers(3, size=rng.integers(0, 25))
        edits, start, end = cgk.find_closest_passage(pattern, text)
        assert edits == plain.edit_distance_to_passage(pattern, text)
        assert edits == plain.edit_distance_to_passage(pattern, text[start:end])


@pytest.mark.parametrize("n_words", [5, 9, 15, 29, 45, 59, 60, 250])
def test_meets_recall_target_at_edit_limit(n_words):
    rng = random.Random(n_words)
    items = [random_text(rng, n_words) for _ in range(100)]
    texts = [
        f"{random_text(rng, rng.randrange(30))} {apply_random_edits(rng, item, n_words // 5)} {random_text(rng, rng.randrange(3))}"
        for item in items * 3
    ]
    matches_per_text = (
        BenchmarkIndex.build(pa.array(items)).matches(pa.array(texts)).to_pylist()
    )
    assert sum(map(len, matches_per_text)) >= 0.98 * len(texts)
    for i, (text, matches) in enumerate(zip(texts[:40], matches_per_text)):
        distance = plain.edit_distance_to_passage(items[i].split(), text.split())
        assert [(match["item"], match["edits"]) for match in matches] in (
            [],
            [(i, distance)],
        )


def test_ignores_passages_beyond_edit_limit():
    words = random_text(random.Random(2), 20).split()
    texts = [" ".join(["changed"] * n + words[n:]) for n in (4, 5)] + [
        " ".join(words[:10]),
        " ".join(words[10:]),
    ]
    index = BenchmarkIndex.build(pa.array([" ".join(words)]))
    assert index.matches(pa.array(texts)).value_lengths().to_pylist() == [1, 0, 0, 0]


def test_finds_item_at_end_of_long_text():
    rng = random.Random(4)
    item = random_text(rng, 25)
    (matches,) = (
        BenchmarkIndex.build(pa.array([item]))
        .matches(pa.array([f"{random_text(rng, 500_000)} {item}"]))
        .to_pylist()
    )
    assert [(match["edits"], match["first_word"]) for match in matches] == [
        (0, 500_000)
    ]


def test_matches_are_independent_of_case_punctuation_and_block_size(spark):
    question = "What is the capital of Côte d'Ivoire, and why?"
    cjk_question = "请问世界上最高的山是哪一座"
    items_df = make_benchmark_df(
        spark, [question, question, cjk_question, "Yes", "", None]
    )
    texts = [f"Quiz:{question.upper()}!! {question}", f"你好{cjk_question}", "Yes"]
    texts += ["what is the\xa0capital\nof côte d ivoire and", None]
    expected = [
        (0, 0, 0, 1, 11),
        (0, 1, 0, 1, 11),
        (1, 2, 0, 2, 15),
        (3, 0, 1, 0, 9),
        (3, 1, 1, 0, 9),
    ]
    for block_bytes in (10_000, 40):
        matches_df = find_contamination(
            make_documents_df(spark, texts),
            items_df.union(items_df),
            block_bytes=block_bytes,
        )
        assert_same_rows(
            matches_df.select("doc_id", "item_id", "edits", "first_word", "end_word"),
            expected,
        )


@pytest.mark.parametrize("block_bytes", [10_000, 40])
def test_rows_with_duplicate_ids_are_filtered_independently(spark, block_bytes):
    item = random_text(random.Random(3), 12)
    docs_df = make_documents_df(spark, [item, "clean"] * 2, ids=[1, 1, None, None])
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [item]), block_bytes=block_bytes
    )
    assert_same_rows(clean_df, [(1, "clean"), (None, "clean")])
    assert (
        drop_contaminated(
            docs_df, make_benchmark_df(spark, []), MatchTolerance(edit_percent=0)
        ).count()
        == 4
    )


def test_contamination_query_matches_substring_search(spark, medium_dir, corpus):
    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    counts = [
        sum(item.casefold() in text.casefold() for item in items)
        for text in corpus.text
    ]
    actual_df = (
        queries.benchmark_contamination(spark, medium_dir)
        .orderBy("doc_id")
        .select("contaminated", "n_items")
    )
    assert any(counts) and collect_rows(actual_df) == [
        (count > 0, count) for count in counts
    ]
