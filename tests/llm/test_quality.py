"""Test quality metrics against a pure-Python reference, and the label model against ground truth."""

import random
from collections import Counter

import pytest

from gavel.llm import quality, queries
from gavel.llm.quality import ABSTAIN, BAD, GOOD
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, random_text

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a\r\na\n \n \na"]
    texts += [
        "".join(rng.choices(["a ", "a ", "a\n", "#é\t"], k=n)) for n in range(150)
    ]
    expected = [
        (doc_id, *plain.quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        quality.compute_text_metrics(make_documents_df(spark, texts)).select(
            "doc_id", *COUNT_COLUMNS
        ),
        expected,
    )


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = random.Random(2)
    accuracy = {GOOD: [0.98, 0.95, 0.9, 0.99, 0.6], BAD: [0.9, 0.6, 0.8, 0.5, 0.4]}
    true_labels = rng.choices([GOOD, BAD], [0.7, 0.3], k=20_000)
    votes = [
        tuple(
            rng.choices([label, -label, ABSTAIN], [p, 1 - p, 0.3])[0]
            for p in accuracy[label]
        )
        for label in true_labels
    ]
    model = quality.LabelModel.fit(Counter(votes), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert all(
        model.accuracy[label] == pytest.approx(accuracy[label], abs=0.07)
        for label in (GOOD, BAD)
    )
    assert model.posterior([GOOD, GOOD, ABSTAIN, GOOD, BAD]) > 0.9
    assert model.posterior([BAD, BAD, ABSTAIN, GOOD, GOOD]) < 0.1


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [random_text(random.Random(length), length) for length in range(20, 220)]
    assert collect_rows(
        quality.judge_quality(make_documents_df(spark, texts)).select("kept").distinct()
    ) == [(True,)]


def test_quality_verdicts_match_corpus_labels(spark, medium_dir, corpus, labels):
    actual = (
        queries.quality_verdicts(spark, medium_dir).toPandas().sort_values("doc_id")
    )
    assert list(actual[COUNT_COLUMNS].itertuples(index=False)) == [
        plain.quality_counts(text) for text in corpus.text
    ]
    assert list(actual.base_failed) == list(
        (actual.n_words < 20) | (100 * actual.n_repeat_words > 30 * actual.n_words)
    )
    labeled = actual[~actual.base_failed].drop(columns="quality").merge(labels)
    assert (
        not actual[actual.base_failed].kept.any()
        and (labeled.kept == labeled.quality).mean() >= 0.99
    )
