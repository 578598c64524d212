"""Tests for the lattice against exhaustive segmentation, and for the baseline against reference word counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gavel.llm import language_model, lattice, queries
from gavel.llm.lattice import PieceModel
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, random_text

WEIGHTS = {
    b"a": 9.0,
    b"b": 7.0,
    b"ab": 6.0,
    b" a": 5.0,
    b"aba": 4.0,
    b" bab": 3.0,
    b"bb": 1.0,
    "é".encode(): 2.0,
}
ALL_WEIGHTS = (
    dict.fromkeys([b"", *(bytes([byte]) for byte in range(256))], 1.0) | WEIGHTS
)
WORDS = ["a", "abab", "babba", "éab?", "bbbbbbb", "z"]


def segmentation_probabilities(word):
    total_weight = sum(ALL_WEIGHTS.values())
    segmentations = plain.segmentations(f" {word}".encode(), ALL_WEIGHTS)
    return [
        (pieces, math.prod(ALL_WEIGHTS[piece] / total_weight for piece in pieces))
        for pieces in segmentations
    ]


@pytest.fixture(
    params=[lattice.IN_STEP_BYTES, 5, 0], ids=["in step", "some alone", "all alone"]
)
def each_way(request, monkeypatch):
    monkeypatch.setattr(lattice, "IN_STEP_BYTES", request.param)
    monkeypatch.setattr(lattice, "EDGE_SLICE_BYTES", 2)


def test_forward_algorithm_sums_over_all_segmentations(each_way):
    expected = [
        math.log(sum(prob for _, prob in segmentation_probabilities(word)))
        for word in WORDS
    ]
    assert PieceModel.of(WEIGHTS).log_likelihoods(pa.array(WORDS)) == pytest.approx(
        expected
    )


def test_expected_piece_counts_are_weighted_by_segmentation_probability(each_way):
    expected = Counter()
    counts = np.arange(1, len(WORDS) + 1)
    for word, count in zip(WORDS, counts):
        total_prob = sum(prob for _, prob in segmentation_probabilities(word))
        for pieces, prob in segmentation_probabilities(word):
            for piece in pieces:
                expected[piece] += count * prob / total_prob
    piece_counts = PieceModel.of(WEIGHTS).expected_uses(pa.array(WORDS), counts)
    assert sorted(piece_counts[piece_counts > 0]) == pytest.approx(
        sorted(expected.values())
    )


def test_scores_every_byte_of_long_word():
    actual = PieceModel.of(WEIGHTS).log_likelihoods(pa.array(["z", "z" * 999_999, "z"]))
    assert actual / -math.log(sum(ALL_WEIGHTS.values())) == pytest.approx(
        [2, 1_000_000, 2]
    )


def test_pieces_can_span_any_offset_in_long_word():
    n, model = 50_000, PieceModel.of(WEIGHTS)
    p_space, p_b, p_bb = (
        ALL_WEIGHTS[piece] / sum(ALL_WEIGHTS.values()) for piece in (b" ", b"b", b"bb")
    )
    # The probability of n letters satisfies w(n) = p_b * w(n - 1) + p_bb * w(n - 2),
    # so the larger characteristic root dominates.
    root_gap = math.sqrt(p_b**2 + 4 * p_bb)
    expected = math.log(p_space / root_gap) + (n + 1) * math.log((p_b + root_gap) / 2)
    assert model.log_likelihoods(pa.array(["b" * n])) == pytest.approx(
        [expected], abs=1e-5
    )
    piece_counts = model.expected_uses(pa.array(["b" * n]), np.array([3]))
    space_count, b_count, bb_count = sorted(piece_counts[piece_counts > 0])
    assert (space_count, b_count + 2 * bb_count) == pytest.approx((3, 3 * n))


def test_text_score_sums_word_and_eos_scores(spark):
    docs_df = make_documents_df(spark, ["ABab\n z", None])
    scored_df = language_model.score_texts(
        docs_df, language_model.train(docs_df, PieceModel.of(WEIGHTS), rounds=0)
    )
    eos_score = -math.log10(sum(ALL_WEIGHTS.values()))
    words_score = sum(
        math.log10(sum(prob for _, prob in segmentation_probabilities(word)))
        for word in ("abab", "z")
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        [(0, words_score + eos_score), (1, eos_score)],
    )


@pytest.mark.parametrize("n_training", [0, 30])
def test_rare_words_are_joined_to_their_counts(
    spark, like_a_cluster, monkeypatch, n_training
):
    monkeypatch.setattr(language_model, "MAX_COMMON_BYTES", 2000)
    texts = EDGE_CASE_TEXTS + [
        random_text(random.Random(seed), 200) for seed in range(40)
    ]
    model = language_model.train(
        make_documents_df(spark, texts[:n_training]), PieceModel.of(WEIGHTS), rounds=1
    )
    scored_df = language_model.score_texts(
        make_documents_df(spark, texts, ids=[7] * len(texts)), model
    )
    actual_df = scored_df.selectExpr(
        "n_tokens", "n_known", str(model.n_tokens), "round(base_score, 6)"
    )
    expected = plain.word_scores(texts[:n_training], texts)
    assert_same_rows(
        actual_df, [(*counts, round(score, 6)) for *counts, score in expected]
    )


def test_training_improves_held_out_log_likelihood(spark, small_dir, tokenizer_dir):
    docs_df = queries.read(spark, small_dir, "documents")
    piece_model = language_model.load_piece_model(
        f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    models = (
        language_model.train(docs_df.where("doc_id < 150"), piece_model, rounds)
        for rounds in (0, 2)
    )
    held_out_df = docs_df.where("doc_id >= 150")
    initial_score, trained_score = (
        language_model.score_texts(held_out_df, model).toPandas().score.sum()
        for model in models
    )
    assert 0.85 * initial_score < trained_score < 0


def test_corpus_baseline_scores_match_reference(spark, medium_dir, corpus):
    held_out_mask = [plain.held_out(doc_id, 5) for doc_id in corpus.doc_id]
    scores = plain.word_scores(corpus.text[~np.array(held_out_mask)], corpus.text)
    expected = [
        (doc_id, held_out, *stats)
        for doc_id, held_out, stats in zip(corpus.doc_id, held_out_mask, scores)
    ]
    assert_same_rows(
        queries.language_model_scores(spark, medium_dir).drop(
            "score", "log_perplexity"
        ),
        expected,
    )
