"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from gavel.llm import near_duplicates, queries
from gavel.llm.minhash import MinHash
from tests.compare import assert_same_rows
from tests.faults import losing_executors
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
)


@pytest.mark.parametrize(
    "minhash",
    [MinHash(), MinHash(percent=50, miss_probability=1e-3), MinHash(percent=95)],
)
def test_banding_and_pruning_stay_within_miss_probability(minhash):
    t = minhash.threshold
    cutoffs = minhash.fewest_matches.items()
    p_pruned = sum(
        math.comb(n, m) * t**m * (1 - t) ** (n - m)
        for n, min_matches in cutoffs
        for m in range(min_matches)
    )
    assert (
        0 < p_pruned
        and p_pruned + (1 - t**minhash.band_size) ** minhash.n_bands
        <= minhash.miss_probability
    )


@pytest.mark.parametrize(("common", "surviving"), [(80, 1.0), (50, 0.0)])
def test_signatures_estimate_jaccard_similarity_and_prune_dissimilar_pairs(
    common, surviving
):
    minhash = MinHash(shingle_words=1)
    n_unique = (100 - common) // 2
    word_ranges = range(common + n_unique), range(n_unique, 100)
    texts = [
        " ".join(f"{pair}-{word}" for word in word_range)
        for word_range in word_ranges
        for pair in range(500)
    ]
    signatures = minhash.as_matrix(minhash.sketches(pa.array(texts)).field("signature"))
    similarity = (signatures[:500] == signatures[500:]).mean(axis=1)
    assert similarity.mean() == pytest.approx(common / 100, abs=0.005)
    assert similarity.std() == pytest.approx(
        math.sqrt(common * (100 - common) / minhash.n_values) / 100, rel=0.15
    )
    assert (
        len(minhash.survivors(signatures, np.arange(500), np.arange(500, 1000)))
        == 500 * surviving
    )


def test_spanning_links_connect_clusters_without_redundant_edges():
    rng, minhash = random.Random(6), MinHash()
    texts = [
        apply_random_edits(rng, original, 1)
        for original in (random_text(rng, 200), random_text(rng, 200))
        for _ in range(50)
    ]
    profiles = pa.Table.from_struct_array(minhash.profiles(pa.array(texts)))
    pairs = np.triu_indices(100, 1)
    edges = minhash.spanning_links(profiles, np.arange(100), *pairs)
    assert sorted(edges.tolist()) == [
        [root, root + n] for root in (0, 50) for n in range(1, 50)
    ]
    assert (
        minhash.spanning_links(profiles, np.arange(100) // 25, *pairs) // 25
    ).tolist() == [[0, 1], [2, 3]]
    assert len(minhash.spanning_links(profiles, np.arange(100) // 50, *pairs)) == 0


def test_grouping_handles_threshold_boundary_and_edge_case_texts(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += ["A b", "a\tB ", "b a", "É", "é", *EDGE_CASE_TEXTS * 2]
    expected = plain.duplicate_groups(list(enumerate(texts)), 5)
    assert [row[2] for row in expected[:8]] == [0, 0, 2, 3, 3, 5, 6, 7]
    assert_same_rows(
        near_duplicates.near_duplicate_groups(make_documents_df(spark, texts)), expected
    )


def test_grouping_handles_skewed_groups_chains_and_boilerplate(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "TILE_SHINGLES", 16 * near_duplicates.DOCUMENT_WEIGHT
    )
    rng = random.Random(5)
    original = random_text(rng, 120)
    boilerplate = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)]
        + [chain[0]] * 150
        + chain
    )
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(5, 40))}" for _ in range(100)
    ]
    rng.shuffle(texts)
    actual = near_duplicates.near_duplicate_groups(make_documents_df(spark, texts))
    assert_same_rows(actual, plain.duplicate_groups(list(enumerate(texts)), 5))


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    texts = ["a", "A", "a", "b", "c", "c", "d", "d", None, None]
    docs = make_documents_df(spark, texts, ids=[2, 1, None, 2, 3, 3, None, None, 4, 5])
    with losing_executors(spark):
        deduplicated = near_duplicates.drop_near_duplicates(docs).toArrow()
    assert_same_rows(
        deduplicated, [(1, "A"), (2, "b"), (3, "c"), (None, "d"), (4, None), (5, None)]
    )


def test_corpus_groups_match_reference(spark, medium_dir, corpus):
    expected = plain.duplicate_groups(list(zip(corpus.doc_id, corpus.text)), 4)
    assert_same_rows(queries.near_duplicate_groups(spark, medium_dir), expected)
