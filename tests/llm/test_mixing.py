"""Tests for source mixing against target sizes from a pure Python reference implementation."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from gavel.llm import mixing, queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.texts import make_documents_df


def assert_valid_mixing_plan(plan, weights, scale, max_epochs):
    groups = dict(list(plan.groupby(plan.source.fillna("no source"))))
    targets = plain.mix_targets(
        {name: group["size"].sum() for name, group in groups.items()},
        weights,
        scale,
        max_epochs,
    )
    for name, group in groups.items():
        assert set(group.source_size) == {group["size"].sum()}
        assert list(group.target) == pytest.approx([targets[name]] * len(group))
        assert (
            abs((group["size"] * group.copies).sum() - targets[name])
            <= group["size"].max() / 2 + 1e-6
        )
        assert (
            group.copies.max() - group.copies.min() <= 1
            and group.copies.max() <= max_epochs
        )


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "hot", "hot", "Z", "é", "", None], k=900) + [
        "tiny",
        "wordless",
    ]
    return make_documents_df(
        spark, ["w " * rng.randrange(40) for _ in range(901)] + [None], source=sources
    )


def test_boundary_buckets_are_refined_down_to_one_document(
    docs, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    plan = mixing.plan_mix(docs, queries.MIX_CONFIG).join(docs, "doc_id").toPandas()
    assert_valid_mixing_plan(
        plan,
        {"": 3, "Z": 1, "hot": 2, "tiny": 3, "wordless": 1, "é": 2, "no source": 3},
        1.5,
        2,
    )


def test_smaller_mix_is_subset_of_larger_mix_regardless_of_partitioning(docs):
    config = mixing.MixConfig(
        mixing.weight_by_name({"hot": 2, None: 1, "Z": -1}), scale=0.2, max_epochs=3
    )
    small = mixing.mix(docs, config).toArrow()
    large = mixing.mix(docs.repartition(7), replace(config, scale=0.9))
    assert set(small["source"].to_pylist()) == {"hot", None} and set(
        collect_rows(small)
    ) < set(collect_rows(large))
    plan_df = (
        mixing.plan_mix(docs.repartition(5), config)
        .where("copies > 0")
        .select("doc_id", "copies")
    )
    assert_same_rows(plan_df, list(Counter(small["doc_id"].to_pylist()).items()))


def test_proportional_weights_sample_each_document_once(docs):
    plan_df = mixing.plan_mix(docs, mixing.MixConfig(mixing.weight_by_temperature(1)))
    assert collect_rows(plan_df.where("size > 0").select("copies").distinct()) == [(1,)]


def test_source_mix_query_matches_reference(spark, medium_dir, corpus):
    plan = queries.source_mix(spark, medium_dir).toPandas().merge(corpus)
    assert list(plan["size"]) == [len(plain.words(text)) for text in plan.text] and len(
        plan
    ) == len(corpus)
    assert list(plan.taken) == list(plan["size"] * plan.copies)
    assert_valid_mixing_plan(
        plan,
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(set(corpus.source)))},
        1.5,
        2,
    )
