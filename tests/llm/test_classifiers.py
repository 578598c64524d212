"""Tests for URL rules and for the toxicity and URL classifiers on held-out data. Insults and URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gavel.llm import queries, toxicity, urls
from gavel.llm.tables import collect_training_sample
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.texts import make_documents_df, random_text


def test_toxicity_model_classifies_held_out_documents(spark, medium_dir, labels):
    scored = queries.toxicity_scores(spark, medium_dir).toPandas()
    assert list(scored.held_out) == [
        plain.held_out(doc_id, 3) for doc_id in scored.doc_id
    ]
    assert scored.score.between(0, 1).all() and list(scored.predicted) == list(
        scored.score >= 0.7
    )
    holdout = scored[scored.held_out].merge(labels)
    assert (
        holdout[holdout.toxic == 1].predicted.mean() >= 0.8
        and holdout[holdout.toxic == 0].predicted.mean() <= 0.03
    )


def test_toxicity_model_generalizes_to_unseen_misspellings():
    rng = random.Random(1)
    insults = ["blockhead", "nincompoop", "scoundrel"]
    texts = [
        f"{random_text(rng, 50)} {rng.choice(insults) if i % 4 == 0 else ''}"
        for i in range(400)
    ]
    model = toxicity.fit(pa.array(texts), (np.arange(400) % 4 == 0).astype(int))
    context = random_text(rng, 15)
    misspellings = ["BLOCKHED!", "nincomp00p", "skoundrels"]
    scores = model.probabilities(
        pa.array([f"{context} {word}" for word in misspellings])
    )
    assert (
        scores.min() > toxicity.THRESHOLD
        and model.probabilities(pa.array([context, ""])).max() < 0.3
    )


def test_training_sample_is_bounded_balanced_and_untruncated(spark):
    texts = [f"text {i:05d}" for i in range(300)] + ["x" * 1000, None]
    examples_df = make_documents_df(
        spark, texts * 2, label=([0, 0, 0, 1, None, 7] * 50 + [1, 0]) * 2
    )
    sample, labels = collect_training_sample(examples_df, max_rows=40, max_bytes=10_000)
    assert np.bincount(labels).tolist() == [20, 20] and len(sample.unique()) == 40
    sample, labels = collect_training_sample(examples_df, max_rows=1000, max_bytes=200)
    assert sum(map(len, sample.to_pylist())) == 200 and set(sample.to_pylist()) <= {
        *texts,
        "",
    }
    assert (
        collect_training_sample(
            examples_df.repartition(5), max_rows=1000, max_bytes=200
        )[0]
        == sample
    )


def test_single_class_training_flags_no_text_as_toxic(spark):
    df = make_documents_df(spark, ["a text", None, "another"], toxic=[1, None, 1])
    assert_same_rows(
        toxicity.score_toxicity(df, toxicity.train(df, df)),
        [(doc_id, 0.5, False) for doc_id in range(3)],
    )


def test_url_rules_match_reference_on_edge_cases(spark):
    page_urls = [
        None,
        "",
        "x.net/en/",
        "://",
        "http://x.net",
        "http://x.net?q=/",
        "HTTP://X.Example.NET/en/a?b#c",
    ]
    page_urls += [
        "http://notexample.net/en/",
        "http://example.net/EN/",
        "http://x.net:80/",
    ]
    page_urls += ["a://net/", "http://É.org/fr/\nb://c.net/"]
    page_urls += [
        "http://internet/",
        "http://a.b.example.com/de/#x",
        "http://.org/fr/",
        "http://tie.test/a",
    ]
    rules = [
        *queries.URL_RULES,
        urls.UrlRule(urls.BLOCK, "tie.test", "/a"),
        urls.UrlRule(urls.ALLOW, "tie.test", "/a"),
    ]
    pages_df = make_documents_df(spark, page_urls).toDF("page_id", "url")
    untrained = urls.train(pages_df.selectExpr("url", "boolean(NULL) AS blocked"))
    expected = [
        (*row[:3], row[3] or urls.ALLOW, 0.5)
        for row in (plain.match_url_rule(url, rules) for url in page_urls)
    ]
    assert (
        collect_rows(
            urls.classify_urls(pages_df, untrained, rules)
            .orderBy("page_id")
            .drop("page_id")
        )
        == expected
    )


def test_url_model_generalizes_to_unseen_urls(spark):
    blocked = [
        "grand-casino-bonus.example.com/en/9",
        "buy-cheap-pills.example.org/",
        "tube.example.com/xxx-free-spins",
    ]
    allowed = [
        "town-library.example.com/en/9",
        "history-museum.example.net/collections",
        "docs.example.org/tutorial",
    ]
    pages_df = make_documents_df(
        spark, [f"https://{url}" for url in blocked + allowed]
    ).toDF("page_id", "url")
    verdicts_df = urls.classify_urls(
        pages_df, urls.train(urls.create_seed_labels(spark))
    ).orderBy("page_id")
    assert (
        collect_rows(verdicts_df.select("rule", "verdict"))
        == [(None, urls.BLOCK)] * 3 + [(None, urls.ALLOW)] * 3
    )


def test_url_verdicts_query_matches_reference(spark, medium_dir):
    page_urls = (
        pq.read_table(f"{medium_dir}/pages.parquet")
        .sort_by("page_id")["url"]
        .to_pylist()
    )
    actual = collect_rows(
        queries.url_verdicts(spark, medium_dir).orderBy("page_id").drop("page_id")
    )
    for url, (*parts, verdict, score) in zip(page_urls, actual, strict=True):
        *expected, rule_verdict = plain.match_url_rule(url, queries.URL_RULES)
        assert parts == expected and verdict == (
            rule_verdict or (urls.BLOCK if score > 0.5 else urls.ALLOW)
        )
