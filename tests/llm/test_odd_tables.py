"""Test all operators and stages on null, empty and very long texts, duplicate rows, column name conflicts and empty input."""

import os
import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from gavel.llm import (
    decontamination,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality,
    queries,
    secrets,
    toxicity,
    urls,
)
from gavel.llm.lattice import PieceModel
from gavel.llm.token_counts import BytePairVocabulary, count_tokens
from tests.compare import assert_same_rows
from tests.explain import get_physical_plan, get_plan_operators
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    make_documents_df,
    random_text,
)
from tests.sessions import run_selected_queries

LONG_TEXT = random_text(random.Random(1), 150_000)
CONFLICTING_COLUMNS = """id key row doc size count copies score epoch draw source_key threshold listed text_hash label secrets
    candidates tokens found host path best votes x i n""".split()


def fit_url_model():
    return urls.UrlModel.fit(pa.array(["a.test/", "b.test/"]), np.array([0, 1]))


def load_bpe_vocabulary():
    return BytePairVocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def toxicity_scores(docs):
    return toxicity.score_toxicity(
        docs, toxicity.train(docs, docs.selectExpr("doc_id", "doc_id AS toxic"))
    )


def language_model_scores(docs):
    return language_model.score_texts(
        docs, language_model.train(docs, PieceModel.of({b"a": 1}), rounds=1)
    )


def uncontaminated(docs):
    return decontamination.drop_contaminated(
        docs, make_benchmark_df(docs.sparkSession, [None, "b c d e f"]), block_bytes=5
    )


REPORTS = {
    "licenses": licenses.scan_licenses,
    "toxicity": toxicity_scores,
    "urls": lambda docs: urls.classify_urls(
        docs, fit_url_model(), queries.URL_RULES, id_column="doc_id", url_column="text"
    ),
    "mixing": lambda docs: mixing.plan_mix(docs, queries.MIX_CONFIG),
    "token_counts": lambda docs: count_tokens(docs, load_bpe_vocabulary()),
    "secrets": secrets.scan_secrets,
    "language_model": language_model_scores,
    "near_duplicates": near_duplicates.near_duplicate_groups,
    "quality": quality.judge_quality,
    "decontamination": uncontaminated,
}
JVM_ONLY_REPORTS = ["mixing", "secrets", "quality"]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "repeated row",
        "repeated row",
        "same id",
        "no id",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 100, 100, 100, None]
    df = make_documents_df(
        spark, texts, ids, source=[None, ""] + ["web"] * (len(texts) - 2)
    )
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, create_map(lit("made"), lit("up"))
    ) | {"n_chars": lit(None).cast("long")}
    return df.withColumns(extra_columns).filter(lit(request.param == "odd"))


@pytest.fixture(scope="module")
def reports(request, spark, docs):
    report_queries = {
        name: lambda *_, report=report: report(docs) for name, report in REPORTS.items()
    }
    return run_selected_queries(request, report_queries, spark, "")


@pytest.fixture(scope="module")
def staged(request, spark, docs, small_dir):
    stage_queries = {
        name: lambda *_, stage=stage: stage(spark, docs, small_dir)
        for name, stage in STAGES.items()
    }
    return run_selected_queries(request, stage_queries, spark, small_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_one_result_per_input_row(reports, docs, name):
    result = reports[name].result()
    assert_same_rows(result.select(["doc_id"]), docs.select("doc_id"))
    nullable_columns = {*docs.columns, "component_id", "rule"}
    assert not any(
        result[column].null_count
        for column in result.column_names
        if column not in nullable_columns
    )
    assert all(
        np.isfinite(column).all()
        for column in result.columns
        if pa.types.is_floating(column.type)
    )


@pytest.mark.parametrize("name", STAGES)
def test_stages_preserve_input_columns_and_values(staged, docs, name):
    result = staged[name].result()
    input_table = docs.toArrow()
    assert set(result.column_names) == set(docs.columns)
    passthrough = [
        column for column in docs.columns if column not in ("n_chars", "epoch")
    ]
    assert all(
        row in input_table.select(passthrough).to_pylist()
        for row in result.select(passthrough).to_pylist()
    )
    if input_table.num_rows and name != "mixing":
        assert {None, ""} <= set(result["text"].to_pylist())


@pytest.mark.parametrize("name", ["licenses", "urls", "token_counts", "secrets"])
def test_scans_avoid_shuffles_and_prune_columns(spark, small_dir, name):
    report = REPORTS[name](queries.read(spark, small_dir, "documents"))
    assert "Exchange" not in get_plan_operators(report) and get_plan_operators(
        report
    ).count("ArrowEvalPython") == (name != "secrets")
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_physical_plan(report)


@pytest.fixture
def shipped(monkeypatch):
    """Capture the pickled Python functions sent to executors, skipping the Broadcast objects that wrap large ones."""
    commands = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(serializer, command):
        pickled = original_dumps(serializer, command)
        if not isinstance(command, Broadcast):
            commands.append(pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
    return commands


@pytest.mark.parametrize("name", JVM_ONLY_REPORTS)
def test_jvm_only_reports_run_no_python_on_executors(spark, small_dir, shipped, name):
    assert (
        REPORTS[name](queries.read(spark, small_dir, "documents")).count()
        and not shipped
    )


def test_udfs_deserialize_without_gavel_installed(spark, small_dir, shipped):
    for name in REPORTS.keys() - JVM_ONLY_REPORTS:
        REPORTS[name](queries.read(spark, small_dir, "documents"))
    script = (
        "import pickle, sys; sys.modules['gavel'] = None"
        + "; pickle.load(sys.stdin.buffer)" * len(shipped)
    )
    assert len(shipped) >= 7
    subprocess.run([sys.executable, "-c", script], input=b"".join(shipped), check=True)
