"""Test the pipeline end to end with one injected case per stage. The toxic text and API key are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from gavel.llm.__main__ import main
from gavel.session import RECOMMENDED_SETTINGS, get_shared_dir
from gavel.sources import files
from tests.faults import losing_executors
from tests.llm.texts import apply_random_edits, random_text


def test_pipeline_applies_all_stages_despite_executor_loss(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    clean = [random_text(rng, 200) for _ in range(150)]
    toxic = [f"{random_text(rng, 195)} {'nincompoop ' * 5}" for _ in range(50)]
    injected = [
        clean[0],
        apply_random_edits(rng, clean[1], 2),
        f"{random_text(rng, 150)} {apply_random_edits(rng, benchmark_text, 2)}",
    ]
    texts = [
        *clean,
        f"{random_text(rng, 200)} api_key = 'made-up-key-123'",
        *toxic,
        *injected,
    ]
    ids, n_docs = range(len(texts)), len(texts)
    tables = {
        "documents": dict(
            doc_id=ids,
            text=texts,
            lang=["en"] * n_docs,
            source=["web"] * n_docs,
            n_chars=[0] * n_docs,
        ),
        "labels": {
            "doc_id": ids,
            "toxic": pa.array([int(text in toxic) for text in texts], pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    n_scratch_tables = len(files.list_names(spark, get_shared_dir(spark), "table-"))
    with losing_executors(spark):
        result = corpus_pipeline.run_pipeline(spark, str(tmp_path)).toPandas()
    assert (
        len(files.list_names(spark, get_shared_dir(spark), "table-"))
        == n_scratch_tables + 1
    )
    first_epoch = result[result.epoch == 1].sort_values("doc_id")
    assert list(first_epoch.text) == [
        *clean,
        texts[150].replace("made-up-key-123", "[SECRET]"),
    ]
    assert (
        list(first_epoch.n_chars) == list(first_epoch.text.str.len())
        and abs(len(result) - 1.5 * len(first_epoch)) <= 1
    )


def test_cli_writes_report(spark, settings, small_dir, tmp_path):
    settings({key: spark.conf.get(key) for key in RECOMMENDED_SETTINGS})
    main(["license_scan", "--data", small_dir, "--output", str(tmp_path / "report")])
    assert (
        pq.read_table(tmp_path / "report").num_rows
        == pq.read_table(f"{small_dir}/documents.parquet").num_rows
    )
