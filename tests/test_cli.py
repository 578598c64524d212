"""Test the operational CLI workflows end to end."""

import json

import pytest

from gavel import cli, schemas
from gavel.session import RECOMMENDED_SETTINGS
from gavel.streaming.catalog import LIVE_TABLES
from tests.compare import assert_same_rows
from tests.datasets import (
    utc_time,
    make_clean_trade,
    append_parquet_file,
    message,
    make_record,
    requests,
    make_trade_json,
)


@pytest.fixture
def run(spark, settings, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""
    settings({key: spark.conf.get(key) for key in RECOMMENDED_SETTINGS})

    def run_command(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_feed_diagnose_repair_and_report(run, store, tmp_path):
    body = json.dumps(
        [make_record(), make_record(producto="apple", cantidad=3.0, monto=9)]
    )
    append_parquet_file(tmp_path / "bodies", requests(body), schemas.PAYLOADS)
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "old.jsonl").write_text(
        make_trade_json(producto='"Meta"', fecreg='"2023-12-31"')
    )

    assert "discard_pct" in run(
        "feed", "--store", store.root, "--payloads", tmp_path / "bodies"
    )
    assert "true" in run("diagnose", "--store", store.root)
    run("replay", "--store", store.root)
    run("backfill", "--store", store.root, "--archive", tmp_path / "archive")
    assert "2023-12-31, 2024-01-01" in run("catch-up", "--store", store.root)
    output = run("report", "--store", store.root)
    assert all(
        text in output
        for text in ("Semiconductores", "Hardware", "Software / Cloud", "ALERTA")
    )
    assert "Meta" in run(
        "sql",
        "--store",
        store.root,
        "--statement",
        "SELECT product FROM live_operations",
    )
    assert "2023-12-31" in run("compact", "--store", store.root)

    run("reset", "--store", store.root)
    assert "false" in run("diagnose", "--store", store.root)
    run("transform", "--store", store.root)
    assert_same_rows(
        store.product_mart.read().select("product", "sector"),
        [("Nvidia", "Semiconductores")],
    )


@pytest.fixture
def queue(tmp_path):
    """Create a queue directory with two trades an hour apart, each published ten minutes late and delivered twice."""
    rows = [
        message(
            hour,
            make_trade_json(fecreg=f'"2024-01-01 {hour}:00:00"'),
            utc_time(f"{hour}:10:00"),
        )
        for hour in (10, 11)
    ]
    append_parquet_file(tmp_path / "queue", rows * 2, schemas.QUEUE_MESSAGES)
    return tmp_path / "queue"


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_live_command_prints_table(run, store, queue, table):
    run("land", "--store", store.root, "--messages", queue)
    assert "2024-01-01" in run(
        "live", "--store", store.root, "--table", table, "--messages", queue
    )


def test_dashboards_include_new_rows_without_rebuild(run, store, queue):
    run("land", "--store", store.root, "--messages", queue)
    assert "402.0" in run(
        "market", "--store", store.root, "--sector", "Semiconductores", "Hardware"
    )
    output = run(
        "operations", "--store", store.root, "--hour", 11, "--payment-method", "Credito"
    )
    assert "201.0" in output and "402.0" not in output


def test_sql_exposes_all_tables_and_writes_untruncated_results(
    spark, run, store, queue, tmp_path
):
    append_parquet_file(
        tmp_path / "history",
        [make_clean_trade(customer_id=i) for i in range(2, 152)],
        schemas.CLEAN,
    )
    run("land", "--store", store.root, "--messages", queue)
    run("transform", "--store", store.root)
    run("attach-history", "--store", store.root, "--history", tmp_path / "history")
    run("publish", "--store", store.root, "--database", "auction")
    assert spark.newSession().table("auction.integrated_sources").count() == 152

    expected_counts = dict(
        raw=4,
        curated=2,
        mart_product=1,
        mart_payment_method=1,
        mart_minute_flow=2,
        instruments=9,
        run_log=1,
    )
    statement = " UNION ALL ".join(
        f"SELECT '{name}' AS name FROM {name}"
        for name in [*expected_counts, "integrated_sources"]
    )
    run(
        "sql",
        "--store",
        store.root,
        "--statement",
        statement,
        "--output",
        tmp_path / "answer",
    )
    actual_counts = spark.read.parquet(str(tmp_path / "answer")).groupBy("name").count()
    assert_same_rows(
        actual_counts, [*expected_counts.items(), ("integrated_sources", 152)]
    )
    run("report", "--store", store.root, "--output", tmp_path / "report")
    assert (
        spark.read.parquet(str(tmp_path / "report" / "products_by_revenue")).count()
        == 1
    )
    assert "minutes_stale" in run("incidents", "--store", store.root)


def test_merge_is_idempotent(run, store, queue):
    assert "inserted" in run("merge", "--store", store.root, "--messages", queue)
    assert "inserted" not in run("merge", "--store", store.root, "--messages", queue)
    assert store.clean.read().count() == 2


def test_lists_and_runs_named_queries(spark, run, small_dir, tmp_path):
    assert "Which products move the most money" in run("queries")
    run(
        "query",
        "--name",
        "top_products_by_revenue",
        "--data",
        small_dir,
        "--output",
        tmp_path / "top",
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
