"""Streaming job tests over multiple micro-batches, covering late data, cross-batch duplicates, restarts and replays."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from gavel import schemas
from gavel.operators import cleaning, marts
from gavel.plans import refresh as rebuild
from gavel.queries import refresh as refresh_queries
from gavel.queries import streams
from gavel.queries.base import cast_decimals_to_double
from gavel.sources import dataset, scans
from gavel.sources.instruments import default_instruments
from gavel.sources.store import Store
from gavel.sources.tables import Table
from gavel.streaming import (
    activity,
    catalog,
    dedup,
    horizon,
    loader,
    market,
    minute_flow,
    refresh,
)
from gavel.streaming.catalog import LIVE_TABLES
from gavel.streaming.keyed_table import KeyedTable
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.datasets import (
    as_text,
    utc_time,
    append_parquet_file,
    make_df,
    message,
    make_trade_json,
    make_raw_trade,
)
from tests.faults import INJECTED_FAILURE_MESSAGE, failing_append


@pytest.fixture
def run_roughly(spark, store, awkward_dir, tmp_path):
    """Stream a table to a job in three batches; the second fails after writing ``output`` and is replayed."""

    def run(table_name, start_query, output):
        rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet")).to_pylist()
        input_dir = tmp_path / "inbox"
        source = Table(spark, str(input_dir), dataset.SCHEMAS[table_name])
        append_parquet_file(input_dir, rows[0::3], source.schema)
        start_query(source.stream(), store).awaitTermination()
        append_parquet_file(input_dir, rows[1::3], source.schema)
        with failing_append(store.path(output), after_writing=True):
            start_query(source.stream(), store).awaitTermination()
        append_parquet_file(input_dir, rows[2::3], source.schema)
        start_query(source.stream(), store).awaitTermination()

    return run


@pytest.fixture
def valid(spark, awkward_dir):
    return cleaning.get_valid_trades(dataset.read(spark, awkward_dir, "raw_trades"))


def test_deduplicates_messages_by_fingerprint(spark, store, awkward_dir, run_roughly):
    run_roughly("queue_messages", dedup.start_message_dedup, "unique_messages")
    stored_df = dedup.unique_messages_table(store).read()
    source_df = dataset.read(spark, awkward_dir, "queue_messages")
    assert_same_rows(
        stored_df.select("fingerprint"), source_df.select("fingerprint").distinct()
    )
    assert stored_df.subtract(source_df).isEmpty()


def test_live_table_keeps_one_intact_valid_row_per_business_key(
    spark, store, valid, run_roughly
):
    def start_query(raw_stream, store):
        return dedup.start_live_operations(
            raw_stream, default_instruments(spark), store
        )

    run_roughly("raw_trades", start_query, "live_operations")
    live_df = dedup.live_table(store).read()
    assert_same_rows(
        live_df.select(*schemas.BUSINESS_KEY),
        valid.select(*schemas.BUSINESS_KEY).distinct(),
    )
    assert live_df.select(valid.columns).subtract(valid).isEmpty()


@pytest.mark.parametrize("output", ["minute_flow_survivors", "minute_flow"])
def test_minute_flow_matches_batch_mart(store, awkward_dir, run_roughly, output):
    run_roughly("raw_trades", minute_flow.start_minute_flow, output)
    batch_mart = run_sql(refresh_queries.MART_MINUTE_FLOW_SQL, awkward_dir)
    assert_same_rows(
        cast_decimals_to_double(minute_flow.minute_flow(store)), batch_mart
    )


def test_minute_flow_retracts_row_superseded_by_higher_priority_duplicate(
    spark, store, tmp_path
):
    for product, price in [("Nvidia", 5.0), (None, 6.0), ("Apple", 7.0)]:
        append_parquet_file(
            tmp_path / "inbox", [make_raw_trade(product=product, price=price)]
        )
        raw_stream = Table(spark, str(tmp_path / "inbox"), schemas.RAW).stream()
        minute_flow.start_minute_flow(raw_stream, store).awaitTermination()
    assert collect_rows(minute_flow.minute_flow(store)) == [
        (utc_time("10:00:00"), "Apple", 1, 201, 7)
    ]


def test_leaderboard(store, valid, run_roughly):
    run_roughly("raw_trades", market.start_leaderboard, "product_totals")
    totals_df = marts.aggregate_totals(cleaning.dedup_business_key(valid), "product_id")
    latest_event_times = dict(
        collect_rows(valid.groupBy("product_id").agg({"event_time": "max"}))
    )
    ranked = enumerate(
        sorted(collect_rows(totals_df), key=lambda row: (-row[2], row[0])), 1
    )
    assert_same_rows(
        market.leaderboard(store),
        [(*row, latest_event_times[row[0]], rank) for rank, row in ranked],
    )


def test_ticker(store, valid, run_roughly):
    run_roughly("raw_trades", market.start_ticker, "ticker")
    quotes_by_product = {}
    for product_id, *quote in collect_rows(
        valid.select("product_id", "event_time", "price")
    ):
        quotes_by_product.setdefault(product_id, []).append(quote)
    prices = {
        key: [price for _, price in quotes] for key, quotes in quotes_by_product.items()
    }
    expected = [
        (key, *max(quotes), min(prices[key]), max(prices[key]))
        for key, quotes in quotes_by_product.items()
    ]
    assert_same_rows(market.ticker(store).read(), expected)


def test_sliding_pulse(store, awkward_dir, run_roughly):
    run_roughly("raw_trades", market.start_sliding_pulse, "pulse_steps")
    assert_same_rows(
        cast_decimals_to_double(market.sliding_pulse(store)),
        run_sql(streams.STREAM_SLIDING_PULSE_SQL, awkward_dir),
    )


def test_sessions(store, awkward_dir, run_roughly):
    run_roughly("raw_trades", activity.start_sessions, "sessions")
    assert_same_rows(
        cast_decimals_to_double(activity.sessions(store)),
        run_sql(streams.STREAM_CUSTOMER_SESSIONS_SQL, awkward_dir),
    )


def test_stalls(store, awkward_dir, run_roughly):
    run_roughly("queue_messages", activity.start_stall_alerts, "stalls")
    assert_same_rows(
        activity.stalls(store), run_sql(streams.STREAM_STALL_ALERTS_SQL, awkward_dir)
    )


def test_late_messages_are_reported_once_and_still_ingested(
    spark, store, awkward_dir, run_roughly
):
    def start_query(message_stream, store):
        landing_query, report_query = loader.start_late_routing(message_stream, store)
        landing_query.awaitTermination()
        return report_query

    run_roughly("queue_messages", start_query, "late_messages")
    assert_same_rows(
        loader.late_messages_table(store).read(),
        run_sql(streams.STREAM_LATE_ROUTING_SQL, awkward_dir),
    )
    stored_count = (
        store.landing().raw.read().count() + store.landing().dead_letters.read().count()
    )
    assert stored_count == dataset.read(spark, awkward_dir, "queue_messages").count()


@pytest.fixture
def run_with_a_straggler(spark, tmp_path):
    """Stream four batches to a job; the last includes a trade that arrives 30 minutes late."""

    def run(start_query, *first_batch_extras):
        batches = [
            [(1, "10:00:10"), (1, "10:00:10"), (2, "10:00:40"), *first_batch_extras],
            [(1, "10:00:10"), (3, "10:30:00")],
            [(4, "10:31:00")],
            [(5, "10:00:20"), *[(6, "11:00:00")] * 3],
        ]
        for rows in batches:
            append_parquet_file(
                tmp_path / "inbox",
                [
                    make_raw_trade(
                        customer_id=str(customer_id), event_time=utc_time(ts)
                    )
                    for customer_id, ts in rows
                ],
            )
            query = start_query(
                Table(spark, str(tmp_path / "inbox"), schemas.RAW).stream()
            )
            query.awaitTermination()
        return query

    return run


@pytest.mark.parametrize("fast_clock", ["2024-01-02 10:00:00", "2999-01-01"])
def test_final_minute_flow_drops_late_rows_and_ignores_clock_skew(
    spark, store, run_with_a_straggler, fast_clock
):
    query = run_with_a_straggler(
        lambda df: minute_flow.start_final_minute_flow(df, store), (9, fast_clock)
    )
    finalized_df = (
        minute_flow.final_minutes_table(store).read().select("minute", "n_events")
    )
    assert_same_rows(
        finalized_df,
        [
            (utc_time("10:00:00"), 2),
            (utc_time("10:30:00"), 1),
            (utc_time("10:31:00"), 1),
        ],
    )
    assert [
        operator.numRowsRemoved for operator in query.lastProgress.stateOperators
    ] == [2, 2]
    assert horizon.count_dropped_rows(spark, store.job("final_minute_flow")) == 1


@pytest.mark.parametrize(
    ("table", "options"),
    [("final_minute_flow", {}), ("leaderboard", {"watermark": "10 minutes"})],
)
def test_out_of_order_backlog_result_is_independent_of_batch_size(
    spark, awkward_dir, tmp_path, table, options
):
    rows = pq.read_table(Path(awkward_dir, "raw_trades.parquet")).to_pylist()
    for offset in range(8):
        append_parquet_file(tmp_path / "inbox", rows[offset::8])
    results = []
    for files_per_batch in (8, 1):
        store = Store(spark, str(tmp_path / str(files_per_batch)))
        backlog = Table(spark, str(tmp_path / "inbox"), schemas.RAW).stream(
            files_per_batch
        )
        LIVE_TABLES[table].start(backlog, store, **options).awaitTermination()
        results.append(LIVE_TABLES[table].read(store))
    assert not results[0].isEmpty()
    assert_same_rows(*results)


def test_running_query_finalizes_windows_as_event_time_advances(spark, store, tmp_path):
    def append_trades_for_minute(minute, *extra_trades):
        start = utc_time("10:00:00") + timedelta(minutes=minute)
        append_parquet_file(
            tmp_path / "inbox",
            [
                *(
                    make_raw_trade(event_time=start + timedelta(seconds=s))
                    for s in range(5)
                ),
                *extra_trades,
            ],
        )

    append_trades_for_minute(0)
    raw_stream = Table(spark, str(tmp_path / "inbox"), schemas.RAW).stream()
    query = minute_flow.start_final_minute_flow(
        raw_stream, store, every="100 milliseconds"
    )
    try:
        for minute in (20, 40):
            append_trades_for_minute(
                minute, make_raw_trade(event_time=utc_time("2024-01-02 10:00:00"))
            )
            query.processAllAvailable()
    finally:
        query.stop()
    finalized_df = (
        minute_flow.final_minutes_table(store).read().select("minute", "n_events")
    )
    assert_same_rows(
        finalized_df, [(utc_time("10:00:00"), 5), (utc_time("10:20:00"), 5)]
    )
    assert horizon.count_dropped_rows(spark, store.job("final_minute_flow")) == 0


def test_watermark_bounds_live_table_state(spark, store, run_with_a_straggler):
    def start_query(raw_stream):
        return dedup.start_live_operations(
            raw_stream, default_instruments(spark), store, "10 minutes"
        )

    run_with_a_straggler(start_query, (9, "2024-01-02 10:00:00"))
    assert_same_rows(
        dedup.live_table(store).read().select("customer_id"),
        [(1,), (2,), (3,), (4,), (6,), (9,)],
    )
    assert horizon.count_dropped_rows(spark, store.job("live_operations")) == 1


@pytest.mark.parametrize(
    ("table", "counted"),
    [("leaderboard", 5), ("sessions", 5), ("sliding_pulse", 5 * 12)],
)
def test_watermark_bounds_running_totals_state(
    store, run_with_a_straggler, table, counted
):
    query = run_with_a_straggler(
        lambda df: LIVE_TABLES[table].start(df, store, watermark="10 minutes")
    )
    assert collect_rows(LIVE_TABLES[table].read(store).selectExpr("sum(n_events)")) == [
        (counted,)
    ]
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 2


def test_dedup_state_excludes_label_columns(spark, store, tmp_path, capsys):
    append_parquet_file(tmp_path / "inbox", [make_raw_trade()])
    query = dedup.start_trade_dedup(
        Table(spark, str(tmp_path / "inbox"), schemas.RAW).stream(), store
    )
    query.awaitTermination()
    query.explain()
    stateful_nodes = re.findall(r"(?:StateStore|Aggregate).*", capsys.readouterr().out)
    assert stateful_nodes and not re.search(
        r"customer_name|product#|payment_method", "".join(stateful_nodes)
    )


@pytest.mark.parametrize("table", ["minute_flow", "sessions"])
def test_batch_reads_only_affected_date_partitions(spark, store, tmp_path, table):
    def run_batch(*rows):
        append_parquet_file(tmp_path / "inbox", rows)
        LIVE_TABLES[table].start(
            Table(spark, str(tmp_path / "inbox"), schemas.RAW).stream(), store
        ).awaitTermination()

    run_batch(
        *(
            make_raw_trade(event_time=utc_time(f"2024-01-{day:02d} 10:00:00"))
            for day in range(1, 29)
        )
    )
    data_files = Path(store.root).glob("*/event_date=*/*/*.parquet")
    unaffected_files = {
        path: path.read_bytes()
        for path in data_files
        if "event_date=2024-01-05" not in path.parts
    }
    assert len(unaffected_files) >= 27
    for path in unaffected_files:
        path.write_text("made-up bytes that no job could read")
    run_batch(
        make_raw_trade(event_time=utc_time("2024-01-05 10:00:00")),
        make_raw_trade(event_time=utc_time("2024-01-05 10:00:30")),
    )
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert_same_rows(
        LIVE_TABLES[table].read(store).select("n_events"), [(1,)] * 27 + [(2,)]
    )


def test_live_table_resumes_after_landing_reset(spark, store, monkeypatch):
    def wait_for_row_count(expected_count):
        deadline = time.monotonic() + 120
        while (
            dedup.unique_trades_table(store).read_or_empty().count() != expected_count
        ):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.3)

    monkeypatch.setattr(catalog, "RESET_CHECK_SECONDS", 0.2)
    store.landing().raw.append(make_df(spark, [make_raw_trade()]))
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            LIVE_TABLES["unique_trades"].follow_landing, store, every="100 milliseconds"
        )
        try:
            wait_for_row_count(1)
            raw_table = store.open_landing(as_text=True).raw
            raw_table.append(
                make_df(
                    spark,
                    [
                        as_text(make_raw_trade()),
                        as_text(make_raw_trade(customer_id="2")),
                    ],
                    raw_table.schema,
                )
            )
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    job_future.result()


@pytest.mark.parametrize(
    ("table", "kept"), [("unique_messages", [1, 3, 4]), ("late_messages", [1, 2, 3, 4])]
)
def test_watermark_expires_message_dedup_state(spark, store, tmp_path, table, kept):
    original = message(1, make_trade_json(), utc_time("11:00:00"))
    later_messages = [message(3, make_trade_json(monto="7"), utc_time("12:00:00"))] * 4
    retries = message(2, make_trade_json(), utc_time("11:01:00")), message(
        4, make_trade_json(), utc_time("12:01:00")
    )
    for rows in (
        [original],
        [original, retries[0], *later_messages],
        [original],
        [retries[1]],
    ):
        append_parquet_file(tmp_path / "queue", rows, schemas.QUEUE_MESSAGES)
        message_stream = Table(
            spark, str(tmp_path / "queue"), schemas.QUEUE_MESSAGES
        ).stream()
        LIVE_TABLES[table].start(
            message_stream, store, watermark="10 minutes"
        ).awaitTermination()
    assert_same_rows(
        LIVE_TABLES[table].read(store).select("message_id"), list(zip(kept))
    )


def read_run_log(store):
    return collect_rows(
        store.run_log.read()
        .orderBy("run_at")
        .select("status", "source_rows", "target_rows")
    )


def test_periodic_refresh_recovers_from_rebuild_and_query_failures(
    spark, store, tmp_path
):
    def run_batch(*rows):
        append_parquet_file(tmp_path / "inbox", rows)
        raw_stream = Table(spark, str(tmp_path / "inbox"), schemas.RAW).stream()
        refresh.start_periodic_refresh(
            raw_stream, default_instruments(spark), store, every=None
        ).awaitTermination()

    with mock.patch.object(
        rebuild, "refresh_curated", side_effect=OSError(INJECTED_FAILURE_MESSAGE)
    ):
        run_batch(make_raw_trade())
    with failing_append(store.landing().raw.path, after_writing=True):
        run_batch(make_raw_trade(), make_raw_trade(customer_id="2"))
    run_batch(make_raw_trade(event_time=utc_time("2000-01-01")))
    assert read_run_log(store) == [("ERROR", None, None), ("OK", 3, 2), ("OK", 4, 3)]


def test_periodic_refresh_drains_backlog_without_waiting_for_trigger(
    spark, store, tmp_path
):
    for customer_id in "12":
        append_parquet_file(
            tmp_path / "inbox", [make_raw_trade(customer_id=customer_id)]
        )
    backlog = Table(spark, str(tmp_path / "inbox"), schemas.RAW).stream(
        files_per_batch=1
    )
    query = refresh.start_periodic_refresh(backlog, default_instruments(spark), store)
    try:
        assert read_run_log(store) == [("OK", 1, 1), ("OK", 2, 2)]
        assert (
            refresh.start_periodic_refresh(
                backlog, default_instruments(spark), store
            ).runId
            == query.runId
        )
    finally:
        query.stop()


@pytest.mark.parametrize("touched_days_only", [False, True])
def test_refresh_on_arrival_runs_once_when_new_data_lands(
    spark, store, monkeypatch, touched_days_only
):
    monkeypatch.setattr(scans, "BATCH_BYTES_PER_PARTITION", 1)
    for rows in (
        [make_raw_trade(), make_raw_trade()],
        [],
        [make_raw_trade(event_time=utc_time("2000-01-01"))],
    ):
        if rows:
            store.landing().raw.append(make_df(spark, rows))
        refresh.start_refresh_on_arrival(
            default_instruments(spark), store, None, touched_days_only
        ).awaitTermination()
    assert read_run_log(store) == [("OK", 2, 1), ("OK", 3, 2)]


def test_jobs_continue_after_landing_switches_from_typed_to_string_schema(spark, store):
    def append_and_process(landing, *rows):
        landing.raw.append(make_df(spark, rows, landing.raw.schema))
        refresh_query.processAllAvailable()
        market.start_leaderboard(landing.raw.stream(), store).awaitTermination()

    refresh_query = refresh.start_refresh_on_arrival(
        default_instruments(spark), store, "100 milliseconds"
    )
    try:
        append_and_process(store.landing(), make_raw_trade())
        append_and_process(
            store.open_landing(as_text=True),
            as_text(make_raw_trade()),
            as_text(make_raw_trade(customer_id="2")),
        )
    finally:
        refresh_query.stop()
    assert read_run_log(store)[-1] == ("OK", 2, 2)
    assert collect_rows(market.leaderboard(store).select("n_events")) == [(2,)]


def test_keyed_table_skips_files_older_than_latest_snapshot(spark, tmp_path):
    schema = schemas.schema(name=schemas.STRING, n=schemas.LONG)
    table = KeyedTable(spark, str(tmp_path), schema, ["name"], batches_per_snapshot=3)
    for batch_id, name in [
        (0, "a"),
        (1, None),
        (1, None),
        (2, "a"),
        (3, "b"),
        (3, "b"),
        (4, None),
    ]:
        updates_df = make_df(spark, [{"name": name, "n": 1}], schema)
        table.upsert(
            updates_df,
            batch_id,
            lambda df: df.groupBy("name").sum("n").toDF("name", "n"),
        )
    assert_same_rows(table.read(), [("a", 2), ("b", 1), (None, 2)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
