"""Test message decoding, landing and recovery. All payloads, including malformed ones, are synthetic."""

import json
import os
import shutil

import pytest

from gavel import schemas
from gavel.operators import landing as decoding
from gavel.plans import recovery, refresh, views
from gavel.queries import landing as queries
from gavel.sources import dataset, scans
from gavel.sources.instruments import default_instruments
from gavel.sources.store import Store
from gavel.sources.tables import Table
from gavel.streaming import lease, loader, runner
from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import (
    MALFORMED_JSON,
    EDGE_CASE_TOKENS,
    NON_TRADE_JSON,
    OVERSIZED_FIELDS,
    utc_time,
    append_parquet_file,
    make_df,
    message,
    make_trade_json,
)
from tests.faults import failing_append

PAYLOADS = [
    *(
        make_trade_json(**{key: token})
        for key in [*schemas.WIRE_KEYS.values(), "extra"]
        for token in EDGE_CASE_TOKENS
    ),
    *(
        '{"note": ["a:", ":1.5"], "cliente": [], "precio": 1, '
        + make_trade_json(cliente=token)[1:]
        for token in EDGE_CASE_TOKENS
    ),
    make_trade_json(cliente="1.50", nota=json.dumps('"a": 1, ' * 50_000)),
    '\n{"cli\\u0065nte" :\t1.0e0 , "PRECIO": "x"} ',
    *(make_trade_json(**fields) for fields in OVERSIZED_FIELDS),
    make_trade_json(
        cliente='"' + "n" * 60_000 + '"',
        producto="1.50",
        **{'\\"ñ' * 30_000: '{"' + "k" * 60_000 + '": 1}'},
    ),
    make_trade_json(**{"k" * 60_000 + "\\q": "1"}),
    *MALFORMED_JSON,
    *NON_TRADE_JSON,
]


def messages(spark, payloads):
    return make_df(
        spark,
        [message(*indexed_payload) for indexed_payload in enumerate(payloads)],
        schemas.QUEUE_MESSAGES,
    ).repartition(1)


def assert_landed_as_text(payload, row):
    for column, value in plain.parse_trade_fields(payload).items():
        if isinstance(value, list | dict):
            assert (
                json.loads(row[column])
                == json.loads(payload, parse_constant=str)[schemas.WIRE_KEYS[column]]
            )
        elif row[column] != value:
            assert (
                column in ("price", "amount")
                and float(row[column]) == float(value)
                and not row[column].isdigit()
            )


def test_typed_decoding_matches_reference(spark):
    decoded_df = decoding.decode_typed(messages(spark, PAYLOADS))
    outcomes = [
        (message_id, payload, plain.land(payload))
        for message_id, payload in enumerate(PAYLOADS)
    ]
    expected_dead_letters = [row for row in outcomes if isinstance(row[2], str)]
    assert_same_rows(
        decoding.dead_letters(decoded_df).drop("failed_at"), expected_dead_letters
    )
    assert_same_rows(
        decoding.to_raw_rows(decoded_df),
        [row for *_, row in outcomes if isinstance(row, tuple)],
    )


def test_lists_all_failed_fields_in_column_order(spark):
    payload = make_trade_json(
        fecreg="20240101", cantidad="2.0", id_cliente="[1]", precio="-1", genero='"X"'
    )
    assert (
        decoding.decode_typed(messages(spark, [payload])).first().failed_fields
        == "customer_id,quantity,event_time"
    )


def test_all_string_decoding_rejects_only_non_object_payloads(spark):
    for row in decoding.decode_all_string(messages(spark, PAYLOADS)).collect():
        assert row.failed_fields == (
            None if plain.parse_trade_fields(row.payload) else "payload"
        )
        if not row.failed_fields:
            assert_landed_as_text(row.payload, row)


@pytest.fixture
def queue(spark, tmp_path):
    """Return a stream with one valid message delivered twice and one message with a type mismatch."""
    rows = [message(1, make_trade_json())] * 2 + [
        message(2, make_trade_json(cantidad="2.0"))
    ]
    append_parquet_file(tmp_path / "queue", rows, schemas.QUEUE_MESSAGES)
    return Table(spark, str(tmp_path / "queue"), schemas.QUEUE_MESSAGES).stream()


def counts(landing):
    return tuple(
        recovery.diagnose_landing(
            landing.raw, landing.dead_letters, landing.replayed
        ).counts.first()
    )


def test_loader_resumes_after_failure_between_raw_and_dead_letter_writes(
    store, queue, tmp_path
):
    landing = store.landing()
    assert counts(landing) == (0, 0, True)
    with failing_append(landing.dead_letters.path):
        loader.start_loader(queue, landing).awaitTermination()
    assert counts(landing) == (2, 0, False)

    append_parquet_file(
        tmp_path / "queue", [message(3, make_trade_json())], schemas.QUEUE_MESSAGES
    )
    loader.start_loader(queue, landing).awaitTermination()
    assert counts(landing) == (3, 1, True)


def test_reset_stops_single_active_loader_and_reloads_as_text(store, queue):
    loader_query = loader.start_loader(queue, store.landing(), every="100 milliseconds")
    loader_query.processAllAvailable()
    assert loader.start_loader(queue, store.landing()).runId == loader_query.runId

    recovery.reset_landing(queue, store).awaitTermination()
    assert not loader_query.isActive
    assert counts(store.landing()) == (3, 0, False)
    assert_same_rows(
        store.landing().raw.read().select("quantity"), [("2",), ("2",), ("2.0",)]
    )

    recovery.reset_landing(queue, store, as_text=False).awaitTermination()
    assert counts(store.landing()) == (2, 1, True)


def test_loader_fails_after_another_process_resets_landing(store, queue):
    stale_landing = store.landing()
    store.open_landing(as_text=True)
    with pytest.raises(Exception, match="superseded"):
        loader.start_loader(queue, stale_landing).awaitTermination()
    assert counts(stale_landing) == (0, 0, True)


def test_views_read_new_raw_table_after_reset(spark, store, queue):
    row_counts_sql = (
        "SELECT raw_rows, (SELECT count(*) FROM {0}live_operations) FROM {0}quality"
    )
    loader.start_loader(queue, store.landing()).awaitTermination()
    store.landing().raw.append(
        decoding.to_raw_rows(
            decoding.decode_typed(messages(spark, [make_trade_json(monto="5")] * 5))
        )
    )
    refresh.run_transform(store.landing().raw, default_instruments(spark), store)
    views.publish_views(store, "after_reset")
    assert collect_rows(spark.sql(row_counts_sql.format(""))) == [(7, 2)]

    recovery.reset_landing(queue, store).awaitTermination()
    assert collect_rows(spark.sql(row_counts_sql.format(""))) == [(3, 1)]
    store.landing().raw.append(
        decoding.to_raw_rows(
            decoding.decode_all_string(messages(spark, [make_trade_json(monto="9")]))
        )
    )
    assert collect_rows(spark.sql(row_counts_sql.format(""))) == [(4, 2)]
    assert collect_rows(
        spark.newSession().sql(row_counts_sql.format("after_reset."))
    ) == [(4, 2)]


def test_reset_not_needed_after_replay_recovers_all_dead_letters(store, queue):
    landing = store.landing()
    loader.start_loader(queue, landing).awaitTermination()
    assert counts(landing) == (2, 1, True)
    recovery.replay_dead_letters(landing.dead_letters.read(), landing)
    assert counts(landing) == (3, 0, False)


def start_loader_in_other_session(spark, store, tmp_path):
    other_session = spark.newSession()
    queue = Table(
        other_session, str(tmp_path / "queue"), schemas.QUEUE_MESSAGES
    ).stream()
    return loader.start_loader(queue, Store(other_session, store.root).landing())


def test_other_session_cannot_start_concurrent_loader(spark, store, queue, tmp_path):
    loader_query = loader.start_loader(queue, store.landing(), every="100 milliseconds")
    try:
        with pytest.raises(RuntimeError, match="running already"):
            start_loader_in_other_session(spark, store, tmp_path)
        loader_query.processAllAvailable()
    finally:
        loader_query.stop()
    assert counts(store.landing()) == (2, 1, True)


def test_crashed_loader_lease_expires(spark, store, queue, tmp_path, monkeypatch):
    stale_lease = lease.Lease.take(
        spark, f"{store.landing().job('loader').records}/lease"
    )
    monkeypatch.setattr(lease, "LEASE_SECONDS", 0.01)
    start_loader_in_other_session(spark, store, tmp_path).awaitTermination()
    assert counts(store.landing()) == (2, 1, True)
    with pytest.raises(RuntimeError, match="taken over"):
        stale_lease.check_held()


def test_missing_checkpoint_raises_instead_of_skipping_rows(store, queue):
    loader.start_loader(queue, store.landing()).awaitTermination()
    shutil.rmtree(store.landing().job("loader").checkpoint)
    with pytest.raises(RuntimeError, match="is lost"):
        loader.start_loader(queue, store.landing())


def test_valid_batch_creates_no_dead_letter_load(spark, store, tmp_path):
    append_parquet_file(
        tmp_path / "queue", [message(1, make_trade_json())], schemas.QUEUE_MESSAGES
    )
    start_loader_in_other_session(spark, store, tmp_path).awaitTermination()
    assert (
        store.landing().dead_letters.loads() == []
        and store.landing().dead_letters.read().isEmpty()
    )


def test_starting_stream_leaves_session_config_unchanged(spark, store, queue):
    loader.start_loader(queue, store.landing()).awaitTermination()
    assert not any(spark.conf.get(key, None) for key in runner.STATE_SETTINGS)


def test_backlog_is_processed_in_bounded_batches(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(scans, "BATCH_BYTES_PER_PARTITION", 1)
    for message_id in range(3):
        append_parquet_file(
            tmp_path / "queue",
            [message(message_id, make_trade_json())],
            schemas.QUEUE_MESSAGES,
        )
    backlog_df = Table(spark, str(tmp_path / "queue"), schemas.QUEUE_MESSAGES).stream()
    loader_query = loader.start_loader(backlog_df, store.landing())
    loader_query.awaitTermination()
    assert loader_query.lastProgress.batchId == 2 and counts(store.landing()) == (
        3,
        0,
        False,
    )


def test_reset_query_loads_every_json_object(spark, awkward_dir):
    decoded_df = decoding.decode_all_string(
        dataset.read(spark, awkward_dir, "queue_messages")
    )
    assert_same_rows(
        queries.reset_landing_as_text(spark, awkward_dir),
        decoding.to_raw_rows(decoded_df),
    )


def test_backfill_loads_each_file_once_regardless_of_age(store, tmp_path):
    archive_dir = tmp_path / "archive"
    landing = store.landing()
    (archive_dir / "older").mkdir(parents=True)
    (archive_dir / "a.jsonl").write_text(
        f"{make_trade_json()}\n\n{make_trade_json()}\noops\n"
    )
    loader.backfill_from_json_files(str(archive_dir), landing)
    (archive_dir / "older" / "b.jsonl").write_text(make_trade_json())
    os.utime(archive_dir / "older" / "b.jsonl", (1e9, 1e9))
    for path_variant in (str(archive_dir), f"file://{archive_dir}/"):
        loader.backfill_from_json_files(path_variant, landing)
    assert counts(landing) == (3, 2, True)


def test_replay_loads_each_payload_once_even_if_interrupted(spark, store):
    recoverable = make_trade_json(cantidad='" 3.00 "', fecreg='"31/01/2024 23:00:00"')
    unrecoverable = [
        make_trade_json(cantidad="2.5"),
        make_trade_json(cantidad="2e0"),
        make_trade_json(fecreg='"30/02/2024 10:00:00"'),
    ]
    dead_letters_df = messages(
        spark,
        [
            recoverable,
            recoverable,
            make_trade_json(cantidad="20000000.0"),
            *unrecoverable,
        ],
    )
    landing = store.landing()
    with failing_append(landing.quarantine.path):
        recovery.replay_dead_letters(dead_letters_df, landing)
    recovery.replay_dead_letters(dead_letters_df, landing)
    report_df = recovery.replay_dead_letters(dead_letters_df, landing)

    expected_outcomes = [(2, True, 100.5), (1, True, 100.5)] + [(1, False, None)] * 3
    assert_same_rows(
        report_df.select("failures", "recovered", "price"), expected_outcomes
    )
    expected_recovered = [
        (3, utc_time("2024-01-31 23:00:00")),
        (20_000_000, utc_time("10:00:00")),
    ]
    assert_same_rows(
        landing.raw.read().select("quantity", "event_time"), expected_recovered
    )
    assert_same_rows(
        landing.quarantine.read().select("payload"), list(zip(unrecoverable))
    )
