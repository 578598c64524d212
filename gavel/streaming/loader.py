"""Raw table loading from the queue or archived files, and late message reporting."""

import hashlib
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from gavel import schemas
from gavel.operators import delivery
from gavel.operators import landing as decoding
from gavel.session import run_concurrently
from gavel.sources import files
from gavel.sources.scans import file_stream
from gavel.sources.store import Landing, Store
from gavel.sources.tables import AppendOnlyTable
from gavel.streaming import runner
from gavel.streaming.dedup import start_dedup_stream


def start_loader(
    messages: DataFrame, landing: Landing, every: str | None = None, job: str = "loader"
) -> StreamingQuery:
    """Append messages whose ``payload`` matches the landing schema to the raw table, and dead-letter the rest.

    Redeliveries are kept, and empty loads are not written. While ``job`` is running, no process can start a second
    loader. A reset by any process terminates it.
    """
    decode = decoding.decode_all_string if landing.as_text else decoding.decode_typed

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing.check_current()
        load_name = runner.batch_load_name(batch_id, job)
        decoded_df = batch_df.withColumn(
            "payload", expr("if(failed_fields IS NULL, NULL, payload)")
        ).persist()
        try:
            row_counts = decoded_df.selectExpr(
                "count_if(failed_fields IS NULL)", "count(failed_fields)"
            ).first()
            append_tasks = (
                lambda: landing.raw.append(decoding.to_raw_rows(decoded_df), load_name),
                lambda: landing.dead_letters.append(
                    decoding.dead_letters(decoded_df), load_name
                ),
            )
            run_concurrently(landing.spark, *compress(append_tasks, row_counts))
        finally:
            decoded_df.unpersist()

    landing.raw.create()
    files.make_folder(landing.spark, landing.dead_letters.path)
    deliveries = messages.select(
        [name for name in messages.columns if name in ("message_id", "payload")]
    )
    return runner.start(decode(deliveries), landing.job(job), load_batch, every)


def stop_loader(landing: Landing, job: str = "loader") -> None:
    """Stop this session's loader on ``landing``, if it is running."""
    active_query = runner.get_active_query(landing.spark, landing.job(job))
    if active_query:
        active_query.stop()


def backfill_from_json_files(source_dir: str, landing: Landing) -> None:
    """Load the JSON Lines files in ``source_dir`` that no earlier backfill processed, dead-lettering malformed lines."""
    source_dir = files.qualify_path(landing.spark, source_dir)
    lines_df = file_stream(landing.spark).text(source_dir).toDF("payload")
    job = f"backfill-{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"
    start_loader(lines_df, landing, job=job).awaitTermination()


def late_messages_table(store: Store) -> AppendOnlyTable:
    """Return the table of messages that reached the queue late, with one row per message ID."""
    return AppendOnlyTable(
        store.spark, store.path("late_messages"), schemas.LATE_MESSAGES
    )


def start_late_report(
    messages: DataFrame,
    store: Store,
    max_lag_minutes: int = delivery.MAX_LAG_MINUTES,
    watermark: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Report messages published more than ``max_lag_minutes`` after their trade, without duplicates."""
    late_df = delivery.late_messages(messages, max_lag_minutes)
    append_batch = runner.make_append_handler(late_messages_table(store))
    key_cols = ["ingested_at", "message_id"]
    return start_dedup_stream(
        late_df,
        key_cols,
        "ingested_at",
        store.job("late_messages"),
        append_batch,
        watermark,
        every,
    )


def start_late_routing(
    messages: DataFrame,
    store: Store,
    max_lag_minutes: int = delivery.MAX_LAG_MINUTES,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start the loader and the late message report. Late messages are still loaded like any others."""
    report_query = start_late_report(messages, store, max_lag_minutes, every=every)
    return [start_loader(messages, store.landing(), every), report_query]
