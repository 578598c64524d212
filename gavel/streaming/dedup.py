"""Deduplication of at-least-once message and trade streams.

State holds only keys, with money as exact decimals, so a job can continue from a typed landing to an all-string one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    current_timestamp,
    expr,
    row_number,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gavel import schemas
from gavel.operators import cleaning, enrichment
from gavel.sources.store import Job, Store
from gavel.sources.tables import AppendOnlyTable
from gavel.streaming import runner
from gavel.streaming.horizon import Watermark


def _track_seen_keys(stream_df: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Emit each key in a micro-batch, with ``is_repeat`` set if an earlier batch contained it. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task, whereas an aggregation combines them map-side.
    A key is new if and only if the first and last batches containing it have the same timestamp.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*key_cols).agg(
        expr("min(batch_time) < max(batch_time) AS is_repeat")
    )


def _track_seen_keys_with_watermark(
    job_watermark: Watermark, key_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`_track_seen_keys`, but evict a key's state once the watermark passes it.

    A key that excludes the time column is tracked in two overlapping windows, so any duplicate within the allowed
    lateness shares at least one of them.
    """
    time_col = job_watermark.time
    if time_col in key_cols:
        group_cols = [
            unix_micros(name).alias("micros") if name == time_col else name
            for name in key_cols
        ]
        seen_keys_df = _track_seen_keys(
            job_watermark.timed(), *group_cols, window(time_col, "1 minute")
        )
        return seen_keys_df.withColumn(time_col, timestamp_micros("micros"))
    lateness_micros = job_watermark.lateness_micros
    return _track_seen_keys(
        job_watermark.timed(),
        *key_cols,
        window(
            time_col,
            f"{2 * lateness_micros} microseconds",
            f"{lateness_micros} microseconds",
        ),
    )


def start_dedup_stream(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    job: Job,
    handler: runner.BatchHandler,
    watermark: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate on ``key_cols``, passing one full row per key to ``handler`` in the key's first micro-batch.

    Each batch is unioned with a marker row per previously seen key, which ranks first and suppresses that key's rows.
    For a new key, the first row in ascending order (nulls last) is kept. ``watermark`` applies to ``time_col``.
    """
    job_watermark = (
        Watermark(stream_df, time_col, watermark, job) if watermark else None
    )
    seen_keys_df = (
        _track_seen_keys_with_watermark(job_watermark, key_cols)
        if job_watermark
        else _track_seen_keys(stream_df, *key_cols)
    )
    marker_time_cols = (
        [col("window.end").alias(time_col)]
        if job_watermark and time_col not in key_cols
        else []
    )
    marked_df = stream_df.unionByName(
        seen_keys_df.filter("is_repeat").select(
            *key_cols, *marker_time_cols, "is_repeat"
        ),
        allowMissingColumns=True,
    )
    order_cols = [
        asc_nulls_last(name)
        for name in ("is_repeat", *stream_df.columns)
        if name not in key_cols
    ]

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranked_df = batch_df.withColumn(
            "copy_number",
            row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols)),
        )
        handler(
            ranked_df.filter("copy_number = 1 AND is_repeat IS NULL").select(
                stream_df.columns
            ),
            batch_id,
        )

    return (
        job_watermark.start(marked_df, deduplicate_batch, every)
        if job_watermark
        else runner.start(marked_df, job, deduplicate_batch, every)
    )


def start_trade_dedup_stream(
    raw: DataFrame,
    job: Job,
    handler: runner.BatchHandler,
    watermark: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Pass one valid, normalized row per business key in the ``raw`` stream to ``handler``."""
    trades = cleaning.get_valid_trades(raw)
    return start_dedup_stream(
        trades, cleaning.TIME_FIRST_KEY, "event_time", job, handler, watermark, every
    )


def start_trade_key_dedup_stream(
    raw: DataFrame,
    job: Job,
    handler: runner.BatchHandler,
    watermark: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each valid business key in the ``raw`` stream to ``handler`` once, without reading label columns."""
    keys_df = cleaning.with_decimal_money(cleaning.get_valid_keys(raw))
    key_cols = cleaning.TIME_FIRST_KEY
    if not watermark:
        return runner.start(
            _track_seen_keys(keys_df, *key_cols)
            .filter("NOT is_repeat")
            .select(*key_cols),
            job,
            handler,
            every,
        )
    job_watermark = Watermark(keys_df, "event_time", watermark, job)
    return job_watermark.start(
        _track_seen_keys_with_watermark(job_watermark, key_cols)
        .filter("NOT is_repeat")
        .select(*key_cols),
        handler,
        every,
    )


def unique_messages_table(store: Store) -> AppendOnlyTable:
    """Return the table holding the first message seen for each fingerprint."""
    return AppendOnlyTable(
        store.spark, store.path("unique_messages"), schemas.QUEUE_MESSAGES
    )


def start_message_dedup(
    messages: DataFrame,
    store: Store,
    watermark: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Store messages deduplicated by fingerprint, which removes both queue redeliveries and producer retries.

    With a ``watermark``, a retry within that delay is dropped, and one after more than twice the delay counts as new.
    """
    job = store.job("unique_messages")
    append_batch = runner.make_append_handler(unique_messages_table(store))
    return start_dedup_stream(
        messages, ["fingerprint"], "ingested_at", job, append_batch, watermark, every
    )


def unique_trades_table(store: Store) -> AppendOnlyTable:
    """Return the table holding the first valid row seen for each business key."""
    return AppendOnlyTable(store.spark, store.path("unique_trades"), schemas.CLEAN)


def start_trade_dedup(
    raw: DataFrame, store: Store, watermark: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Store deduplicated trades so that downstream streaming consumers can be stateless."""
    append_batch = runner.make_append_handler(unique_trades_table(store))
    return start_trade_dedup_stream(
        raw, store.job("unique_trades"), append_batch, watermark, every
    )


def live_table(store: Store) -> AppendOnlyTable:
    """Return the table that materializes the live view as rows arrive."""
    return AppendOnlyTable(store.spark, store.path("live_operations"), schemas.LIVE)


def start_live_operations(
    raw: DataFrame,
    instruments: DataFrame,
    store: Store,
    watermark: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new trade, cleaned and enriched, so that dashboards need not scan the raw table.

    When valid duplicates conflict, the first to arrive is kept; a full rebuild may choose a different one.
    """
    append_batch = runner.make_append_handler(live_table(store))

    def enrich_and_append(trades: DataFrame, batch_id: int) -> None:
        append_batch(enrichment.enrich(trades, instruments), batch_id)

    return start_trade_dedup_stream(
        raw, store.job("live_operations"), enrich_and_append, watermark, every
    )
