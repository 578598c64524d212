"""Queries that run a streaming job over an entire table and return its output once it terminates."""

from pyspark.sql import DataFrame, SparkSession

from gavel.operators.delivery import MAX_LAG_MINUTES
from gavel.queries import shared_sql as sql
from gavel.queries.base import instruments, query
from gavel.queries.refresh import MART_MINUTE_FLOW_SQL
from gavel.sources import dataset
from gavel.sources.store import Store
from gavel.streaming import activity, dedup, loader, market, minute_flow


@query
def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once message stream by fingerprint."""
    store = Store.scratch(spark)
    dedup.start_message_dedup(
        dataset.table(spark, data_dir, "queue_messages").stream(), store
    ).awaitTermination()
    deduped_df = dedup.unique_messages_table(store).read_or_empty()
    return deduped_df.select("fingerprint", "message_id", "payload", "ingested_at")


STREAM_DEDUP_MESSAGES_SQL = f"""
    SELECT fingerprint, message_id, payload, {sql.utc("ingested_at")} AS ingested_at
    FROM queue_messages QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY message_id) = 1"""


@query
def stream_dedup(
    spark: SparkSession, data_dir: str, watermark: str | None = None
) -> DataFrame:
    """Deduplicate the raw trade stream to one valid, normalized row per business key."""
    store = Store.scratch(spark)
    raw_stream = dataset.stream(spark, data_dir, "raw_trades")
    dedup.start_trade_dedup(raw_stream, store, watermark).awaitTermination()
    return dedup.unique_trades_table(store).read_or_empty()


STREAM_DEDUP_SQL = f"{sql.WITH_TRADES} SELECT {sql.TRADE_OUTPUT_COLUMNS} FROM clean"


@query
def stream_live_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and enrich trades as they arrive."""
    store = Store.scratch(spark)
    raw_stream = dataset.stream(spark, data_dir, "raw_trades")
    dedup.start_live_operations(
        raw_stream, instruments(spark, data_dir), store
    ).awaitTermination()
    return dedup.live_table(store).read_or_empty()


STREAM_LIVE_OPERATIONS_SQL = f"""{sql.WITH_TRADES}
    SELECT * REPLACE ({sql.MONEY_AS_DOUBLES}, computed_amount::DOUBLE AS computed_amount) FROM live"""


@query
def stream_minute_flow_watermarked(
    spark: SparkSession, data_dir: str, lateness_minutes: int = 10
) -> DataFrame:
    """Compute final per-minute product totals with bounded state. Windows that are still open are not emitted."""
    store = Store.scratch(spark)
    raw_stream = dataset.stream(spark, data_dir, "raw_trades")
    minute_flow.start_final_minute_flow(
        raw_stream, store, lateness_minutes
    ).awaitTermination()
    return minute_flow.final_minutes_table(store).read_or_empty()


# The watermark starts at the epoch, and ends ten minutes before the latest minute that a quorum of rows has reached.
STREAM_MINUTE_FLOW_WATERMARKED_SQL = f"""{MART_MINUTE_FLOW_SQL}
    HAVING minute >= TIMESTAMP '1970-01-01' AND minute + INTERVAL 10 MINUTE < (
        SELECT max(date_trunc('minute', event_time))
        FROM (SELECT event_time, count(*) OVER () AS n FROM valid WHERE event_time >= TIMESTAMP '1970-01-01'
            QUALIFY n >= 3 AND row_number() OVER (ORDER BY event_time DESC) >= least(greatest(0.02 * n, 20), n / 2)))"""


@query
def stream_sliding_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade counts and revenue over 60-minute windows that slide every five minutes."""
    store = Store.scratch(spark)
    market.start_sliding_pulse(
        dataset.stream(spark, data_dir, "raw_trades"), store
    ).awaitTermination()
    return market.sliding_pulse(store)


STREAM_SLIDING_PULSE_SQL = f"""{sql.WITH_TRADES}
    SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, {sql.TOTALS}
    FROM (SELECT amount, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(5 * unnest(range(12))) AS window_start
        FROM clean)
    GROUP BY window_start"""


@query
def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's trades as they arrive."""
    store = Store.scratch(spark)
    activity.start_sessions(
        dataset.stream(spark, data_dir, "raw_trades"), store
    ).awaitTermination()
    return activity.sessions(store)


STREAM_CUSTOMER_SESSIONS_SQL = f"""{sql.WITH_TRADES},
    paused AS (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS pause FROM clean),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER in_time AS number
        FROM paused WINDOW in_time AS (PARTITION BY customer_id ORDER BY event_time))
    SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, {sql.TOTALS}
    FROM numbered GROUP BY customer_id, number"""


@query
def stream_late_routing(
    spark: SparkSession, data_dir: str, max_lag_minutes: int = MAX_LAG_MINUTES
) -> DataFrame:
    """Ingest all messages and return those that reached the queue late, so reported metrics can be corrected."""
    store = Store.scratch(spark)
    for stream in loader.start_late_routing(
        dataset.stream(spark, data_dir, "queue_messages"), store, max_lag_minutes
    ):
        stream.awaitTermination()
    return loader.late_messages_table(store).read_or_empty()


STREAM_LATE_ROUTING_SQL = f"""{sql.WITH_DELIVERIES}
    SELECT DISTINCT message_id, customer_id, product_id, event_time, {sql.utc("ingested_at")} AS ingested_at,
        (epoch_us(ingested_at) - epoch_us(event_time)) // 1000000 AS lag_seconds
    FROM landed WHERE epoch_us(ingested_at) > epoch_us(event_time + INTERVAL 5 MINUTE)"""


@query
def stream_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a feed published nothing for more than five minutes."""
    store = Store.scratch(spark)
    activity.start_stall_alerts(
        dataset.table(spark, data_dir, "queue_messages").stream(), store
    ).awaitTermination()
    return activity.stalls(store)


STREAM_STALL_ALERTS_SQL = f"""
    SELECT *, date_sub('minute', stalled_from, resumed_at) AS minutes_idle
    FROM (SELECT source, {sql.utc("ingested_at")} AS stalled_from,
            lead(stalled_from) OVER (PARTITION BY source ORDER BY ingested_at) AS resumed_at
        FROM queue_messages)
    WHERE minutes_idle > 5"""
