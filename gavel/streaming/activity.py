"""Customer sessions and feed stalls, both derived from activity spans that late data can extend or merge at any time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from gavel.functions import clock
from gavel.operators import quality, spans
from gavel.operators.enrichment import with_derived_columns
from gavel.operators.marts import totals_rollup_exprs
from gavel.schemas import DATE, LONG, MONEY_TOTAL, STRING, TIMESTAMP, schema
from gavel.sources.store import Store
from gavel.streaming import runner
from gavel.streaming.dedup import start_trade_key_dedup_stream
from gavel.streaming.keyed_table import DailyKeyedTable, KeyedTable

SESSION_GAP_MINUTES = 30

_SPAN = schema(span_start=TIMESTAMP, span_end=TIMESTAMP)
_CUSTOMER_DAY = ["customer_id", "event_date"]


def _daily_sessions_table(store: Store) -> DailyKeyedTable:
    """Return the table of sessions split at midnight, so a trade only affects its own date partition."""
    table_schema = schema(
        _SPAN,
        customer_id=LONG,
        event_date=DATE,
        n_events=LONG,
        total_amount=MONEY_TOTAL,
        max_pause=LONG,
    )
    return DailyKeyedTable(
        store.spark, store.path("sessions"), table_schema, _CUSTOMER_DAY, "span_start"
    )


def start_sessions(
    raw: DataFrame,
    store: Store,
    gap_minutes: int = SESSION_GAP_MINUTES,
    watermark: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each customer's trades, starting a new session after a gap of more than ``gap_minutes``."""
    max_gap_micros = gap_minutes * clock.MINUTE

    def merge_sessions(spans_df: DataFrame) -> DataFrame:
        return spans.merge_spans(
            spans_df, _CUSTOMER_DAY, max_gap_micros, *totals_rollup_exprs()
        ).withColumn("max_pause", lit(max_gap_micros))

    def upsert_sessions(trades: DataFrame, batch_id: int) -> None:
        agg_exprs = count("*").alias("n_events"), F.sum("amount").alias("total_amount")
        spans_df = spans.build_slot_spans(
            with_derived_columns(trades, "event_date"),
            _CUSTOMER_DAY,
            "event_time",
            max_gap_micros,
            *agg_exprs,
        )
        _daily_sessions_table(store).upsert(spans_df, batch_id, merge_sessions)

    return start_trade_key_dedup_stream(
        raw, store.job("sessions"), upsert_sessions, watermark, every
    )


def sessions(store: Store) -> DataFrame:
    """Return all sessions, including open ones, each bounded by its first and last trade."""
    merged_df = spans.merge_spans(
        _daily_sessions_table(store).read(),
        ["customer_id"],
        col("max_pause"),
        *totals_rollup_exprs(),
    )
    return merged_df.selectExpr(
        "customer_id",
        "span_start AS session_start",
        "span_end AS session_end",
        "n_events",
        "total_amount",
    )


def _feed_activity_table(store: Store) -> KeyedTable:
    table_schema = schema(_SPAN, source=STRING, next_start=TIMESTAMP)
    return KeyedTable(store.spark, store.path("stalls"), table_schema, ["source"])


def start_stall_alerts(
    messages: DataFrame,
    store: Store,
    max_idle: int = quality.MAX_IDLE_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Track the periods in which a source published nothing for more than ``max_idle`` whole minutes."""
    max_gap_micros = quality.max_idle_micros(max_idle)

    def merge_activity(spans_df: DataFrame) -> DataFrame:
        return spans.with_next_start(
            spans.merge_spans(spans_df, ["source"], max_gap_micros), ["source"]
        )

    def upsert_activity(batch_df: DataFrame, batch_id: int) -> None:
        _feed_activity_table(store).upsert(
            spans.build_slot_spans(batch_df, ["source"], "ingested_at", max_gap_micros),
            batch_id,
            merge_activity,
        )

    return runner.start(
        messages.select("source", "ingested_at"),
        store.job("stalls"),
        upsert_activity,
        every,
    )


def stalls(store: Store) -> DataFrame:
    """Return all stalls that have ended."""
    ended_df = _feed_activity_table(store).read().filter("next_start IS NOT NULL")
    idle_minutes_sql = clock.minutes_between("span_end", "next_start")
    return ended_df.selectExpr(
        "source",
        "span_end AS stalled_from",
        "next_start AS resumed_at",
        f"{idle_minutes_sql} AS minutes_idle",
    )
