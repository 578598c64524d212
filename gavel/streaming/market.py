"""Streaming market aggregates: the leaderboard, the ticker and the sliding-window pulse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, window
from pyspark.sql.streaming import StreamingQuery

from gavel.functions import clock
from gavel.operators import cleaning, ordering
from gavel.operators.marts import totals_rollup_exprs, aggregate_totals
from gavel.schemas import LONG, MONEY, MONEY_TOTAL, TIMESTAMP, schema
from gavel.sources.store import Store
from gavel.streaming import runner
from gavel.streaming.dedup import start_trade_key_dedup_stream
from gavel.streaming.keyed_table import KeyedTable

PULSE_STEP_MINUTES = 5


def _product_totals_table(store: Store) -> KeyedTable:
    table_schema = schema(
        product_id=LONG,
        n_events=LONG,
        total_amount=MONEY_TOTAL,
        last_event_time=TIMESTAMP,
    )
    return KeyedTable(
        store.spark, store.path("product_totals"), table_schema, ["product_id"]
    )


def start_leaderboard(
    raw: DataFrame, store: Store, watermark: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Maintain the trade count, revenue and latest trade time for each product."""

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id").agg(
            *totals_rollup_exprs(), F.max("last_event_time").alias("last_event_time")
        )

    def upsert_totals(trades: DataFrame, batch_id: int) -> None:
        batch_totals_df = aggregate_totals(
            trades, "product_id", last_event_time=F.max("event_time")
        )
        _product_totals_table(store).upsert(batch_totals_df, batch_id, merge_totals)

    return start_trade_key_dedup_stream(
        raw, store.job("leaderboard"), upsert_totals, watermark, every
    )


def leaderboard(store: Store) -> DataFrame:
    """Return product totals ranked by descending revenue, breaking ties by ascending product ID."""
    order_cols = [desc("total_amount"), "product_id"]
    return ordering.scan_in_order(
        _product_totals_table(store).read(),
        [],
        order_cols,
        revenue_rank=ordering.row_number(),
    )


def ticker(store: Store) -> KeyedTable:
    """Return the table of each product's latest price (the highest on ties) and all-time minimum and maximum prices."""
    table_schema = schema(
        product_id=LONG,
        last_event_time=TIMESTAMP,
        last_price=MONEY,
        min_price=MONEY,
        max_price=MONEY,
    )
    return KeyedTable(store.spark, store.path("ticker"), table_schema, ["product_id"])


def start_ticker(
    raw: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the ticker. Duplicates cannot change its min/max aggregates, so no deduplication state is needed."""

    def aggregate_quotes(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id").agg(
            expr("max(last_event_time) AS last_event_time"),
            expr("max(struct(last_event_time, last_price)).last_price AS last_price"),
            expr("min(min_price) AS min_price"),
            expr("max(max_price) AS max_price"),
        )

    def upsert_ticker(batch_df: DataFrame, batch_id: int) -> None:
        ticker(store).upsert(aggregate_quotes(batch_df), batch_id, aggregate_quotes)

    quotes = cleaning.get_valid_trades(raw).selectExpr(
        "product_id",
        "event_time AS last_event_time",
        "price AS last_price",
        "price AS min_price",
        "price AS max_price",
    )
    return runner.start(quotes, store.job("ticker"), upsert_ticker, every)


def _pulse_steps_table(store: Store) -> KeyedTable:
    table_schema = schema(step=TIMESTAMP, n_events=LONG, total_amount=MONEY_TOTAL)
    return KeyedTable(store.spark, store.path("pulse_steps"), table_schema, ["step"])


def start_sliding_pulse(
    raw: DataFrame, store: Store, watermark: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Maintain trade count and revenue per five-minute bucket, so a trade updates one bucket, not twelve windows."""
    bucket_col = expr(
        clock.floor_to("event_time", PULSE_STEP_MINUTES * clock.MINUTE)
    ).alias("step")

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("step").agg(*totals_rollup_exprs())

    def upsert_totals(trades: DataFrame, batch_id: int) -> None:
        _pulse_steps_table(store).upsert(
            aggregate_totals(trades, bucket_col), batch_id, merge_totals
        )

    return start_trade_key_dedup_stream(
        raw, store.job("sliding_pulse"), upsert_totals, watermark, every
    )


def sliding_pulse(store: Store, steps: int = 12) -> DataFrame:
    """Return trade count and revenue per non-empty sliding window of ``steps`` five-minute buckets (end exclusive)."""
    sliding_window = window(
        "step", f"{steps * PULSE_STEP_MINUTES} minutes", f"{PULSE_STEP_MINUTES} minutes"
    )
    window_totals_df = (
        _pulse_steps_table(store)
        .read()
        .groupBy(sliding_window)
        .agg(*totals_rollup_exprs())
    )
    return window_totals_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "n_events",
        "total_amount",
    )
