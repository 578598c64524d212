"""The streaming minute mart in two variants: exact but revised by late data, or final with bounded state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from gavel import schemas
from gavel.operators import cleaning, integration
from gavel.operators.enrichment import collect_trade_dates, derived_column
from gavel.operators.marts import totals_rollup_exprs, aggregate_totals, with_avg_price
from gavel.schemas import BUSINESS_KEY, LONG, MONEY_TOTAL, STRING, TIMESTAMP, schema
from gavel.session import cached
from gavel.sources.store import Store
from gavel.sources.tables import AppendOnlyTable, DailyAppendOnlyTable
from gavel.streaming import runner
from gavel.streaming.horizon import Watermark
from gavel.streaming.keyed_table import DailyKeyedTable


def _survivors_table(store: Store) -> DailyAppendOnlyTable:
    """Return the history table of every row that was selected as its key's survivor during deduplication."""
    return DailyAppendOnlyTable(
        store.spark, store.path("minute_flow_survivors"), schemas.CLEAN
    )


def _minute_sums_table(store: Store) -> DailyKeyedTable:
    table_schema = schema(
        minute=TIMESTAMP,
        product=STRING,
        n_events=LONG,
        total_amount=MONEY_TOTAL,
        price_sum=MONEY_TOTAL,
    )
    return DailyKeyedTable(
        store.spark,
        store.path("minute_flow"),
        table_schema,
        ["minute", "product"],
        "minute",
    )


def _aggregate_minute_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("minute", "product").agg(
        *totals_rollup_exprs(), F.sum("price_sum").alias("price_sum")
    )


def _compute_minute_deltas(new_survivors: DataFrame) -> DataFrame:
    """Compute per-minute deltas that add the new survivors and retract the rows they replace."""
    deltas_sql = """stack(2, product, 1L, amount, price, replaced.product, -1L, -amount, -replaced.price)
        AS (product, n_events, total_amount, price_sum)"""
    return _aggregate_minute_sums(
        new_survivors.select(derived_column("minute"), expr(deltas_sql)).filter(
            "price_sum IS NOT NULL"
        )
    )


def start_minute_flow(
    raw: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain a minute mart that always matches the batch mart; each micro-batch reads only its own date partitions.

    Late rows are never dropped. A duplicate that outranks its key's current survivor replaces that row's contribution.
    """
    survivors_table = _survivors_table(store)

    def upsert_minute_sums(batch_df: DataFrame, batch_id: int) -> None:
        load_name = runner.batch_load_name(batch_id)
        with cached(cleaning.clean_trades(batch_df)) as incoming_df:
            existing_df = survivors_table.read_before(
                load_name, collect_trade_dates(incoming_df)
            ).join(incoming_df, list(BUSINESS_KEY), "left_semi")
            with cached(
                integration.merge_trades(existing_df, incoming_df).filter(
                    "change != 'unchanged'"
                )
            ) as changed_df:
                survivors_table.append(changed_df, load_name)
                _minute_sums_table(store).upsert(
                    _compute_minute_deltas(changed_df), batch_id, _aggregate_minute_sums
                )

    return runner.start(raw, store.job("minute_flow"), upsert_minute_sums, every)


def minute_flow(store: Store) -> DataFrame:
    """Return the current minute mart maintained by :func:`start_minute_flow`."""
    return with_avg_price(_minute_sums_table(store).read().filter("n_events > 0"))


def final_minutes_table(store: Store) -> AppendOnlyTable:
    """Return the table of one-minute windows finalized by the watermark."""
    return AppendOnlyTable(
        store.spark, store.path("final_minute_flow"), schemas.MINUTE_MART
    )


def start_final_minute_flow(
    raw: DataFrame, store: Store, lateness_minutes: int = 10, every: str | None = None
) -> StreamingQuery:
    """Append each minute's totals once, when the feed is ``lateness_minutes`` past it, then evict its state.

    Rows arriving after that are counted as dropped and left to the next full rebuild. No window closes before the
    backlog is processed or because of clock skew. On-time duplicates are resolved by the standard survivor order.
    """
    job = store.job("final_minute_flow")
    job_watermark = Watermark(
        cleaning.get_valid_trades(raw), "event_time", f"{lateness_minutes} minutes", job
    )
    key_cols = [
        unix_micros(name) if name == "event_time" else name
        for name in cleaning.TIME_FIRST_KEY
    ]
    survivor_expr = expr(f"min({cleaning.survivor_order()}) AS survivor")
    deduplicated_df = (
        job_watermark.timed()
        .groupBy(*key_cols, window("event_time", "1 minute"))
        .agg(survivor_expr)
    )
    trades = deduplicated_df.select(
        "window", "amount", "survivor.product", "survivor.price"
    )
    minute_totals_df = aggregate_totals(
        trades, "window", "product", price_sum=F.sum("price")
    ).withColumn("minute", col("window.start"))
    mart_df = with_avg_price(minute_totals_df).drop("window")
    return job_watermark.start(
        mart_df, runner.make_append_handler(final_minutes_table(store)), every, "append"
    )
