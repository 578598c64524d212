"""Registry of live tables by name, with each table's input stream, start function and reader."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gavel.sources.instruments import load_instruments
from gavel.sources.store import Store
from gavel.streaming import activity, dedup, loader, market, minute_flow

RESET_CHECK_SECONDS = 5


@dataclass(frozen=True)
class LiveTable:
    """A table that ``start(stream, store, every=...)`` maintains from either raw trades or queue messages."""

    start: Callable[..., StreamingQuery]
    read: Callable[[Store], DataFrame]
    from_queue: bool = False
    takes_watermark: bool = True

    def follow_landing(self, store: Store, **options) -> None:
        """Run the job on the store's raw table until it terminates, restarting on the new raw table after a reset."""
        while True:
            landing = store.landing()
            landing.raw.create()
            query = self.start(landing.raw.stream(), store, **options)
            while not query.awaitTermination(RESET_CHECK_SECONDS):
                if store.landing() != landing:
                    query.processAllAvailable()
                    query.stop()
            if store.landing() == landing:
                return


def _start_live_operations(raw: DataFrame, store: Store, **options) -> StreamingQuery:
    return dedup.start_live_operations(raw, load_instruments(store), store, **options)


def _make_table_reader(table_factory: Callable) -> Callable[[Store], DataFrame]:
    return lambda store: table_factory(store).read()


LIVE_TABLES = {
    "unique_trades": LiveTable(
        dedup.start_trade_dedup, _make_table_reader(dedup.unique_trades_table)
    ),
    "live_operations": LiveTable(
        _start_live_operations, _make_table_reader(dedup.live_table)
    ),
    "minute_flow": LiveTable(
        minute_flow.start_minute_flow, minute_flow.minute_flow, takes_watermark=False
    ),
    "final_minute_flow": LiveTable(
        minute_flow.start_final_minute_flow,
        _make_table_reader(minute_flow.final_minutes_table),
        takes_watermark=False,
    ),
    "leaderboard": LiveTable(market.start_leaderboard, market.leaderboard),
    "ticker": LiveTable(
        market.start_ticker, _make_table_reader(market.ticker), takes_watermark=False
    ),
    "sliding_pulse": LiveTable(market.start_sliding_pulse, market.sliding_pulse),
    "sessions": LiveTable(activity.start_sessions, activity.sessions),
    "stalls": LiveTable(
        activity.start_stall_alerts,
        activity.stalls,
        from_queue=True,
        takes_watermark=False,
    ),
    "unique_messages": LiveTable(
        dedup.start_message_dedup,
        _make_table_reader(dedup.unique_messages_table),
        from_queue=True,
    ),
    "late_messages": LiveTable(
        loader.start_late_report,
        _make_table_reader(loader.late_messages_table),
        from_queue=True,
    ),
}
