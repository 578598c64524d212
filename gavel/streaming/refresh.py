"""Scheduled, audited refreshes that run while trades continue to arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gavel.plans.refresh import run_audited_incremental_refresh, run_audited_refresh
from gavel.sources.store import Store
from gavel.streaming import runner

REFRESH_PERIOD = "5 minutes"


def start_periodic_refresh(
    trades: DataFrame,
    instruments: DataFrame,
    store: Store,
    every: str | None = REFRESH_PERIOD,
) -> StreamingQuery:
    """Append each batch of raw ``trades`` to the raw table, then run an audited full refresh.

    Any backlog is processed in back-to-back batches before the schedule begins. A failed refresh is logged and does
    not block the next one.
    """
    landing = store.landing()
    job = landing.job("periodic_refresh")

    def load_and_refresh(batch_df: DataFrame, batch_id: int) -> None:
        landing.check_current()
        landing.raw.append(batch_df, runner.batch_load_name(batch_id, "trades"))
        run_audited_refresh(landing.raw, instruments, store)

    if every and not runner.get_active_query(store.spark, job):
        runner.start(trades, job, load_and_refresh).awaitTermination()
    return runner.start(trades, job, load_and_refresh, every)


def start_refresh_on_arrival(
    instruments: DataFrame,
    store: Store,
    every: str | None = REFRESH_PERIOD,
    incremental: bool = True,
) -> StreamingQuery:
    """Run an audited refresh whenever a loader, backfill or replay appended to the raw table since the last trigger.

    An ``incremental`` refresh rebuilds only the affected dates and matches a full refresh at far lower cost.
    """
    store.landing().raw.create()

    def refresh(_arrivals: DataFrame, _batch_id: int) -> None:
        if incremental:
            run_audited_incremental_refresh(instruments, store)
        else:
            run_audited_refresh(store.landing().raw, instruments, store)

    return runner.start(
        store.arrivals(), store.job("refresh_on_arrival"), refresh, every
    )
