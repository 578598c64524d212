"""Full and incremental rebuilds of the stored tables.

Event time is part of the business key, so all duplicates of a trade fall on the same day and days are independent.
Deduplicating new rows against the stored row gives the same result as deduplicating the full history. Earlier raw
rows therefore need not be reread, and the cost scales with the affected days rather than the size of the raw table.
"""

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from gavel.functions.sql import literal
from gavel.operators import cleaning, enrichment, integration, marts
from gavel.schemas import TRADE_COLUMNS
from gavel.session import materialize, run_concurrently
from gavel.sources.scans import ensure_parallelism
from gavel.sources.store import Landing, Store
from gavel.sources.tables import Table, build_bookmark


def rebuild_all_days(
    raw: Table | DataFrame,
    instruments: DataFrame,
    store: Store,
    as_of: datetime | None = None,
) -> None:
    """Rebuild the curated table from all of ``raw`` (typed or all-string), then rebuild the marts.

    If ``raw`` is the store's own raw table, a bookmark is saved for :func:`rebuild_touched_days` to resume from.
    A load that arrives during this call may be processed by both, which does not affect the result.
    """
    landing = store.landing()
    loads = landing.raw.loads()
    raw_df = raw.read_for_parsing() if isinstance(raw, Table) else raw
    in_time_ranges = enrichment.is_broadcastable(instruments)
    store.curated.replace(
        enrichment.curated_operations(raw_df, instruments, as_of, in_time_ranges),
        in_time_ranges,
    )
    curated = store.curated.read()
    run_concurrently(
        store.spark,
        lambda: store.minute_mart.replace(marts.minute_mart(curated)),
        lambda: _roll_up_marts(marts.daily_sums(curated), instruments, store),
    )
    if isinstance(raw, Table) and raw.path == landing.raw.path:
        _record_progress(store, landing, build_bookmark(loads))


def rebuild_touched_days(store: Store, instruments: DataFrame) -> list[str]:
    """Rebuild and return the days that have new valid raw rows since the last full or incremental rebuild.

    Other days in the curated table are neither read nor written: marts that span all days are rolled up from stored
    daily sums. Falls back to a full rebuild if the tables were not built from the current raw table, such as after
    a reset. Applying dimension changes to the sectors of unaffected days requires a full refresh.
    """
    landing = store.landing()
    progress = store.rebuilds.last()
    if (progress.get("generation"), progress.get("curated")) != (
        landing.generation,
        store.curated.last_replacement(),
    ):
        if not landing.raw.loads():
            return []
        rebuild_all_days(landing.raw, instruments, store)
        return store.curated.days()

    new_loads = landing.raw.loads_after(progress["bookmark"])
    if not new_loads:
        return []
    days = _rebuild_affected_days(
        ensure_parallelism(landing.raw.read_loads(*new_loads)), instruments, store
    )
    _record_progress(store, landing, progress["bookmark"] | build_bookmark(new_loads))
    return days


def _record_progress(
    store: Store, landing: Landing, bookmark: Mapping[str, str]
) -> None:
    store.rebuilds.add(
        generation=landing.generation,
        curated=store.curated.last_replacement(),
        bookmark=bookmark,
    )


def _rebuild_affected_days(
    new_rows: DataFrame, instruments: DataFrame, store: Store
) -> list[str]:
    days = enrichment.collect_trade_dates(cleaning.get_valid_keys(new_rows))
    if not days:
        return days
    combined = (
        store.curated.read_days(days)
        .selectExpr(*TRADE_COLUMNS)
        .union(cleaning.get_valid_trades(new_rows))
    )
    store.curated.replace_days(
        enrichment.curate(cleaning.dedup_business_key(combined), instruments)
    )

    rebuilt = store.curated.read_days(days)
    other_days = store.daily_sums.read().filter(
        f"NOT {enrichment.is_in_dates('event_date', days)}"
    )
    run_concurrently(
        store.spark,
        lambda: store.minute_mart.replace_days(marts.minute_mart(rebuilt)),
        lambda: _roll_up_marts(
            marts.daily_sums(rebuilt).unionByName(other_days).hint("rebalance"),
            instruments,
            store,
        ),
    )
    return days


def _roll_up_marts(daily_sums: DataFrame, instruments: DataFrame, store: Store) -> None:
    store.daily_sums.replace(daily_sums)
    sums = store.daily_sums.read()
    run_concurrently(
        store.spark,
        lambda: store.product_mart.replace(
            marts.product_mart_from_daily_sums(
                enrichment.with_sector(sums, instruments)
            )
        ),
        lambda: store.payment_mart.replace(marts.payment_mart_from_daily_sums(sums)),
    )


def merge_into_clean(store: Store, trades: DataFrame) -> DataFrame:
    """Upsert clean ``trades`` into the store's clean table, and return the table with each row's change type.

    New keys are inserted, and existing rows are updated when the incoming row takes precedence. Only the days in
    ``trades`` are rewritten. An interrupted merge commits nothing, so it is safe to retry.
    """
    table = store.clean
    merge_id = literal(uuid.uuid4().hex)
    if table.exists():
        incoming = materialize(trades)
        merged = integration.merge_trades(
            table.read_days(enrichment.collect_trade_dates(incoming)), incoming
        )
        table.replace_days(merged.selectExpr("*", f"{merge_id} AS merge_id"))
    else:
        table.replace(
            trades.selectExpr("*", "'inserted' AS change", f"{merge_id} AS merge_id")
        )
    return table.read().selectExpr(
        *TRADE_COLUMNS, f"if(merge_id = {merge_id}, change, 'unchanged') AS change"
    )
