"""Command-line interface with one command per job. Cluster settings come from spark-submit or spark-defaults.conf."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.functions.clock import DAY_PARTS
from gavel.operators import (
    cleaning,
    dashboards,
    enrichment,
    quality,
    refreshes,
    reports,
)
from gavel.operators import landing as decoding
from gavel.operators.ingest import DEFAULT_SOURCE
from gavel.plans import compaction, incremental, recovery, views
from gavel.plans.feed import feed_to_marts
from gavel.plans.refresh import run_transform
from gavel.queries.catalog import QUERIES
from gavel.session import build_session
from gavel.sources.instruments import load_instruments
from gavel.sources.store import Store
from gavel.sources.tables import Table
from gavel.streaming import horizon, loader
from gavel.streaming.catalog import LIVE_TABLES
from gavel.streaming.ingest import start_ingest
from gavel.streaming.refresh import REFRESH_PERIOD, start_refresh_on_arrival

MAX_DISPLAY_ROWS = 100

# argparse settings for each command parameter. An option is required unless the command defines a default.
OPTIONS = {
    "store": dict(help="root folder of the store"),
    "payloads": dict(help="Parquet table of request bodies"),
    "messages": dict(
        help="Parquet table of queue messages (default: the store's own messages)"
    ),
    "instruments": dict(
        help="Parquet table of products and sectors (default: the store's, or else the built-in one)"
    ),
    "raw": dict(
        help="Parquet table of raw trades (default: the store's own raw table)"
    ),
    "raw_as_text": dict(
        help="the table given by --raw has string columns only", action="store_true"
    ),
    "typed": dict(
        help="open a typed landing and not an all-string one", action="store_true"
    ),
    "source": dict(help="label of the feed"),
    "every": dict(help="keep running with this period, such as '1 minute'"),
    "full": dict(
        help="rebuild every day, and not only those that new arrivals touch",
        action="store_true",
    ),
    "history": dict(help="Parquet table of clean trades from a batch load"),
    "database": dict(help="database of the session's catalog"),
    "table": dict(help="one of %(choices)s", choices=LIVE_TABLES, metavar="TABLE"),
    "watermark": dict(
        help="bound the state by dropping rows later than this, such as '3 days'"
    ),
    "statement": dict(help="SQL over the store's tables and views"),
    "product": dict(help="show only these products", nargs="+"),
    "sector": dict(help="show only these sectors", nargs="+"),
    "payment_method": dict(help="show only these payment methods", nargs="+"),
    "day_part": dict(
        help="show only these parts of the day", nargs="+", choices=DAY_PARTS
    ),
    "hour": dict(help="show only these hours of the UTC day", nargs="+", type=int),
    "archive": dict(help="folder of JSON-lines files"),
    "name": dict(help="name of the query", choices=QUERIES, metavar="NAME"),
    "data": dict(help="dataset folder, which holds <table>.parquet"),
    "output": dict(
        help="write whole results to this new folder as Parquet, instead of showing their first rows"
    ),
}


def feed(
    store: Store,
    payloads: str,
    instruments: str | None = None,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Ingest and load new request payloads, rebuild the tables and show the data quality report."""
    payload_stream = Table(store.spark, payloads, schemas.PAYLOADS).stream()
    _show(
        feed_to_marts(
            payload_stream, _load_instruments(store, instruments), store, source
        )
    )


def ingest(
    store: Store, payloads: str, source: str = DEFAULT_SOURCE, every: str | None = None
) -> None:
    """Parse request payloads into messages, rejected records and request summaries."""
    start_ingest(
        Table(store.spark, payloads, schemas.PAYLOADS).stream(), store, source, every
    ).awaitTermination()


def land(store: Store, messages: str | None = None, every: str | None = None) -> None:
    """Load messages into the raw table, routing those with type errors to the dead-letter table."""
    loader.start_loader(
        _get_message_table(store, messages).stream(), store.landing(), every
    ).awaitTermination()


def transform(
    store: Store,
    raw: str | None = None,
    raw_as_text: bool = False,
    instruments: str | None = None,
) -> None:
    """Rebuild the curated table and the marts, log the run and show the data quality report."""
    _show(
        run_transform(
            _get_raw_table(store, raw, raw_as_text),
            _load_instruments(store, instruments),
            store,
        )
    )


def keep_fresh(
    store: Store,
    instruments: str | None = None,
    every: str = REFRESH_PERIOD,
    full: bool = False,
) -> None:
    """Run a scheduled, audited refresh of the affected days as new trades arrive."""
    start_refresh_on_arrival(
        _load_instruments(store, instruments), store, every, not full
    ).awaitTermination()


def catch_up(store: Store, instruments: str | None = None) -> None:
    """Rebuild only the days affected by new records."""
    rebuilt_days = incremental.rebuild_touched_days(
        store, _load_instruments(store, instruments)
    )
    print("Rebuilt days:", ", ".join(rebuilt_days) or "none")


def merge(store: Store, messages: str | None = None) -> None:
    """Upsert trades from queue messages into the store's clean table by business key."""
    raw_df = decoding.to_raw_rows(
        decoding.decode_typed(_get_message_table(store, messages).read())
    )
    _show(
        incremental.merge_into_clean(store, cleaning.clean_trades(raw_df))
        .groupBy("change")
        .count()
    )


def live(
    store: Store,
    table: str,
    messages: str | None = None,
    watermark: str | None = None,
    every: str | None = None,
    output: str | None = None,
) -> None:
    """Update a live table from the store's raw table or from queue messages, and show it."""
    job = LIVE_TABLES[table]
    if job.from_queue and not messages:
        raise SystemExit(f"The table {table} is fed from the queue; pass --messages.")
    if watermark and not job.takes_watermark:
        raise SystemExit(f"The table {table} takes no watermark.")
    options = {"every": every} | ({"watermark": watermark} if watermark else {})
    if job.from_queue:
        job.start(
            _get_message_table(store, messages).stream(), store, **options
        ).awaitTermination()
    else:
        job.follow_landing(store, **options)
    _write_or_show(job.read(store), output)
    print(
        "Rows dropped as too late:",
        horizon.count_dropped_rows(store.spark, store.job(table)),
    )


def attach_history(store: Store, history: str) -> None:
    """Load historical batch data into the store so that the integrated view includes it."""
    views.attach_history(Table(store.spark, history, schemas.CLEAN).read(), store)


def publish(store: Store, database: str) -> None:
    """Publish the five views of a transformed store to a database for other sessions and dashboards."""
    views.publish_views(store, database)


def sql(
    store: Store,
    statement: str,
    raw: str | None = None,
    raw_as_text: bool = False,
    output: str | None = None,
) -> None:
    """Run a SQL statement over raw, curated, the three marts, instruments, history, run_log and the five views."""
    _write_or_show(
        views.query_store(_get_raw_table(store, raw, raw_as_text), store, statement),
        output,
    )


def report(store: Store, output: str | None = None) -> None:
    """Build the business reports from the stored marts and check data freshness."""
    products_df = store.product_mart.read()
    results = {
        "Products by revenue": reports.top_products_by_revenue(products_df),
        "Products by price range": reports.top_volatile_products(products_df),
        "Revenue by payment method": reports.payment_share(store.payment_mart.read()),
        "The last hour": reports.revenue_pulse(store.minute_mart.read()),
        "Flow": quality.flow_monitor(store.curated.read()),
    }
    _write_or_show_all(results, output)


def market(
    store: Store,
    product: list[str] | None = None,
    sector: list[str] | None = None,
    output: str | None = None,
) -> None:
    """Show the market dashboard, including rows loaded since the last rebuild."""
    operations_df = _load_live_operations(store)
    filters = dashboards.MarketFilters(product, sector)
    tiles = {
        "Revenue": dashboards.revenue_scorecard(operations_df, filters).orderBy(
            "total_amount", ascending=False
        ),
        "Ranking": dashboards.revenue_ranking(operations_df, filters).orderBy(
            "overall_rank"
        ),
        "Price volatility": dashboards.price_volatility(operations_df, filters).orderBy(
            "price_range", ascending=False
        ),
    }
    _write_or_show_all(tiles, output)


def operations(
    store: Store,
    payment_method: list[str] | None = None,
    day_part: list[str] | None = None,
    hour: list[int] | None = None,
    output: str | None = None,
) -> None:
    """Show the operations dashboard, including rows loaded since the last rebuild."""
    operations_df = _load_live_operations(store)
    filters = dashboards.OperationsFilters(payment_method, day_part, hour)
    tiles = {
        "Minutes": dashboards.minute_series(operations_df, filters).orderBy(
            "minute", ascending=False
        ),
        "Payment methods": dashboards.payment_mix(operations_df, filters).filter(
            "level = 'all'"
        ),
        "Gender": dashboards.gender_mix(operations_df, filters).filter("level = 'all'"),
    }
    _write_or_show_all(tiles, output)


def incidents(store: Store, output: str | None = None) -> None:
    """Show the periods in which refreshes failed or never ran, latest first."""
    _write_or_show(
        refreshes.refresh_incidents(store.run_log.read_or_empty()).orderBy(
            "last_ok_at", ascending=False
        ),
        output,
    )


def diagnose(store: Store) -> None:
    """Show loaded and rejected row counts, whether a reset is needed, the latest raw rows and superseded folders."""
    landing = store.landing()
    diagnosis = recovery.diagnose_landing(
        landing.raw, landing.dead_letters, landing.replayed
    )
    _show(diagnosis.counts, f"Landing {landing.path}")
    _show(diagnosis.newest_rows, "Newest raw rows")
    print("Superseded folders:", *store.superseded() or ["none"], sep="\n")


def reset(
    store: Store,
    messages: str | None = None,
    typed: bool = False,
    every: str | None = None,
) -> None:
    """Create an empty landing zone (all-string by default) and reload all messages."""
    recovery.reset_landing(
        _get_message_table(store, messages).stream(), store, not typed, every
    ).awaitTermination()


def replay(store: Store) -> None:
    """Repair recoverable dead-letter records and load them into the raw table."""
    landing = store.landing()
    _show(
        recovery.replay_dead_letters(landing.dead_letters.read_or_empty(), landing)
        .groupBy("recovered")
        .count()
    )


def backfill(store: Store, archive: str) -> None:
    """Backfill from archived JSON-lines files, loading each file only once."""
    loader.backfill_from_json_files(archive, store.landing())


def compact(store: Store) -> None:
    """Write a compacted copy of the raw table by day, which batch jobs and views read instead of the small files."""
    _show(
        compaction.partition_report(compaction.compact_landing(store)).orderBy(
            "event_date"
        )
    )


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query over a dataset folder."""
    _write_or_show(QUERIES[name](spark, data), output)


def queries() -> None:
    """List the named queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query_fn)}")


COMMANDS = (
    *(feed, ingest, land, transform, keep_fresh, catch_up, merge, live, attach_history),
    *(report, market, operations, sql, publish, query, queries),
    *(diagnose, incidents, reset, replay, backfill, compact),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if "store" in options:
        options["store"] = Store(build_session(), options["store"])
    if command is query:
        options["spark"] = build_session()
    command(**options)


def _build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per function and one option per parameter."""
    parser = argparse.ArgumentParser(
        prog="gavel", description="Ingest, clean and analyse a feed of auction trades."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs
                )
    return parser


def _load_instruments(store: Store, path: str | None) -> DataFrame:
    return (
        Table(store.spark, path, schemas.INSTRUMENTS).read()
        if path
        else load_instruments(store)
    )


def _load_live_operations(store: Store) -> DataFrame:
    return enrichment.live_operations(
        store.landing().raw.read_or_empty(), load_instruments(store)
    )


def _get_raw_table(store: Store, path: str | None, as_text: bool) -> Table:
    return (
        Table(store.spark, path, schemas.RAW_TEXT if as_text else schemas.RAW)
        if path
        else store.landing().raw
    )


def _get_message_table(store: Store, path: str | None) -> Table:
    return Table(store.spark, path, schemas.QUEUE_MESSAGES) if path else store.messages


def _write_or_show(df: DataFrame, output: str | None, title: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df, title)


def _write_or_show_all(results: Mapping[str, DataFrame], output: str | None) -> None:
    """Show each result under its title, or write it to a subfolder named after the title."""
    for title, df in results.items():
        _write_or_show(
            df, output and f"{output}/{title.lower().replace(' ', '_')}", title
        )


def _show(df: DataFrame, title: str | None = None) -> None:
    if title:
        print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=60)
