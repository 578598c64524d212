"""Named views for SQL users and dashboards.

A view created from a DataFrame caches its file listing at creation time. These views are defined as SQL over paths,
which Spark resolves on every read, so they reflect later appends and rebuilds by any process. The three jobs that
change data locations (reset, compaction and attaching history) recreate the views.
"""

import threading
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.functions.sql import literal, build_select_list
from gavel.operators import cleaning, enrichment, integration, quality
from gavel.schemas import ATTRIBUTES, BUSINESS_KEY, TRADE_COLUMNS
from gavel.session import run_concurrently
from gavel.sources import files
from gavel.sources.store import Store
from gavel.sources.tables import Table

# Session config key that records which store's raw table backs the temporary views.
_VIEW_STORE_CONF_KEY = "gavel.views.store"
# Temporary views are shared by the threads of a session.
_view_lock = threading.RLock()


def _live_operations_sql(raw: Table, instruments: Table) -> str:
    """Build the SQL for the live view of cleaned and enriched trades.

    Deduplicates with an aggregate rather than a window, so Spark can prune it when a query needs only keys or counts.
    """
    key_columns = ", ".join(cleaning.TIME_FIRST_KEY)
    label_exprs = build_select_list(TRADE_COLUMNS, cleaning.LABEL_RULES)
    unpack_exprs = build_select_list(
        TRADE_COLUMNS, {name: f"survivor.{name}" for name in ATTRIBUTES}
    )
    cast_exprs = build_select_list(TRADE_COLUMNS, cleaning.money_cast_rules(raw.schema))
    enrich_exprs = build_select_list(
        TRADE_COLUMNS, enrichment.DERIVED_COLUMNS | enrichment.SECTOR_RULE
    )
    return f"""
        WITH checkable AS (SELECT {", ".join(cleaning.validation_columns(raw.schema))} FROM {raw.as_sql()}),
        valid AS (SELECT {", ".join(label_exprs)} FROM checkable WHERE {cleaning.IS_VALID}),
        grouped AS (SELECT {key_columns}, min({cleaning.survivor_order()}) AS survivor FROM valid GROUP BY {key_columns}),
        survivors AS (SELECT {", ".join(unpack_exprs)} FROM grouped),
        clean AS (SELECT {", ".join(cast_exprs)} FROM survivors),
        sectors AS (SELECT upper(product) AS listed_name, min(sector) AS sector FROM {instruments.as_sql()} GROUP BY 1),
        enriched AS (SELECT {", ".join(enrich_exprs)} FROM clean LEFT JOIN sectors ON upper(product) = listed_name)
        SELECT {", ".join(schemas.LIVE.names)} FROM enriched"""


def _integrated_sources_sql(store: Store) -> str:
    columns = ", ".join(TRADE_COLUMNS)
    realtime_sql = f"SELECT {columns}, {literal(enrichment.REALTIME)} AS origin FROM {store.curated.as_sql()}"
    if not store.history.exists():
        return realtime_sql
    union_sql = f"{realtime_sql} UNION ALL SELECT {columns}, {literal(integration.BATCH)} FROM {store.history.as_sql()}"
    ranked_sql = f"SELECT *, row_number() OVER {cleaning.dedup_window(['origin'])} AS copy_number FROM ({union_sql})"
    return f"SELECT {columns}, origin FROM ({ranked_sql}) WHERE copy_number = 1"


def _build_view_queries(raw: Table, store: Store) -> dict[str, str]:
    raw_sql = raw.as_sql()
    curated_sql = store.curated.as_sql()
    key_columns = ", ".join(BUSINESS_KEY)
    return {
        "quality": f"""
            SELECT {", ".join(build_select_list(["raw_rows", "clean_rows"], quality.DISCARD_RULES))}
            FROM (SELECT count(*) AS raw_rows, (SELECT count(*) FROM {curated_sql}) AS clean_rows FROM {raw_sql})""",
        "flow_monitor": f"""
            SELECT {", ".join(build_select_list(["last_event_time"], quality.flow_monitor_expressions()))}
            FROM (SELECT max(event_time) AS last_event_time FROM {curated_sql})""",
        "duplicate_audit": f"SELECT {key_columns}, count(*) AS repetitions FROM {raw_sql} GROUP BY ALL HAVING repetitions > 1",
        "integrated_sources": _integrated_sources_sql(store),
        "live_operations": _live_operations_sql(raw, store.instruments),
    }


def _create_views(
    spark: SparkSession, queries: Mapping[str, str], database: str | None = None
) -> None:
    view_prefix = f"VIEW `{database}`." if database else "TEMPORARY VIEW "
    statements = (
        f"CREATE OR REPLACE {view_prefix}{name} AS {query}"
        for name, query in queries.items()
    )
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in statements)
    )


def define_live_view(
    raw: Table, instruments: Table, name: str = "live_operations"
) -> None:
    """Create the temporary view ``name`` that cleans and enriches ``raw`` without materializing the result."""
    _create_views(raw.spark, {name: _live_operations_sql(raw, instruments)})


def define_views(raw: Table, store: Store) -> None:
    """Define ``quality``, ``flow_monitor``, ``duplicate_audit``, ``integrated_sources`` and ``live_operations``."""
    with _view_lock:
        _create_views(store.spark, _build_view_queries(raw, store))
        is_store_raw_table = raw.path == store.landing().raw.path
        store.spark.conf.set(
            _VIEW_STORE_CONF_KEY,
            files.qualify_path(store.spark, store.root) if is_store_raw_table else "",
        )


def query_views(raw: Table, store: Store, statement: str) -> DataFrame:
    """Define the five views, and return the result of a SQL ``statement`` over them."""
    with _view_lock:
        define_views(raw, store)
        return store.spark.sql(statement)


def query_store(raw: Table, store: Store, statement: str) -> DataFrame:
    """Run a SQL ``statement`` against the store's tables and views, some of which may not exist yet."""
    tables = {
        "raw": raw,
        "curated": store.curated,
        "mart_product": store.product_mart,
        "mart_payment_method": store.payment_mart,
        "mart_minute_flow": store.minute_mart,
        "instruments": store.instruments,
        "history": store.history,
        "run_log": store.run_log,
    }
    with _view_lock:
        for name, table in tables.items():
            table.read_or_empty().createOrReplaceTempView(name)
        has_view_sources = (
            store.curated.exists() and store.instruments.exists() and raw.exists()
        )
        return (
            query_views(raw, store, statement)
            if has_view_sources
            else store.spark.sql(statement)
        )


def publish_views(store: Store, database: str) -> None:
    """Create the five views as persistent views in ``database`` of the session's catalog."""
    if not database.replace("_", "").isalnum():
        raise ValueError(f"{database!r} is no name for a database.")
    location = files.qualify_path(store.spark, store.path(f"databases/{database}"))
    store.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {literal(location)}"
    )
    files.make_folder(store.spark, location)
    _create_views(
        store.spark, _build_view_queries(store.landing().raw, store), database
    )


def redefine_views(store: Store) -> None:
    """Recreate the store's published views, and its temporary views if this session has them."""
    for database in files.list_names(store.spark, store.path("databases")):
        if store.spark.catalog.databaseExists(database):
            publish_views(store, database)
    with _view_lock:
        if store.spark.conf.get(_VIEW_STORE_CONF_KEY, "") == files.qualify_path(
            store.spark, store.root
        ):
            define_views(store.landing().raw, store)


def attach_history(history_df: DataFrame, store: Store) -> None:
    """Overwrite the store's batch history with ``history_df`` and include it in the integrated view.

    Rows are stored unchanged and are not written to any other table.
    """
    store.history.replace(history_df)
    redefine_views(store)
