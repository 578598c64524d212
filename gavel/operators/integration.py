"""Combine and reconcile batch history with the real-time feed, and upsert incoming trades into stored trades."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gavel.functions.sql import literal
from gavel.operators.cleaning import (
    TIME_FIRST_KEY,
    dedup_window,
    dedup_business_key,
    survivor_order,
)
from gavel.operators.enrichment import REALTIME, derived_column
from gavel.schemas import ATTRIBUTES, TRADE_COLUMNS

BATCH = "BATCH"

_ATTRIBUTES_STRUCT = f"struct({', '.join(ATTRIBUTES)})"


def union_sources(realtime: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Union both sources, tagging each row with its ``origin``. ``history`` is optional and used as is."""
    tagged = realtime.selectExpr(*TRADE_COLUMNS, f"{literal(REALTIME)} AS origin")
    if history is None:
        return tagged
    return tagged.unionByName(
        history.selectExpr(*TRADE_COLUMNS, f"{literal(BATCH)} AS origin")
    )


def dedup_source_priority(tagged: DataFrame) -> DataFrame:
    """Deduplicate by business key, preferring batch history over real-time rows. Key comparison is null-safe."""
    return dedup_business_key(tagged, first_by=["origin"])


def integrated_sources(
    realtime: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Union and deduplicate both sources. ``realtime`` need not be deduplicated first, which saves a shuffle."""
    return dedup_source_priority(union_sources(realtime, history))


def source_reconciliation(realtime: DataFrame, history: DataFrame) -> DataFrame:
    """Count the batch-only, real-time-only, matching and conflicting business keys per day.

    Both sources may contain duplicates: a single aggregation (one shuffle) picks each source's surviving row per key.
    """
    combined = union_sources(realtime, history).withColumn(
        "attributes", expr(survivor_order())
    )
    survivors = combined.groupBy(*TIME_FIRST_KEY).agg(
        expr(f"min(attributes) FILTER (WHERE origin = {literal(BATCH)}) AS batch"),
        expr(
            f"min(attributes) FILTER (WHERE origin = {literal(REALTIME)}) AS realtime"
        ),
    )
    return survivors.groupBy(derived_column("event_date")).agg(
        expr("count_if(realtime IS NULL) AS batch_only"),
        expr("count_if(batch IS NULL) AS realtime_only"),
        expr("count_if(batch = realtime) AS matching"),
        expr("count_if(batch != realtime) AS conflicting"),
    )


def merge_trades(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert clean ``incoming`` trades into ``stored`` trades, returning one row per business key.

    An incoming row replaces a stored row only if it sorts strictly earlier in the survivor order. ``change`` is
    'inserted', 'updated' or 'unchanged', and ``replaced`` holds the previous attributes of an updated row.
    """
    window = dedup_window(last_by=["is_new"])
    combined = stored.selectExpr(*TRADE_COLUMNS, "false AS is_new").union(
        incoming.selectExpr(*TRADE_COLUMNS, "true")
    )
    ranked = combined.selectExpr(
        "*",
        f"lead({_ATTRIBUTES_STRUCT}) OVER {window} AS loser",
        f"row_number() OVER {window} AS place",
    )
    return ranked.filter("place = 1").selectExpr(
        *TRADE_COLUMNS,
        "CASE WHEN NOT is_new THEN 'unchanged' WHEN loser IS NULL THEN 'inserted' ELSE 'updated' END AS change",
        "if(is_new, loser, NULL) AS replaced",
    )
