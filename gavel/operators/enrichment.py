"""Derived columns for clean trades, and the curated and live operations datasets built from them."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, upper

from gavel import schemas
from gavel.functions import clock, money
from gavel.functions.sql import literal, build_select_list
from gavel.operators.cleaning import clean_trades

UNCLASSIFIED = "Sin clasificar"
REALTIME = "REALTIME"
AMOUNT_TOLERANCE = Decimal("0.5")
MAX_BROADCAST_BYTES = 10 * 1024 * 1024

_BYTES_PER_LISTING = 64

DERIVED_COLUMNS = {
    "event_date": clock.utc_date("event_time"),
    "hour": clock.hour_of_day("event_time"),
    "weekday": clock.weekday_name("event_time"),
    "day_part": clock.day_part("event_time"),
    "computed_amount": money.round_to_cents(money.multiply_exact("price", "quantity")),
    "minute": clock.floor_to("event_time", clock.MINUTE),
    "hour_start": clock.floor_to("event_time", clock.HOUR),
}
SECTOR_RULE = {"sector": f"coalesce(sector, {literal(UNCLASSIFIED)})"}


def derived_column(name: str) -> Column:
    """Return the :data:`DERIVED_COLUMNS` expression for ``name``, aliased to that name."""
    return expr(DERIVED_COLUMNS[name]).alias(name)


def with_derived_columns(trades: DataFrame, *names: str) -> DataFrame:
    """Add the named :data:`DERIVED_COLUMNS`."""
    return trades.selectExpr(
        build_select_list(
            trades.columns, {name: DERIVED_COLUMNS[name] for name in names}
        )
    )


def collect_trade_dates(trades: DataFrame) -> list[str]:
    """Collect the sorted distinct trade dates. There is at most one per calendar day, so the result is bounded.

    Dates are ISO strings, as in partition names, because a bad timestamp can have a year outside Python's range.
    """
    dates = (
        trades.select(derived_column("event_date"))
        .distinct()
        .selectExpr("string(event_date) AS day")
    )
    return sorted(row.day for row in dates.collect())


def is_in_dates(date_expr: str, days: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether ``date_expr`` is in ``days``."""
    return (
        f"{date_expr} IN ({', '.join(f'DATE {literal(day)}' for day in days)})"
        if days
        else "false"
    )


def with_sector(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``sector`` with a case-insensitive lookup on ``product``. Duplicate listings resolve to the minimum sector.

    No broadcast hint is set: Spark broadcasts the dimension if it is small enough, and otherwise uses a shuffle join.
    """
    sectors = instruments.groupBy(upper("product").alias("listed_name")).agg(
        F.min("sector").alias("sector")
    )
    joined = df.join(sectors, expr("upper(product) = listed_name"), "left")
    return joined.selectExpr(build_select_list(df.columns, SECTOR_RULE))


def is_broadcastable(instruments: DataFrame) -> bool:
    """Return whether the dimension's estimated size is within the broadcast limit."""
    size_df = instruments.selectExpr(
        f"sum({_BYTES_PER_LISTING} + octet_length(concat_ws('', product, sector)))"
    )
    return (size_df.first()[0] or 0) <= MAX_BROADCAST_BYTES


def with_amount_consistency(
    trades: DataFrame, tolerance: Decimal = AMOUNT_TOLERANCE
) -> DataFrame:
    """Flag whether ``amount`` is within ``tolerance`` of ``computed_amount``, inclusive. No row is dropped."""
    within_tolerance = expr("abs(amount - computed_amount)") <= lit(tolerance)
    return trades.withColumn(
        "amount_consistent", coalesce(within_tolerance, lit(False))
    )


def with_lineage(
    trades: DataFrame, origin: str = REALTIME, as_of: datetime | None = None
) -> DataFrame:
    """Add the lineage columns ``origin`` and ``loaded_at``. The load time defaults to the current timestamp."""
    return trades.selectExpr(
        "*",
        f"{literal(origin)} AS origin",
        f"{clock.timestamp_literal(as_of)} AS loaded_at",
    )


def enrich(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the live view's columns to clean trades: calendar fields, day part, sector, computed amount and minute."""
    return with_derived_columns(
        with_sector(trades, instruments), *DERIVED_COLUMNS
    ).selectExpr(schemas.LIVE.names)


def live_operations(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Clean and enrich ``raw`` at read time, for dashboards."""
    return enrich(clean_trades(raw), instruments)


def curate(
    trades: DataFrame, instruments: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Enrich clean trades and project them to the curated table schema."""
    flagged = with_amount_consistency(enrich(trades, instruments))
    return with_lineage(flagged, as_of=as_of).selectExpr(schemas.CURATED.names)


def curated_operations(
    raw: DataFrame,
    instruments: DataFrame,
    as_of: datetime | None = None,
    in_time_ranges: bool = False,
) -> DataFrame:
    """Build the curated table rows from ``raw``, which may be typed or all-string.

    With ``in_time_ranges``, rows are range-partitioned by time and the dimension is broadcast to preserve that.
    """
    return curate(
        clean_trades(raw, in_time_ranges),
        broadcast(instruments) if in_time_ranges else instruments,
        as_of,
    )
