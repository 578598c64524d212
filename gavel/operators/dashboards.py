"""Queries over the live view for the market and operations dashboard tiles.

Every tile takes the user's filters as optional lists of values. A row must match each list that is set, by exact value;
nulls never match.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from gavel.functions import money
from gavel.operators import ordering
from gavel.operators.levels import roll_up
from gavel.operators.marts import (
    price_statistics,
    totals_rollup_exprs,
    aggregate_totals,
    with_avg_ticket,
)


@dataclass(frozen=True)
class MarketFilters:
    """Filter selections for the market dashboard."""

    product: Collection[str] | None = None
    sector: Collection[str] | None = None


@dataclass(frozen=True)
class OperationsFilters:
    """Filter selections for the operations dashboard."""

    payment_method: Collection[str] | None = None
    day_part: Collection[str] | None = None
    hour: Collection[int] | None = None


def apply_filters(
    live_view: DataFrame, filters: MarketFilters | OperationsFilters | None
) -> DataFrame:
    """Return the rows of the live view that match ``filters``."""
    for name, selected_values in asdict(filters).items() if filters else ():
        if selected_values is not None:
            live_view = live_view.filter(col(name).isin(list(selected_values)))
    return live_view


def revenue_ranking(
    live_view: DataFrame, filters: MarketFilters | None = None
) -> DataFrame:
    """Rank products by revenue, overall and within each sector, breaking ties by ascending product name."""
    product_totals = aggregate_totals(
        apply_filters(live_view, filters), "product", "sector"
    )
    sort_keys = [desc("total_amount"), asc_nulls_last("product")]
    return ordering.add_global_and_group_row_numbers(
        product_totals, "sector", sort_keys, "overall_rank", "sector_rank"
    )


def price_volatility(
    live_view: DataFrame, filters: MarketFilters | None = None
) -> DataFrame:
    """Return the price range and coefficient of variation per product, with no minimum trade count."""
    statistics = price_statistics(
        apply_filters(live_view, filters), ["product", "sector"]
    )
    return statistics.select("product", "sector", "n_events", "price_range", "price_cv")


def revenue_scorecard(
    live_view: DataFrame, filters: MarketFilters | None = None
) -> DataFrame:
    """Return trade count and revenue overall, per sector and per product. Empty input still yields the overall row."""
    totals = aggregate_totals(apply_filters(live_view, filters), "sector", "product")
    rollup = roll_up(
        totals,
        {"all": [], "sector": ["sector"], "product": ["sector", "product"]},
        totals_rollup_exprs(),
    )
    zero_row = live_view.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS n_events, 0 AS total_amount"
    )
    combined = rollup.unionByName(zero_row, allowMissingColumns=True)
    return combined.groupBy("level", "sector", "product").agg(*totals_rollup_exprs())


def minute_series(
    live_view: DataFrame, filters: OperationsFilters | None = None
) -> DataFrame:
    """Return trade count and revenue for each minute that has trades, in chronological order."""
    return aggregate_totals(apply_filters(live_view, filters), "minute").orderBy(
        "minute"
    )


def payment_mix(
    live_view: DataFrame, filters: OperationsFilters | None = None
) -> DataFrame:
    """Break down revenue by payment method: overall, per day part and per hour of the day."""
    totals = aggregate_totals(
        apply_filters(live_view, filters), "day_part", "hour", "payment_method"
    )
    grouping_sets = {"all": [], "day_part": ["day_part"], "hour": ["day_part", "hour"]}
    mix = with_avg_ticket(
        roll_up(totals, grouping_sets, totals_rollup_exprs(), by=["payment_method"])
    )
    group_revenue = F.sum("total_amount").over(
        Window.partitionBy("level", "day_part", "hour")
    )
    with_revenue = mix.withColumn("revenue", group_revenue)
    return with_revenue.selectExpr(
        *mix.columns, f"{money.percent('total_amount', 'revenue')} AS amount_pct"
    )


def gender_mix(
    live_view: DataFrame, filters: OperationsFilters | None = None
) -> DataFrame:
    """Break down trade count and revenue by the trade's gender: overall and per payment method, day part and both."""
    totals = aggregate_totals(
        apply_filters(live_view, filters), "payment_method", "day_part", "gender"
    )
    grouping_sets = {
        "all": [],
        "payment_method": ["payment_method"],
        "day_part": ["day_part"],
        "both": ["payment_method", "day_part"],
    }
    return roll_up(totals, grouping_sets, totals_rollup_exprs(), by=["gender"])
