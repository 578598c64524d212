"""Price movement metrics per asset. To avoid skew, no step sends all of an asset's trades to a single task."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit

from gavel.functions import casts, clock, money
from gavel.operators import ordering
from gavel.operators.activity import with_trailing_blocks
from gavel.operators.enrichment import derived_column
from gavel.operators.reports import MIN_EVENTS_FOR_VOLATILITY
from gavel.operators.skew import join_summary
from gavel.schemas import BUSINESS_KEY
from gavel.session import materialize

# Sort order for an asset's trades. These columns and the product id form the business key, so there are no ties.
TRADE_ORDER = ("event_time", "customer_id", "amount")


def price_candles(trades: DataFrame) -> DataFrame:
    """Compute OHLC prices, volume and volume-weighted average price (VWAP) for each asset and hour with trades."""
    sortable_price = f"struct({', '.join(TRADE_ORDER)}, price)"
    vwap = "sum(double(price) * quantity) / sum(double(quantity))"
    return trades.groupBy("product_id", derived_column("hour_start")).agg(
        expr(f"min({sortable_price}).price AS open_price"),
        expr("max(price) AS high_price"),
        expr("min(price) AS low_price"),
        expr(f"max({sortable_price}).price AS close_price"),
        expr("count(*) AS n_events"),
        expr("try_sum(quantity) AS units"),
        expr(f"least(greatest({vwap}, min(price)), max(price)) AS weighted_price"),
    )


def rolling_price_volatility(
    trades: DataFrame,
    window_minutes: int = 60,
    min_events: int = MIN_EVENTS_FOR_VOLATILITY,
) -> DataFrame:
    """Compute the trailing-window price range and coefficient of variation for each asset and minute with trades.

    The window holds at most ``window_minutes`` one-minute summaries. Squared deviations are taken from the window
    mean, because a naive sum of squared prices would lose precision when large prices differ only slightly.
    """
    minute_stats = trades.groupBy("product_id", derived_column("minute")).agg(
        expr(
            "struct(count(*) AS n, avg(double(price)) AS mean, var_pop(price) AS variance) AS moments"
        ),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    window = (
        Window.partitionBy("product_id", "block")
        .orderBy("minute_number")
        .rangeBetween(1 - window_minutes, 0)
    )
    rolling_stats = with_trailing_blocks(minute_stats, window_minutes).withColumns(
        {
            "n_events": F.sum("moments.n").over(window),
            "price_sum": F.sum(expr("moments.n * moments.mean")).over(window),
            "price_range": F.max("high").over(window) - F.min("low").over(window),
            "parts": collect_list("moments").over(window),
        }
    )
    mean = "price_sum / n_events"
    sum_of_squares = f"aggregate(parts, 0D, (total, part) -> total + part.n * (part.variance + pow(part.mean - {mean}, 2)))"
    price_cv = f"""CASE
        WHEN n_events < {max(min_events, 2)} THEN NULL
        WHEN price_range = 0 THEN 0D
        ELSE sqrt({sum_of_squares} / (n_events - 1)) / ({mean})
    END"""
    return rolling_stats.filter("in_own_block").selectExpr(
        "product_id", "minute", "n_events", "price_range", f"{price_cv} AS price_cv"
    )


def price_jumps(trades: DataFrame, threshold_pct: Decimal = Decimal(5)) -> DataFrame:
    """Return trades whose price moved over ``threshold_pct`` percent from the asset's previous trade, of any age."""
    prices = trades.select(*BUSINESS_KEY, "price")
    lagged = ordering.scan_in_order(
        prices, ["product_id"], TRADE_ORDER, previous_price=ordering.lag("price")
    )
    jumps = lagged.filter(
        f"abs(price - previous_price) * 100 > previous_price * {Decimal(str(threshold_pct)):f}"
    )
    change_ratio = money.ratio("price - previous_price", "previous_price")
    return jumps.selectExpr(
        *prices.columns, "previous_price", f"{change_ratio} AS change_ratio"
    )


def arbitrage_and_drawdown(trades: DataFrame) -> DataFrame:
    """Compute, per asset and day, the maximum gain from buying and selling strictly later, and the maximum drawdown.

    No self-join is needed. A period's best pair lies either within one subperiod, or between a subperiod and the
    minimum or maximum of the preceding ones, so results roll up from timestamps to minutes and then to days.
    """
    timestamp_stats = trades.groupBy(
        "product_id", col("event_time").alias("start")
    ).agg(
        count("*").alias("n_events"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        lit(0).alias("best_gain"),
        lit(0.0).alias("max_drawdown"),
    )
    daily_stats = _merge_price_swings(
        _merge_price_swings(timestamp_stats, clock.MINUTE), clock.DAY
    )
    return daily_stats.selectExpr(
        "product_id",
        f"{clock.utc_date('start')} AS event_date",
        "n_events",
        "best_gain",
        "max_drawdown",
    )


def _merge_price_swings(subperiods: DataFrame, period_length: int) -> DataFrame:
    preceding_window = (
        Window.partitionBy("period", "product_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_extremes = subperiods.withColumn(
        "period", expr(clock.floor_to("start", period_length))
    ).withColumns(
        {
            "trough": F.min("low").over(preceding_window),
            "peak": F.max("high").over(preceding_window),
        }
    )
    period_stats = running_extremes.groupBy("period", "product_id").agg(
        expr("sum(n_events) AS n_events"),
        expr("min(low) AS low"),
        expr("max(high) AS high"),
        expr("max(greatest(best_gain, high - trough)) AS best_gain"),
        expr(
            f"max(greatest(max_drawdown, {money.ratio('peak - low', 'peak')})) AS max_drawdown"
        ),
    )
    return period_stats.withColumnRenamed("period", "start")


def robust_price_bands(
    trades: DataFrame, n_sigmas: float = 3.0, max_rounds: int = 20
) -> DataFrame:
    """Compute each asset's price statistics after iterative sigma clipping at ``n_sigmas`` standard deviations.

    The retained prices always form an interval, so the distinct prices are materialized once and each iteration
    only narrows one interval per unconverged asset and aggregates the prices inside it. ``rounds`` counts the
    iterations that removed outliers.
    """
    price_counts = materialize(
        trades.groupBy("product_id", "price").agg(count("*").alias("copies"))
    )
    inliers = price_counts.selectExpr(
        "*",
        "bigint(NULL) AS n_events",
        "0L AS rounds",
        f"{casts.to_money_decimal('0')} AS centre",
    )
    converged = []
    while True:
        bands = materialize(_compute_band_stats(inliers, n_sigmas, max_rounds))
        converged.append(bands.filter("is_settled"))
        unconverged = bands.filter("NOT is_settled").selectExpr(
            *("product_id", "n_events", "n_prices", "floor", "ceiling"),
            "rounds + int(narrows) AS rounds",
            "next_centre AS centre",
        )
        n_unconverged = unconverged.count()
        if n_unconverged == 0:
            break
        candidates = join_summary(
            price_counts, unconverged, ["product_id"], "n_prices", n_keys=n_unconverged
        )
        inliers = candidates.filter("price BETWEEN floor AND ceiling")

    return reduce(DataFrame.union, converged).select(
        "product_id",
        "n_events",
        "n_kept",
        "rounds",
        "mean_price",
        "stddev_price",
        "min_price",
        "max_price",
    )


def _compute_band_stats(
    prices: DataFrame, n_sigmas: float, max_rounds: int
) -> DataFrame:
    """Compute each asset's price statistics and its next clipping bounds, ``floor`` and ``ceiling``.

    Squared deviations are taken from ``centre``, the previous iteration's mean. If that is far enough from the current
    mean for the variance to lose precision, the bounds are left unchanged and the statistics are recomputed. The
    threshold includes a rounding tolerance, so a price exactly ``n_sigmas`` standard deviations away is retained.
    """
    offsets = prices.withColumn("offset", expr("double(price - centre)"))
    sums = offsets.groupBy("product_id", "rounds", "centre").agg(
        expr("coalesce(max(n_events), sum(copies)) AS n_events"),
        expr("count(*) AS n_prices"),
        expr("sum(copies) AS n_kept"),
        expr("sum(copies * offset) / sum(copies) AS drift"),
        expr("sum(copies * offset * offset) AS squares"),
        expr("min(price) AS min_price"),
        expr("max(price) AS max_price"),
    )
    return sums.selectExpr(
        "*",
        "if(min_price = max_price, double(min_price), centre + drift) AS mean_price",
        casts.to_money_decimal(
            "least(max_price, centre + CAST(drift AS DECIMAL(37, 17)))"
        )
        + " AS next_centre",
        "if(min_price = max_price, 0D, greatest(squares - n_kept * drift * drift, 0D)) AS scatter",
        "min_price = max_price OR scatter > 1e-4 * squares AS is_accurate",
        "sqrt(try_divide(scatter, n_kept - 1)) AS stddev_price",
        f"is_accurate AND scatter > 0 AND rounds < {max_rounds} AS may_narrow",
        f"if(may_narrow, {n_sigmas} * stddev_price * (1 + 1e-11), NULL) AS reach",
        "greatest(min_price, centre + CAST(drift - reach AS DECIMAL(37, 17))) AS floor",
        "least(max_price, centre + CAST(drift + reach AS DECIMAL(37, 17))) AS ceiling",
        "min_price < floor OR max_price > ceiling AS narrows",
        "is_accurate AND NOT narrows AS is_settled",
    )
