"""Trading activity over time. Trades are pre-aggregated, so window sizes are bounded by the number of time buckets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_date, zeroifnull

from gavel.functions import clock, money
from gavel.operators.enrichment import derived_column
from gavel.operators.marts import totals_rollup_exprs, aggregate_totals
from gavel.schemas import MONEY_TOTAL
from gavel.session import materialize

_MINUTES_PER_DAY = clock.DAY // clock.MINUTE
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def weekday_hour_activity(trades: DataFrame) -> DataFrame:
    """Return trade count, distinct customers and revenue for all 168 hours of the week, zero-filling empty hours."""
    customer_totals = aggregate_totals(
        trades, derived_column("weekday"), derived_column("hour"), "customer_id"
    )
    hours = trades.sparkSession.range(7 * 24, numPartitions=1)
    hour_spine = hours.selectExpr(f"timestamp_micros(id * {clock.HOUR}) AS event_time")
    zero_rows = hour_spine.select(
        derived_column("weekday"),
        derived_column("hour"),
        lit(0).alias("n_events"),
        lit(0).alias("total_amount"),
    )
    grouped = customer_totals.unionByName(zero_rows, allowMissingColumns=True).groupBy(
        "weekday", "hour"
    )
    heat_map = grouped.agg(
        count("customer_id").alias("n_customers"), *totals_rollup_exprs()
    )
    return heat_map.select("weekday", "hour", "n_events", "n_customers", "total_amount")


def sector_daily_revenue(trades: DataFrame) -> DataFrame:
    """Return each sector's daily revenue, market share and day-over-day growth (null if no trades the day before)."""
    previous_day_window = (
        Window.partitionBy("sector")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    daily_totals = aggregate_totals(trades, derived_column("event_date"), "sector")
    with_reference_totals = daily_totals.withColumns(
        {
            "market": F.sum("total_amount").over(Window.partitionBy("event_date")),
            "before": F.max("total_amount").over(previous_day_window),
        }
    )
    return with_reference_totals.selectExpr(
        *daily_totals.columns,
        f"{money.ratio('total_amount', 'market')} AS day_share",
        f"{money.ratio('total_amount - before', 'before')} AS growth",
    )


def with_trailing_blocks(minute_rows: DataFrame, window_minutes: int) -> DataFrame:
    """Prepare per-minute rows so that a trailing window of ``window_minutes`` can be partitioned by day.

    ``minute_number`` is minutes since the epoch and ``block`` is days since the epoch. Each row is replicated into
    every later block whose trailing windows include it, with ``in_own_block`` set to false.
    """
    numbered = minute_rows.withColumn(
        "minute_number", expr(f"unix_micros(minute) div {clock.MINUTE}")
    )
    own_block, last_block = (
        f"floor((minute_number + {offset}) / {_MINUTES_PER_DAY})"
        for offset in (0, window_minutes - 1)
    )
    replicated = numbered.selectExpr(
        "*", f"explode(sequence({own_block}, {last_block})) AS block"
    )
    return replicated.withColumn("in_own_block", expr(f"block = {own_block}"))


def gapless_minute_series(trades: DataFrame, trailing_minutes: int = 60) -> DataFrame:
    """Return totals, trailing revenue and cumulative revenue for every minute of each day that has trades."""
    minute_totals = materialize(aggregate_totals(trades, derived_column("minute")))
    daily_totals = minute_totals.groupBy(
        expr(clock.floor_to("minute", clock.DAY)).alias("day")
    ).agg(*totals_rollup_exprs())
    prior_revenue = F.sum("total_amount").over(
        Window.orderBy("day").rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    minute_spine = (
        daily_totals.select(
            "day", zeroifnull(prior_revenue).cast(MONEY_TOTAL).alias("opening")
        )
        .selectExpr("*", f"explode(sequence(0L, {_MINUTES_PER_DAY - 1})) AS elapsed")
        .selectExpr(
            "opening",
            f"{clock.add_micros('day', f'elapsed * {clock.MINUTE}')} AS minute",
        )
    )
    gap_filled = minute_spine.join(minute_totals, "minute", "left").fillna(0)

    def cumulative_revenue(
        minutes_ago: int, amount_expr: str = "total_amount"
    ) -> Column:
        window = (
            Window.partitionBy("block")
            .orderBy("minute_number")
            .rangeBetween(_UNBOUNDED_PRECEDING, -minutes_ago)
        )
        return zeroifnull(F.sum(expr(amount_expr)).over(window)).cast(MONEY_TOTAL)

    series = with_trailing_blocks(gap_filled, trailing_minutes).withColumns(
        {
            "trailing_amount": cumulative_revenue(0)
            - cumulative_revenue(trailing_minutes),
            "running_amount": col("opening")
            + cumulative_revenue(0, "if(in_own_block, total_amount, 0)"),
        }
    )
    return series.filter("in_own_block").select(
        *minute_totals.columns, "trailing_amount", "running_amount"
    )
