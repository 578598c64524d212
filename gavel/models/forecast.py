"""Forecast next week's trade counts per sector and hour."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gavel.functions import clock

HOURS_PER_WEEK = 7 * 24
BASELINE_HOURS = 3 * HOURS_PER_WEEK


def hourly_flow_forecast(
    trades: DataFrame, cutoff: datetime, memory_weeks: float = 8
) -> DataFrame:
    """Return forecast, baseline and actual trade counts per sector for the 168 hours starting at ``cutoff``.

    Only sectors with trades before ``cutoff`` are included. The forecast is a Poisson model with sector, weekday and
    hour-of-day factors, fitted in closed form: the sector's weekly volume times the weekday's and the hour's shares of
    market volume. Pooling seasonality across sectors and days makes it robust to a single outage.

    All earlier trades are used, with time decay: a trade that is ``memory_weeks`` old has half weight, and one stamped
    by an unset clock has negligible weight. The baseline is the hourly mean of the last three weeks.
    """
    week_micros = HOURS_PER_WEEK * clock.HOUR

    def decay_weight(days_ago: str) -> str:
        return f"1 / (1 + pow(({days_ago} div 7) / {memory_weeks}D, 2))"

    micros_since_cutoff = clock.micros_between(
        clock.timestamp_literal(cutoff), "event_time"
    )
    offsets = trades.selectExpr("sector", f"{micros_since_cutoff} AS elapsed").filter(
        col("elapsed") < week_micros
    )
    with_age = offsets.withColumn(
        "days_ago", expr(f"if(elapsed < 0, (-1 - elapsed) div {clock.DAY}, NULL)")
    )
    slot_stats = with_age.groupBy(
        "sector", expr(f"pmod(elapsed, {week_micros}) div {clock.HOUR} AS slot")
    ).agg(
        expr(f"sum({decay_weight('days_ago')}) AS learnt"),
        expr("collect_set(days_ago) AS days"),
        expr(
            f"count_if(elapsed BETWEEN {-BASELINE_HOURS * clock.HOUR} AND -1) AS recent"
        ),
        expr("count_if(elapsed >= 0) AS actual"),
    )
    sector_stats = slot_stats.groupBy("sector").agg(
        expr("sum(learnt) AS learnt"),
        expr("array_distinct(flatten(collect_list(days))) AS days"),
        expr(f"sum(recent) / {BASELINE_HOURS} AS baseline_events"),
        expr(
            "map_from_entries(collect_list(struct(slot, struct(learnt, actual)))) AS week"
        ),
    )
    market_days = "sort_array(array_distinct(flatten(collect_list(days) OVER ())))"
    sector_hours = (
        sector_stats.filter("learnt > 0")
        .selectExpr("*", f"{market_days} AS market_days")
        .selectExpr(
            "*",
            f"7 * learnt / aggregate(market_days, 0D, (seen, day) -> seen + {decay_weight('day')}) AS weekly",
        )
        .selectExpr("*", f"explode(sequence(0L, {HOURS_PER_WEEK - 1})) AS slot")
        .selectExpr(
            "sector",
            "weekly",
            "baseline_events",
            f"{clock.add_micros(clock.timestamp_literal(cutoff), f'slot * {clock.HOUR}')} AS hour_start",
            "zeroifnull(try_element_at(week, slot).learnt) AS learnt",
            "zeroifnull(try_element_at(week, slot).actual) AS actual_events",
        )
    )
    weekday_volume = (
        f"sum(learnt) OVER (PARTITION BY {clock.weekday_name('hour_start')})"
    )
    hour_volume = f"sum(learnt) OVER (PARTITION BY {clock.hour_of_day('hour_start')})"
    return sector_hours.selectExpr(
        "*", f"{weekday_volume} * {hour_volume} AS rhythm"
    ).selectExpr(
        "sector",
        "hour_start",
        "actual_events",
        "baseline_events",
        "zeroifnull(try_divide(weekly * rhythm, sum(rhythm) OVER (PARTITION BY sector))) AS forecast_events",
    )
