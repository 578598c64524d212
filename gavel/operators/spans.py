"""Activity spans (gaps and islands): event sequences with no gap over a limit. Sessions are spans; outages are gaps.

Events are first aggregated into time slots no longer than the limit, so no gap within a slot can exceed it. This
bounds the rows per day for each customer or feed regardless of event volume, and only those rows are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lead

from gavel.functions import clock


def build_slot_spans(
    events: DataFrame, by: Sequence[str], time_col: str, max_gap: int, *measures: Column
) -> DataFrame:
    """Return ``span_start`` and ``span_end`` for each group and non-empty slot. ``max_gap`` is in microseconds."""
    slots = events.groupBy(*by, expr(clock.floor_to(time_col, max_gap)).alias("slot"))
    return slots.agg(
        F.min(time_col).alias("span_start"),
        F.max(time_col).alias("span_end"),
        *measures
    ).drop("slot")


def merge_spans(
    spans: DataFrame, by: Sequence[str], max_gap: int | Column, *measures: Column
) -> DataFrame:
    """Merge spans within a group that overlap or are at most ``max_gap`` apart, aggregating ``measures``."""
    window = Window.partitionBy(*by).orderBy("span_start", "span_end")
    prev_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = expr(clock.micros_between("reached", "span_start")) > max_gap
    numbered = spans.withColumn("reached", prev_max_end).withColumn(
        "span", count_if(is_new_span).over(window)
    )
    bounds = F.min("span_start").alias("span_start"), F.max("span_end").alias(
        "span_end"
    )
    return numbered.groupBy(*by, "span").agg(*bounds, *measures).drop("span")


def with_next_start(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``next_start``, the start of the next span in the group, or null for the last span."""
    return spans.withColumn(
        "next_start",
        lead("span_start").over(Window.partitionBy(*by).orderBy("span_start")),
    )
