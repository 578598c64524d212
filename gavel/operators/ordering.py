"""Skew-resistant ranks, running totals and lag/lead for groups of any size.

A window function sends each group to one task, which fails when one product or customer holds a third of the data,
or when the group is the whole table. These operators range-partition the rows evenly by sort order instead. Each
partition is scanned independently, and a one-row summary propagates its state to the group's other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import DataType

from gavel.schemas import LONG
from gavel.session import materialize

_SLICE = "_slice"
_POSITION = "_position"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A distributed window function: summarize each partition, propagate the summaries, then compute each row."""

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return Scan(
        count("*"),
        lambda counts, window: F.sum(counts).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda offset, window: zeroifnull(offset) + F.row_number().over(window),
    )


def running_sum(column: str, dtype: DataType = LONG) -> Scan:
    """Return a scan for the cumulative sum of ``column`` per group, including the current row, as ``dtype``."""
    return Scan(
        F.sum(column),
        lambda sums, window: F.sum(sums)
        .over(window.rowsBetween(*_PRECEDING_FRAME))
        .cast(dtype),
        lambda offset, window: zeroifnull(offset)
        + F.sum(column).over(window.rowsBetween(*_CUMULATIVE_FRAME)).cast(dtype),
    )


def group_sum(column: str) -> Scan:
    """Return a scan for the sum of ``column`` over the whole group."""
    return Scan(
        F.sum(column),
        lambda sums, window: F.sum(sums).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        lambda total, _: total,
    )


def lag(column: str) -> Scan:
    """Return a scan for the previous row's value (null in a group's first row). ``column`` must be non-null."""
    return Scan(
        max_by(column, _POSITION),
        lambda last_value, window: F.lag(last_value).over(window),
        lambda boundary_value, window: coalesce(
            F.lag(column).over(window), boundary_value
        ),
    )


def lead(column: str) -> Scan:
    """Return a scan for the next row's value (null in a group's last row). ``column`` must be non-null."""
    return Scan(
        min_by(column, _POSITION),
        lambda first_value, window: F.lead(first_value).over(window),
        lambda boundary_value, window: coalesce(
            F.lead(column).over(window), boundary_value
        ),
    )


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split ``df`` into sorted range partitions of roughly equal size, for :func:`scan_partitions`.

    Range boundaries are sampled, so the result is checkpointed to keep them stable if an executor is lost.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = ordered.withColumns(
        {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
    )
    return materialize(indexed)


def scan_partitions(
    partitioned: DataFrame, by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed in partition order within each ``by`` group. Keys must be non-null."""
    across_partitions = Window.partitionBy(*by).orderBy(_SLICE)
    within_partition = Window.partitionBy(*by, _SLICE).orderBy(_POSITION)
    summaries = partitioned.groupBy(*by, _SLICE).agg(
        *(scan.summary.alias(name) for name, scan in scans.items())
    )
    propagated = summaries.withColumns(
        {name: scan.carry(col(name), across_partitions) for name, scan in scans.items()}
    )
    joined = partitioned.join(
        propagated.dropna(how="all", subset=list(scans)), [*by, _SLICE], "left"
    )
    return joined.withColumns(
        {name: scan.finish(col(name), within_partition) for name, scan in scans.items()}
    )


def scan_in_order(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed over each ``by`` group sorted by ``order_by``. Keys must be non-null."""
    return scan_partitions(range_partition(df, [*by, *order_by]), by, **scans).drop(
        _SLICE, _POSITION
    )


def add_global_and_group_row_numbers(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[Column | str],
    global_rank_col: str,
    group_rank_col: str,
) -> DataFrame:
    """Add 1-based row numbers sorted by ``order_by``, both globally and per ``group_key``, which must be non-null."""
    partitioned = range_partition(df, order_by)
    preceding_partitions = Window.orderBy(_SLICE).rangeBetween(*_PRECEDING_FRAME)
    offsets = (
        partitioned.groupBy(_SLICE, group_key)
        .count()
        .select(
            _SLICE,
            group_key,
            zeroifnull(F.sum("count").over(preceding_partitions)).alias(
                global_rank_col
            ),
            zeroifnull(
                F.sum("count").over(preceding_partitions.partitionBy(group_key))
            ).alias(group_rank_col),
        )
    )
    windows = {
        global_rank_col: Window.partitionBy(_SLICE),
        group_rank_col: Window.partitionBy(_SLICE, group_key),
    }
    row_numbers = [
        (col(name) + F.row_number().over(window.orderBy(_POSITION))).alias(name)
        for name, window in windows.items()
    ]
    return partitioned.join(offsets, [_SLICE, group_key]).select(
        *df.columns, *row_numbers
    )


def with_rank_ranges(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the rank range of each distinct ``value_col`` value per group, for computing exact quantiles.

    With the group's ``n`` values sorted in ascending order, each distinct value occupies the 1-based ranks
    ``first_position`` through ``last_position``.
    """
    value_counts = df.groupBy(*by, value_col).agg(count("*").alias("copies"))
    ranked = scan_in_order(
        value_counts,
        by,
        [value_col],
        last_position=running_sum("copies"),
        n=group_sum("copies"),
    )
    return ranked.withColumn("first_position", expr("last_position - copies + 1"))


def value_at_rank(value_col: str, rank_expr: str) -> Column:
    """Return an aggregate over :func:`with_rank_ranges` output that selects the value at rank ``rank_expr``."""
    return expr(
        f"max({value_col}) FILTER (WHERE first_position <= {rank_expr} AND {rank_expr} <= last_position)"
    )
