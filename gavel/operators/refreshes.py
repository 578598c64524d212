"""Run log analysis: periods when published metrics were stale, and restatements caused by late-arriving trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, max_by, min_by, when

from gavel.functions import clock
from gavel.functions.sql import literal
from gavel.operators import cleaning
from gavel.operators.enrichment import derived_column
from gavel.operators.marts import aggregate_totals
from gavel.operators.skew import join_summary
from gavel.schemas import BUSINESS_KEY
from gavel.session import materialize_as_parquet

# Run status values.
OK = "OK"
NO_DATA = "SIN_DATOS"
ERROR = "ERROR"
# The 15-minute schedule interval plus a 5-minute grace period.
MAX_REFRESH_GAP_MINUTES = 20


def refresh_incidents(
    log: DataFrame, max_gap_minutes: int = MAX_REFRESH_GAP_MINUTES
) -> DataFrame:
    """Return, per process, the periods between successful runs that contain a failure or exceed ``max_gap_minutes``.

    A period includes its start timestamp. Periods before the first success or after the last have one null bound.
    ``last_error`` is the message of the latest failure in the period.
    """
    succeeded, failed = (f"status = {literal(status)}" for status in (OK, ERROR))
    last_ok_at = expr(
        f"max(if({succeeded}, run_at, NULL)) OVER (PARTITION BY process ORDER BY run_at)"
    )
    by_period = log.withColumn("last_ok_at", last_ok_at).groupBy(
        "process", "last_ok_at"
    )
    period_stats = by_period.agg(
        expr(f"count_if({failed}) AS n_errors"),
        expr(f"count_if(status = {literal(NO_DATA)}) AS n_no_data"),
        expr(
            f"min_by(message, if({failed}, struct(-unix_micros(run_at), job_id), NULL)) AS last_error"
        ),
    )
    process_window = Window.partitionBy("process").orderBy("last_ok_at")
    periods = period_stats.withColumn(
        "next_ok_at", lead("last_ok_at").over(process_window)
    )
    exceeds_max_gap = f"{clock.micros_between('last_ok_at', 'next_ok_at')} > {max_gap_minutes * clock.MINUTE}"
    stale_sql = f"{clock.minutes_between('last_ok_at', 'next_ok_at')} AS minutes_stale"
    incidents = periods.filter(f"n_errors > 0 OR {exceeds_max_gap}")
    return incidents.selectExpr(
        "process",
        "last_ok_at",
        "next_ok_at",
        stale_sql,
        "n_errors",
        "n_no_data",
        "last_error",
    )


def revenue_restatements(landed: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Return hourly revenue with the count and amount of trades that arrived after it was first published.

    ``published_at`` is the first of ``refreshes`` once the hour has ended, and ``settled_at`` is the first of those
    to include all its trades. ``landed`` holds raw rows with ``landed_at``; a trade's arrival time is that of its
    earliest valid row. Only hours and refreshes are sorted globally, never trades.
    """
    valid = cleaning.normalize_for_validation(landed).filter(cleaning.IS_VALID)
    first_seen = cleaning.with_decimal_money(
        valid.groupBy(*BUSINESS_KEY).agg(F.min("landed_at").alias("known_at"))
    )
    trades = materialize_as_parquet(
        first_seen.select(derived_column("hour_start"), "amount", "known_at")
    )
    hourly_totals = aggregate_totals(
        trades, "hour_start", complete_at=F.max("known_at")
    )

    hour_end = clock.add_micros("hour_start", clock.HOUR)
    cutoffs_sql = f"explode(array({hour_end}, greatest({hour_end}, complete_at))) AS at"
    cutoffs = hourly_totals.selectExpr("hour_start", "n_events", cutoffs_sql)
    timeline = cutoffs.unionByName(
        refreshes.selectExpr("run_at AS at", "run_at"), allowMissingColumns=True
    )
    matched = timeline.withColumn(
        "next_run", F.min("run_at").over(Window.orderBy(desc("at")))
    ).filter("run_at IS NULL")
    runs_by_hour = matched.groupBy("hour_start").agg(
        F.max("n_events").alias("size"),
        min_by("next_run", "at").alias("published_at"),
        max_by("next_run", "at").alias("settled_at"),
    )
    trades_with_runs = join_summary(
        trades, materialize_as_parquet(runs_by_hour), ["hour_start"], "size"
    )
    is_late = col("known_at") > col("published_at")
    late_aggs = {
        "late_events": F.sum(is_late.cast("long")),
        "late_amount": F.sum(when(is_late, col("amount")).when(~is_late, 0)),
    }
    restated = aggregate_totals(
        trades_with_runs, "hour_start", "published_at", "settled_at", **late_aggs
    )
    return restated.select(
        "hour_start",
        "n_events",
        "total_amount",
        "published_at",
        *late_aggs,
        "settled_at",
    )
