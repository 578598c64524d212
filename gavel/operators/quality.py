"""Data quality checks for the landing and cleaning stages: row counts, discard reasons and data freshness."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    lit,
)

from gavel.functions import clock, money, text
from gavel.functions.sql import literal, build_select_list
from gavel.operators import cleaning, spans
from gavel.operators.enrichment import (
    derived_column,
    with_amount_consistency,
    with_derived_columns,
)
from gavel.schemas import ATTRIBUTES, BUSINESS_KEY

MAX_IDLE_MINUTES = 5
# Status values reported by the flow monitor.
FLOW_STOPPED = "ALERTA: flujo detenido"
FLOW_ACTIVE = "OK: flujo activo"

DISCARD_RULES = {
    "discarded_rows": "raw_rows - clean_rows",
    "discard_pct": money.percent("raw_rows - clean_rows", "raw_rows"),
}


def flow_monitor_expressions(
    as_of: datetime | None = None, max_idle: int = MAX_IDLE_MINUTES
) -> dict[str, str]:
    """Return SQL expressions for the flow monitor columns derived from ``last_event_time``."""
    idle_sql = clock.minutes_between("last_event_time", clock.timestamp_literal(as_of))
    status_sql = (
        f"if({idle_sql} > {max_idle}, {literal(FLOW_STOPPED)}, {literal(FLOW_ACTIVE)})"
    )
    return {"minutes_idle": idle_sql, "flow_status": status_sql}


def max_idle_micros(max_idle: int = MAX_IDLE_MINUTES) -> int:
    """Return the longest duration in microseconds that rounds down to ``max_idle`` minutes."""
    return (max_idle + 1) * clock.MINUTE - 1


def quality_summary(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Return one row with raw, clean and discarded row counts and the discard percentage (null if raw is empty)."""
    counts = raw.agg(count("*").alias("raw_rows")).withColumn(
        "clean_rows", curated.agg(count("*")).scalar()
    )
    return counts.selectExpr(build_select_list(counts.columns, DISCARD_RULES))


def landing_counts(raw: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return one row of raw and dead-letter counts, flagging a reset if there are dead letters or no raw rows."""
    dead_letter_count = dead_letters.agg(count("*")).scalar()
    counts = raw.agg(count("*").alias("raw_rows")).withColumn(
        "dead_letter_rows", dead_letter_count
    )
    return counts.withColumn(
        "needs_reset", expr("dead_letter_rows > 0 OR raw_rows = 0")
    )


def latest_raw_records(raw: DataFrame, k: int = 5) -> DataFrame:
    """Return the latest ``k`` raw rows, ordered by ``event_time`` as stored, with nulls last."""
    display_columns = ["customer_id", "product", "price", "amount"]
    sort_order = [desc_nulls_last("event_time"), *map(asc_nulls_last, display_columns)]
    return raw.select(*display_columns, "event_time").orderBy(*sort_order).limit(k)


def flow_monitor(
    trades: DataFrame, as_of: datetime | None = None, max_idle: int = MAX_IDLE_MINUTES
) -> DataFrame:
    """Return one row with the latest trade time, whole minutes idle, and an alert status if over ``max_idle``.

    With no trades, idle time is undefined and the status is ``FLOW_ACTIVE``.
    """
    latest = trades.agg(F.max("event_time").alias("last_event_time"))
    return latest.selectExpr(
        build_select_list(latest.columns, flow_monitor_expressions(as_of, max_idle))
    )


def flow_gaps(trades: DataFrame, max_idle: int = MAX_IDLE_MINUTES) -> DataFrame:
    """Return the gaps between consecutive trades that would have triggered the flow monitor's alert.

    Days are processed in parallel. Only the resulting spans, one per day plus one per outage, are sorted globally.
    """
    max_gap = max_idle_micros(max_idle)
    slots = spans.build_slot_spans(
        with_derived_columns(trades, "event_date"),
        ["event_date"],
        "event_time",
        max_gap,
    )
    activity = spans.with_next_start(
        spans.merge_spans(slots, ["event_date"], max_gap), []
    )
    idle_sql = clock.minutes_between("span_end", "next_start")
    gaps = activity.selectExpr(
        "span_end AS gap_start", "next_start AS gap_end", f"{idle_sql} AS minutes_idle"
    )
    return gaps.filter(col("minutes_idle") > max_idle)


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Return duplicate business keys, compared as stored: ids '01' and '1' differ, and nulls are equal."""
    return (
        raw.groupBy(*BUSINESS_KEY)
        .agg(count("*").alias("repetitions"))
        .filter("repetitions > 1")
    )


def discard_reasons(raw: DataFrame) -> DataFrame:
    """Count raw rows per day and outcome: the first failed validation rule, duplicate, or kept."""
    cases = (
        f"WHEN ({rule}) IS NOT TRUE THEN {literal(name)}"
        for name, rule in cleaning.VALIDITY_RULES.items()
    )
    validated = cleaning.normalize_for_validation(raw).withColumn(
        "fault", expr(f"CASE {' '.join(cases)} END")
    )
    key_if_valid = [
        expr(f"if(fault IS NULL, {name}, NULL) AS {name}") for name in BUSINESS_KEY
    ]
    per_key = validated.groupBy(
        derived_column("event_date"), "fault", *key_if_valid
    ).agg(count("*").alias("copies"))
    per_day = per_key.groupBy("event_date", "fault").agg(
        F.sum("copies").alias("rows"), count("*").alias("keys")
    )
    outcomes_sql = "if(fault IS NULL, map('kept', keys, 'duplicate', rows - keys), map(fault, rows))"
    return per_day.selectExpr(
        "event_date", f"explode({outcomes_sql}) AS (outcome, n_rows)"
    ).filter("n_rows > 0")


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Return business keys with conflicting valid rows and the columns that differ, using null-safe comparison."""
    variants = (
        cleaning.get_valid_rows(raw)
        .groupBy(*BUSINESS_KEY, *ATTRIBUTES)
        .agg(count("*").alias("copies"))
    )
    conflict_exprs = (
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), {literal(name)}, NULL)"
        for name in ATTRIBUTES
    )
    per_key = variants.groupBy(*cleaning.TIME_FIRST_KEY).agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_variants"),
        expr(f"concat_ws(',', {', '.join(conflict_exprs)})").alias("differing_columns"),
    )
    conflicts = cleaning.with_decimal_money(per_key.filter("n_variants > 1"))
    return conflicts.select(*BUSINESS_KEY, "n_rows", "n_variants", "differing_columns")


def amount_mismatches(trades: DataFrame) -> DataFrame:
    """Count trades with inconsistent amounts and sum overpayments and underpayments per day and payment method."""
    validated = with_amount_consistency(
        with_derived_columns(trades, "event_date", "computed_amount")
    )
    difference_sql = (
        f"if(amount_consistent, 0, amount - {money.cast_to_total('computed_amount')})"
    )
    return (
        validated.withColumn("difference", expr(difference_sql))
        .groupBy("event_date", "payment_method")
        .agg(
            expr("count(*) AS n_events"),
            expr("count_if(NOT amount_consistent) AS n_inconsistent"),
            expr("sum(greatest(difference, 0)) AS overpaid"),
            expr(money.sum_or_null("if(difference > 0, 0, -difference)")).alias(
                "underpaid"
            ),
        )
    )


def column_profile(raw_text: DataFrame) -> DataFrame:
    """Profile each column of the all-string landing table for nulls, blanks, distinct values and failed casts.

    Rows are grouped by value first, so each distinct value is measured and cast only once.
    """
    unpivoted = raw_text.unpivot(
        [], raw_text.columns, "column_name", "value"
    ).withColumn("copies", lit(1))
    column_names = raw_text.sparkSession.range(1).select(
        explode(lit(raw_text.columns)).alias("column_name")
    )
    padded = unpivoted.unionByName(
        column_names.withColumn("copies", lit(0)), allowMissingColumns=True
    )
    value_counts = padded.groupBy("column_name", "value").agg(
        F.sum("copies").alias("copies")
    )
    failure_cases = " ".join(
        f"WHEN {literal(name)} THEN {convert('value')} IS NULL"
        for name, convert in cleaning.TEXT_CONVERSIONS.items()
    )
    return value_counts.groupBy("column_name").agg(
        expr("sum(copies) AS n_rows"),
        expr("sum(if(value IS NULL, copies, 0)) AS n_null"),
        expr(f"sum(if({text.trim('value')} = '', copies, 0)) AS n_blank"),
        expr("count(value) AS n_distinct"),
        expr("bigint(max(length(value))) AS max_length"),
        expr(
            f"sum(if(value IS NOT NULL AND CASE column_name {failure_cases} END, copies, 0)) AS n_unconvertible"
        ),
    )
