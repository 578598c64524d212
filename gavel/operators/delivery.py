"""Delivery metrics from the sender to the marts: data loss, duplicates and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, try_divide

from gavel.functions import clock, json_fields
from gavel.functions.sql import is_one_of
from gavel.operators import cleaning, ingest, landing, ordering
from gavel.schemas import BUSINESS_KEY, WIRE_KEYS

MAX_LAG_MINUTES = 5
# Watermark delays to compare, in minutes: from one minute to one week.
CANDIDATE_WATERMARKS = (1, 5, 10, 30, 60, 6 * 60, 24 * 60, 3 * 24 * 60, 7 * 24 * 60)

_INGEST_HOUR = f"{clock.floor_to('ingested_at', clock.HOUR)} AS ingest_hour"
_LAG_MICROS = clock.micros_between("event_time", "ingested_at")


def ingest_funnel(payloads: DataFrame) -> DataFrame:
    """Count requests and the records dropped at each stage per received date, in a single pass over the payloads.

    A business key counts as kept on the first date that a valid record of it arrives; its other valid records count as
    duplicates.
    """
    records = ingest.validate_records(payloads).withColumnRenamed("record", "payload")
    classified = cleaning.normalize_for_validation(
        landing.decode_typed(records)
    ).selectExpr(
        "*",
        f"{clock.utc_date('received_at')} AS received_date",
        f"""CASE
            WHEN record_index IS NULL THEN 'refused'
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN failed_fields IS NOT NULL THEN 'dead_lettered'
            WHEN {cleaning.IS_VALID} THEN 'valid'
            ELSE 'invalid'
        END AS stage""",
    )
    key_if_valid = [
        expr(f"if(stage = 'valid', {name}, NULL) AS {name}") for name in BUSINESS_KEY
    ]
    counts = classified.groupBy("received_date", "stage", *key_if_valid).agg(
        expr("count(*) AS n"),
        expr("count_if(zeroifnull(record_index) = 0) AS requests"),
    )
    is_first_date = col("received_date") == F.min("received_date").over(
        Window.partitionBy(*BUSINESS_KEY)
    )
    by_date = counts.withColumn(
        "is_kept", is_first_date & expr("stage = 'valid'")
    ).groupBy("received_date")
    return by_date.agg(
        expr("sum(requests) AS requests"),
        expr("sum(if(stage = 'refused', n, 0)) AS refused"),
        expr("sum(if(stage != 'refused', n, 0)) AS records"),
        *(
            expr(f"sum(if(stage = '{stage}', n, 0)) AS {stage}")
            for stage in ("rejected", "dead_lettered", "invalid")
        ),
        expr("sum(if(stage = 'valid', n, 0)) - count_if(is_kept) AS duplicates"),
        expr("count_if(is_kept) AS kept"),
    )


def redelivery_audit(messages: DataFrame) -> DataFrame:
    """Count sender resends (new message id) and queue redeliveries (same id) for each duplicated fingerprint."""
    n_deliveries = count("*")
    n_ids = count_distinct("message_id")
    fingerprint_stats = messages.groupBy("fingerprint").agg(
        n_deliveries.alias("deliveries"),
        (n_ids - 1).alias("resends"),
        (n_deliveries - n_ids).alias("redeliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return fingerprint_stats.filter("deliveries > 1")


def payload_key_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level payload key's count, first and last occurrence, and whether the landing schema has it."""
    parsed = landing.with_json_fields(
        messages.select("payload", "ingested_at"), "payload"
    )
    keys_expr = f"if({json_fields.IS_OBJECT}, array_distinct({json_fields.object_keys('payload')}), NULL)"
    by_key = parsed.selectExpr(
        f"explode({keys_expr}) AS json_key", "ingested_at"
    ).groupBy("json_key")
    return by_key.agg(
        expr(f"{is_one_of('json_key', WIRE_KEYS.values())} AS is_declared"),
        expr("count(*) AS n_deliveries"),
        expr("min(ingested_at) AS first_seen"),
        expr("max(ingested_at) AS last_seen"),
    )


def dead_letter_causes(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters, and how many a replay would recover, per failure date and set of failed fields."""
    with_date = dead_letters.selectExpr(
        "payload", f"{clock.utc_date('failed_at')} AS failed_date"
    )
    with_cause = landing.decode_typed(with_date).selectExpr(
        *with_date.columns, "failed_fields AS cause"
    )
    grouped = landing.decode_typed(with_cause, landing.REPAIR_RULES).groupBy(
        "failed_date", "cause"
    )
    counts = grouped.agg(
        expr("count(*) AS n_letters"),
        expr("count_if(failed_fields IS NULL) AS n_repairable"),
    )
    return counts.withColumnRenamed("cause", "failed_fields")


def late_messages(
    messages: DataFrame, max_lag_minutes: int = MAX_LAG_MINUTES
) -> DataFrame:
    """Return deliveries that match the typed schema and were published over ``max_lag_minutes`` after event time."""
    decoded = landing.decode_typed(messages).filter("failed_fields IS NULL")
    late = decoded.filter(f"{_LAG_MICROS} > {max_lag_minutes * clock.MINUTE}")
    lag_expr = f"{_LAG_MICROS} div {clock.SECOND} AS lag_seconds"
    return late.selectExpr(
        "message_id", "customer_id", "product_id", "event_time", "ingested_at", lag_expr
    )


def _compute_lags(messages: DataFrame) -> DataFrame:
    """Compute the ingest lag in microseconds, once per message that decodes successfully and has an event time."""
    decoded = landing.decode_typed(messages).filter(
        "failed_fields IS NULL AND event_time IS NOT NULL"
    )
    return decoded.selectExpr(
        "message_id", _INGEST_HOUR, f"{_LAG_MICROS} AS lag"
    ).distinct()


def watermark_tradeoff(
    messages: DataFrame, watermark_minutes: Sequence[int] = CANDIDATE_WATERMARKS
) -> DataFrame:
    """Count the messages whose ingest lag exceeds each candidate delay in ``watermark_minutes``."""
    late_counts = ", ".join(
        f"{minutes}L, count_if(lag > {minutes * clock.MINUTE})"
        for minutes in watermark_minutes
    )
    totals = _compute_lags(messages).selectExpr(
        "count(*) AS n_messages", f"map({late_counts}) AS late"
    )
    per_watermark = totals.selectExpr(
        "explode(late) AS (lateness_minutes, n_too_late)", "n_messages"
    )
    return per_watermark.withColumn(
        "lost_share", try_divide("n_too_late", "n_messages")
    )


def ingest_lag(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of the event-to-queue lag in seconds per ingest hour, counting each message once."""
    return (
        ordering.with_rank_ranges(_compute_lags(messages), ["ingest_hour"], "lag")
        .groupBy("ingest_hour")
        .agg(
            expr("sum(copies) AS n_messages"),
            expr("sum(if(lag < 0, copies, 0)) AS n_early"),
            (ordering.value_at_rank("lag", "ceil(0.5 * n)") / clock.SECOND).alias(
                "p50_seconds"
            ),
            (ordering.value_at_rank("lag", "ceil(0.99 * n)") / clock.SECOND).alias(
                "p99_seconds"
            ),
            (F.max("lag") / clock.SECOND).alias("max_seconds"),
        )
    )


def snapshot_delay(messages: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Measure, per ingest hour, how long messages wait for the next ``run_at`` among the successful ``refreshes``.

    This as-of join sorts only the refresh log. Each run covers the interval since the previous run and is exploded into
    hourly buckets, so a message joins only the few runs in its own hour. The first run covers all earlier messages.
    """
    runs = refreshes.selectExpr(
        "run_at", "lag(run_at) OVER (ORDER BY run_at) AS previous"
    )
    buckets = runs.selectExpr(
        "*",
        f"explode({clock.period_starts_between('previous', 'run_at', clock.HOUR)}) AS hour",
    )
    published = (
        messages.select("message_id", "ingested_at")
        .distinct()
        .selectExpr("ingested_at", _INGEST_HOUR)
    )
    condition = expr(
        "ingest_hour = hour AND previous < ingested_at AND ingested_at <= run_at"
    )
    joined = published.join(buckets, condition, "left").withColumn(
        "first_run", refreshes.agg(F.min("run_at")).scalar()
    )

    wait_micros = clock.micros_between(
        "ingested_at", "if(ingested_at <= first_run, first_run, run_at)"
    )
    by_hour = joined.selectExpr(
        "ingest_hour", f"{wait_micros} / {clock.SECOND} AS wait"
    ).groupBy("ingest_hour")
    return by_hour.agg(
        expr("count(*) AS n_messages"),
        expr("count_if(wait IS NULL) AS pending"),
        expr("avg(wait) AS avg_wait_seconds"),
        expr("max(wait) AS max_wait_seconds"),
    )
