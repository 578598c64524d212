"""Queries over queue messages and dead letters."""

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import delivery
from gavel.operators import landing as decoding
from gavel.plans import recovery, run_log
from gavel.queries import shared_sql as sql
from gavel.queries.base import load_queue_messages, query
from gavel.sources import dataset
from gavel.sources.store import Store
from gavel.streaming.loader import start_loader


@query
def stream_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the raw table, dead-lettering those that fail type conversion, and return the table."""
    landing = Store.scratch(spark).landing()
    start_loader(
        dataset.stream(spark, data_dir, "queue_messages"), landing
    ).awaitTermination()
    return landing.raw.read()


STREAM_LAND_RAW_SQL = f"{sql.WITH_DELIVERIES} SELECT {sql.TRADE_COLUMNS} FROM landed"


@query
def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter the deliveries that do not match the typed schema, recording which fields failed."""
    dead_letter_table = Store.scratch(spark).landing().dead_letters
    dead_letter_table.append(
        decoding.dead_letters(
            decoding.decode_typed(load_queue_messages(spark, data_dir))
        )
    )
    return dead_letter_table.read().drop("failed_at")


DEAD_LETTER_RECORDS_SQL = f"""{sql.WITH_DELIVERIES}
    SELECT message_id, payload, failed_fields FROM decoded WHERE failed_fields IS NOT NULL"""


@query
def reset_landing_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages with the typed schema, reset the landing to string columns, and return the reloaded raw table."""
    store = Store.scratch(spark)
    message_stream = dataset.stream(spark, data_dir, "queue_messages")
    start_loader(
        message_stream, store.landing(), every="0 seconds"
    ).processAllAvailable()
    recovery.reset_landing(message_stream, store).awaitTermination()
    return store.landing().raw.read()


@query
def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair day-first timestamps and quantities like 2.0 in dead letters, replay them, and report each outcome."""
    return recovery.replay_dead_letters(
        dataset.read(spark, data_dir, "dead_letters"), Store.scratch(spark).landing()
    )


_WHOLE_QUANTITY = (
    rf"""regexp_replace({sql.trim("doc ->> 'cantidad'")}, '^([+-]?\d+)\.0+$', '\1')"""
)
_YEAR_FIRST = rf"""regexp_replace({sql.trim("doc ->> 'fecreg'")}, '^(..)/(..)/(....)( ..:..:..)$', '\3-\2-\1\4')"""

REPLAY_DEAD_LETTERS_SQL = f"""
    WITH letters AS (SELECT payload, count(*) AS failures FROM dead_letters GROUP BY payload),
    {sql.decoding_ctes("letters", _WHOLE_QUANTITY, _YEAR_FIRST)}
    SELECT payload, failures, landed.payload IS NOT NULL AS recovered, {sql.TRADE_COLUMNS}
    FROM letters LEFT JOIN landed USING (payload, failures)"""


@query
def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and repairable dead letters by day and failed fields, to help choose between replay and reset."""
    return delivery.dead_letter_causes(
        dataset.read_for_parsing(spark, data_dir, "dead_letters")
    )


DEAD_LETTER_CAUSES_SQL = f"""
    WITH letters AS (SELECT payload, failed_at FROM dead_letters),
    repairable AS (WITH {sql.decoding_ctes("letters", _WHOLE_QUANTITY, _YEAR_FIRST)} SELECT payload FROM landed),
    {sql.decoding_ctes("letters")}
    SELECT {sql.utc("failed_at")}::DATE AS failed_date, failed_fields, count(*) AS n_letters,
        count(*) FILTER (payload IN (FROM repairable)) AS n_repairable
    FROM decoded GROUP BY failed_date, failed_fields"""


@query
def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each JSON key was first and last seen, exposing schema drift that the landing silently ignores."""
    return delivery.payload_key_drift(load_queue_messages(spark, data_dir))


PAYLOAD_KEY_DRIFT_SQL = f"""{sql.WITH_DELIVERIES}
    SELECT json_key, json_key IN {sql.REQUIRED_KEYS} AS is_declared, count(*) AS n_deliveries,
        {sql.utc("min(ingested_at)")} AS first_seen, {sql.utc("max(ingested_at)")} AS last_seen
    FROM (SELECT unnest(json_keys(doc)) AS json_key, ingested_at FROM docs) GROUP BY json_key"""


@query
def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queue redeliveries and sender retries separately for each duplicate fingerprint."""
    return delivery.redelivery_audit(dataset.read(spark, data_dir, "queue_messages"))


REDELIVERY_AUDIT_SQL = f"""
    SELECT fingerprint, count(*) AS deliveries, count(DISTINCT message_id) - 1 AS resends,
        count(*) - count(DISTINCT message_id) AS redeliveries,
        {sql.utc("min(ingested_at)")} AS first_ingested_at, {sql.utc("max(ingested_at)")} AS last_ingested_at
    FROM queue_messages GROUP BY fingerprint HAVING count(*) > 1"""


@query
def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics on the lag between event time and queue ingestion."""
    return delivery.ingest_lag(load_queue_messages(spark, data_dir))


INGEST_LAG_SQL = f"""{sql.WITH_DELIVERIES},
    lags AS (
        SELECT DISTINCT message_id, date_trunc('hour', {sql.utc("ingested_at")}) AS ingest_hour,
            (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS seconds
        FROM landed WHERE event_time IS NOT NULL)
    SELECT ingest_hour, count(*) AS n_messages, count(*) FILTER (seconds < 0) AS n_early,
        list(seconds ORDER BY seconds)[ceil(0.5 * count(*))::BIGINT] AS p50_seconds,
        list(seconds ORDER BY seconds)[ceil(0.99 * count(*))::BIGINT] AS p99_seconds, max(seconds) AS max_seconds
    FROM lags GROUP BY ingest_hour"""


@query
def watermark_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of messages that each candidate watermark would drop as late, to help choose one."""
    return delivery.watermark_tradeoff(load_queue_messages(spark, data_dir))


WATERMARK_TRADEOFF_SQL = f"""{sql.WITH_DELIVERIES},
    lags AS (SELECT DISTINCT message_id, epoch_us(ingested_at) - epoch_us(event_time) AS micros FROM landed)
    SELECT lateness_minutes, (SELECT count(*) FROM lags WHERE micros > lateness_minutes * 60000000) AS n_too_late,
        (SELECT count(micros) FROM lags) AS n_messages,
        (SELECT avg((micros > lateness_minutes * 60000000)::INT) FROM lags) AS lost_share
    FROM (SELECT unnest({list(delivery.CANDIDATE_WATERMARKS)})::BIGINT AS lateness_minutes)"""


@query
def snapshot_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics on the delay between publishing a message and the next successful refresh."""
    refreshes_df = run_log.successful_refreshes(
        dataset.read(spark, data_dir, "run_log")
    )
    return delivery.snapshot_delay(
        dataset.read(spark, data_dir, "queue_messages"), refreshes_df
    )


SNAPSHOT_DELAY_SQL = f"""
    WITH waits AS (
        SELECT ingested_at, (epoch_us(run_at) - epoch_us(ingested_at)) / 1e6 AS seconds
        FROM (SELECT DISTINCT message_id, ingested_at FROM queue_messages)
        ASOF LEFT JOIN (FROM run_log WHERE process = 'etl_limpia' AND status = 'OK') ON ingested_at <= run_at)
    SELECT date_trunc('hour', {sql.utc("ingested_at")}) AS ingest_hour, count(*) AS n_messages,
        count(*) - count(seconds) AS pending, avg(seconds) AS avg_wait_seconds, max(seconds) AS max_wait_seconds
    FROM waits GROUP BY ingest_hour"""
