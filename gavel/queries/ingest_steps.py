"""Individual payload-to-raw steps, exposed as queries for tracing a record through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gavel import schemas
from gavel.operators import ingest
from gavel.operators import landing as decoding
from gavel.queries import shared_sql as sql
from gavel.queries.base import (
    load_validated_records,
    load_queue_messages,
    load_payloads,
    query,
)
from gavel.sources import dataset
from gavel.sources.store import Store
from gavel.sources.tables import AppendOnlyTable
from gavel.streaming import runner

_REJECTED_FOR = f"{sql.WITH_RECORDS} SELECT payload_id, record_index, reason FROM checked WHERE reason LIKE"


def _get_rejects_by_reason(
    reason: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    return (
        ingest.rejects(load_validated_records(spark, data_dir))
        .filter(col("reason").startswith(reason))
        .drop("record")
    )


@query
def payload_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payloads unchanged into an archive table and return its contents."""
    store = Store.scratch(spark)
    payload_stream = dataset.table(spark, data_dir, "webhook_payloads").stream()
    archive = AppendOnlyTable(spark, store.path("payloads"), schemas.PAYLOADS)
    runner.start(
        payload_stream, store.job("payloads"), runner.make_append_handler(archive)
    ).awaitTermination()
    return archive.read_or_empty()


PAYLOAD_SOURCE_SQL = f"SELECT payload_id, {sql.utc('received_at')} AS received_at, body FROM webhook_payloads"


@query
def reject_empty_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's HTTP status: 400 for a malformed or empty payload, otherwise 200."""
    return ingest.request_statuses(load_payloads(spark, data_dir))


REJECT_EMPTY_PAYLOAD_SQL = f"""{sql.WITH_RECORDS}
    SELECT payload_id, if(payload_id IN (SELECT payload_id FROM accepted), 200, 400)::BIGINT AS status FROM bodies"""


@query
def explode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode payloads into records with their receipt time; a rejected payload yields one row with a null record."""
    return ingest.split_bodies(load_payloads(spark, data_dir))


@query
def validate_is_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail the first rule: each record must be a JSON object."""
    return _get_rejects_by_reason(ingest.REASON_NOT_AN_OBJECT, spark, data_dir)


VALIDATE_IS_OBJECT_SQL = f"{_REJECTED_FOR} '%objeto JSON'"


@query
def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail the second rule, with the required keys they are missing."""
    return _get_rejects_by_reason(ingest.REASON_MISSING_KEYS, spark, data_dir)


VALIDATE_REQUIRED_FIELDS_SQL = f"{_REJECTED_FOR} 'faltan campos%'"


@query
def validate_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail the third rule: price, quantity and amount must be numeric."""
    return _get_rejects_by_reason(ingest.REASON_NOT_NUMERIC, spark, data_dir)


VALIDATE_NUMERIC_SQL = f"{_REJECTED_FOR} '%numericos'"


@query
def validate_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail the last rule: price, quantity and amount must be positive."""
    return _get_rejects_by_reason(ingest.REASON_NOT_POSITIVE, spark, data_dir)


VALIDATE_POSITIVE_SQL = f"{_REJECTED_FOR} '%mayores a 0'"


@query
def route_valid_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each record is valid for publishing, with the rejection reason if it is not."""
    records_df = load_validated_records(spark, data_dir).filter("record IS NOT NULL")
    return records_df.selectExpr(
        "payload_id", "record_index", "reason IS NULL AS is_valid", "reason"
    )


ROUTE_VALID_INVALID_SQL = f"""{sql.WITH_RECORDS}
    SELECT payload_id, record_index, reason IS NULL AS is_valid, reason FROM checked"""


@query
def canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record in its published form: canonical JSON with sorted keys and fixed spacing."""
    return ingest.messages(load_validated_records(spark, data_dir)).select(
        "payload_id", "record_index", "payload"
    )


@query
def record_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's fingerprint, which can be used to look up its messages."""
    return ingest.messages(load_validated_records(spark, data_dir)).select(
        "payload_id", "record_index", "fingerprint"
    )


@query
def publish_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the messages for a batch of payloads: canonical JSON, fingerprint, publish time and source."""
    return ingest.messages(load_validated_records(spark, data_dir))


@query
def decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery into typed raw columns and list the fields that fail type conversion."""
    return decoding.decode_typed(
        load_queue_messages(spark, data_dir).select("message_id", "payload")
    ).drop("payload")


DECODE_TYPED_SQL = f"{sql.WITH_DELIVERIES} SELECT message_id, {sql.TRADE_COLUMNS}, failed_fields FROM decoded"


@query
def decode_all_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery into all-string raw columns, which avoids type conversion failures."""
    return decoding.decode_all_string(
        load_queue_messages(spark, data_dir).select("message_id", "payload")
    ).drop("payload")
