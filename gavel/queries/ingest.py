"""Queries over webhook payloads."""

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import delivery, ingest
from gavel.plans import feed
from gavel.queries import shared_sql as sql
from gavel.queries.base import load_validated_records, instruments, load_payloads, query
from gavel.sources import dataset
from gavel.sources.store import Store
from gavel.streaming.ingest import start_ingest


@query
def payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the individual records from all non-empty, well-formed payloads."""
    return ingest.payload_records(load_payloads(spark, data_dir))


@query
def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid record with the first validation rule it fails."""
    store = Store.scratch(spark)
    store.rejects.append(ingest.rejects(load_validated_records(spark, data_dir)))
    return store.rejects.read()


@query
def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and its counts of received, published and discarded records."""
    return ingest.request_summaries(load_validated_records(spark, data_dir))


INGEST_SUMMARY_SQL = f"""{sql.WITH_RECORDS},
    counts AS (
        SELECT payload_id, count(*) AS received, count(*) - count(reason) AS published, count(reason) AS discarded
        FROM checked GROUP BY payload_id)
    SELECT payload_id, if(received IS NULL, 400, 200)::BIGINT AS status, received, published, discarded,
        coalesce('OK publicados=' || published || ' descartados=' || discarded, 'Solicitud sin JSON valido') AS response
    FROM webhook_payloads LEFT JOIN counts USING (payload_id)"""


@query
def record_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct valid record in canonical form, so resends are detected regardless of formatting."""
    return ingest.fingerprint_counts(
        ingest.messages(load_validated_records(spark, data_dir))
    )


@query
def webhook_ingest(
    spark: SparkSession, data_dir: str, source: str = ingest.DEFAULT_SOURCE
) -> DataFrame:
    """Ingest the payloads as a stream, quarantine invalid records, and return the stored messages."""
    store = Store.scratch(spark)
    start_ingest(
        dataset.stream(spark, data_dir, "webhook_payloads"), store, source
    ).awaitTermination()
    return store.messages.read()


@query
def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests and the records dropped during validation, landing and cleaning."""
    return delivery.ingest_funnel(load_payloads(spark, data_dir))


_WITH_FEED = f"{sql.WITH_RECORDS}, {sql.decoding_ctes('published')}, {sql.cleaning_ctes('landed')}, {sql.ENRICHMENT}"

INGEST_FUNNEL_SQL = f"""{_WITH_FEED},
    stages AS (
        SELECT received_at, 'request' AS stage FROM webhook_payloads
        UNION ALL SELECT received_at, 'accepted' FROM accepted
        UNION ALL SELECT received_at, 'record' FROM checked
        UNION ALL SELECT received_at, 'published' FROM published
        UNION ALL SELECT received_at, 'landed' FROM landed
        UNION ALL SELECT received_at, 'valid' FROM valid
        UNION ALL SELECT min(received_at), 'kept' FROM valid GROUP BY {sql.KEY_COLUMNS}),
    days AS (
        FROM (SELECT {sql.utc("received_at")}::DATE AS received_date, stage FROM stages)
        PIVOT (count(*) FOR stage IN ('request', 'accepted', 'record', 'published', 'landed', 'valid', 'kept')))
    SELECT received_date, request AS requests, request - accepted AS refused, record AS records,
        record - published AS rejected, published - landed AS dead_lettered, landed - valid AS invalid,
        valid - kept AS duplicates, kept
    FROM days"""


@query
def feed_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed pipeline end to end, from payloads to marts, and return the stored product mart."""
    store = Store.scratch(spark)
    feed.feed_to_marts(
        dataset.stream(spark, data_dir, "webhook_payloads"),
        instruments(spark, data_dir),
        store,
    )
    return store.product_mart.read_or_empty()


FEED_TO_MARTS_SQL = f"{_WITH_FEED} FROM product_mart"
