"""Helpers to start and look up streaming queries. A job is identified by its checkpoint."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gavel.session import local_mode_settings, temporary_defaults
from gavel.sources import files
from gavel.sources.store import Job
from gavel.sources.tables import AppendOnlyTable
from gavel.streaming.lease import Lease

BatchHandler = Callable[[DataFrame, int], None]

# Jobs without a watermark retain every key, so their state must be stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}


def get_active_query(spark: SparkSession, job: Job) -> StreamingQuery | None:
    """Return this session's active query for ``job``, or ``None`` if there is none."""
    query_name = files.qualify_path(spark, job.checkpoint)
    return next(
        (query for query in spark.streams.active if query.name == query_name), None
    )


def start(
    stream_df: DataFrame,
    job: Job,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``handle``; if the job is running already, return that query instead.

    It is an error if the job runs in another session, or has lost its checkpoint. After a failure the last batch is
    handed over again under the same id, so ``handle`` must be idempotent.
    """
    spark = stream_df.sparkSession
    active_query = get_active_query(spark, job)
    if active_query:
        return active_query
    query_id_journal = files.Journal(spark, f"{job.records}/query")
    recorded_query_id = query_id_journal.last().get("id")
    if recorded_query_id and recorded_query_id != _read_query_id(spark, job):
        raise RuntimeError(
            f"{job.checkpoint} is lost or was replaced. Its batch numbers would start again, and their rows be taken "
            "for stored ones. Restore the checkpoint, or start afresh by a reset or in a new store."
        )
    lease = Lease.take(spark, f"{job.records}/lease")

    def process_batch_with_lease(batch_df: DataFrame, batch_id: int) -> None:
        lease.check_held()
        if not recorded_query_id and not query_id_journal.last_path():
            query_id_journal.add(id=_read_query_id(spark, job))
        handler(batch_df, batch_id)

    writer = stream_df.writeStream.queryName(
        files.qualify_path(spark, job.checkpoint)
    ).outputMode(output_mode)
    try:
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with temporary_defaults(spark, STATE_SETTINGS | local_mode_settings(spark)):
            query = (
                writer.option("checkpointLocation", job.checkpoint)
                .foreachBatch(process_batch_with_lease)
                .start()
            )
    except Exception:
        lease.release()
        raise
    lease.hold_during(query)
    return query


def _read_query_id(spark: SparkSession, job: Job) -> str | None:
    path = f"{job.checkpoint}/metadata"
    return (
        json.loads(files.read_text(spark, path))["id"]
        if files.exists(spark, path)
        else None
    )


def batch_load_name(batch_id: int, job: str = "batch") -> str:
    """Return the load name for a micro-batch, zero-padded so that names sort in batch order."""
    return f"{job}-{batch_id:010d}"


def drain_batch(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already stored, because upstream state only advances on evaluation."""
    batch_df.write.format("noop").mode("append").save()


def make_append_handler(table: AppendOnlyTable) -> BatchHandler:
    """Return an idempotent handler that appends each batch to ``table``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_load(batch_load_name(batch_id)):
            drain_batch(batch_df)
        else:
            table.append(batch_df, batch_load_name(batch_id))

    return append_batch
