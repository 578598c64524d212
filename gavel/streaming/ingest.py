"""Streaming ingestion of request bodies."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gavel.operators import ingest
from gavel.session import cached, run_concurrently
from gavel.sources import files
from gavel.sources.store import Store
from gavel.streaming import runner


def start_ingest(
    payloads: DataFrame,
    store: Store,
    source: str = ingest.DEFAULT_SOURCE,
    every: str | None = None,
) -> StreamingQuery:
    """Publish valid records as messages, quarantine invalid ones, and log one summary per request.

    Each body is parsed once for all three tables, and an invalid record never blocks the rest of its request.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = runner.batch_load_name(batch_id)
        with cached(batch_df) as validated_df:
            run_concurrently(
                store.spark,
                lambda: store.messages.append(
                    ingest.messages(validated_df, source), load_name
                ),
                lambda: store.rejects.append(ingest.rejects(validated_df), load_name),
                lambda: store.requests.append(
                    ingest.request_summaries(validated_df), load_name
                ),
            )

    files.make_folder(store.spark, store.messages.path)
    return runner.start(
        ingest.validate_records(payloads), store.job("ingest"), publish_batch, every
    )
