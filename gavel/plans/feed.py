"""End-to-end feed pipeline, from request payloads to the marts."""

from pyspark.sql import DataFrame

from gavel.operators.ingest import DEFAULT_SOURCE
from gavel.plans.refresh import run_transform
from gavel.sources.store import Store
from gavel.streaming.ingest import start_ingest
from gavel.streaming.loader import start_loader


def feed_to_marts(
    payloads: DataFrame,
    instruments: DataFrame,
    store: Store,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Ingest, load and transform new records from the ``payloads`` stream, and return the quality summary.

    Missing tables are created and existing ones are kept. Each stage tracks its own progress, so the pipeline can
    be rerun, even after an interruption at any point, without loading a record twice.
    """
    start_ingest(payloads, store, source).awaitTermination()
    landing = store.landing()
    start_loader(store.messages.stream(), landing).awaitTermination()
    return run_transform(landing.raw, instruments, store)
