"""Refresh the curated table and marts: standalone, with audit logging, or through the transform command."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from gavel.operators import quality
from gavel.operators.refreshes import ERROR, NO_DATA, OK
from gavel.plans import incremental, run_log, views
from gavel.plans.run_log import RunResult
from gavel.sources.store import Store
from gavel.sources.tables import Table

# Run log messages for a successful rebuild and for an empty raw table.
REFRESHED_MESSAGE = "Refresco de capa limpia completado."
NO_DATA_MESSAGE = "La tabla cruda no tiene filas; no hay nada que refrescar."

log = logging.getLogger(__name__)


def refresh_curated(
    raw: Table | DataFrame,
    instruments: DataFrame,
    store: Store,
    as_of: datetime | None = None,
) -> None:
    """Rebuild the curated table from all of ``raw`` (typed or all-string), then rebuild the marts.

    If ``raw`` is the store's own raw ``Table``, the next incremental refresh rebuilds only the days affected since.
    """
    incremental.rebuild_all_days(raw, instruments, store, as_of)


def run_audited_refresh(raw: Table, instruments: DataFrame, store: Store) -> RunResult:
    """Rebuild unless ``raw`` is empty, and log the outcome. A failed rebuild is logged and returned, not raised."""
    return _run_with_audit(raw, store, lambda: refresh_curated(raw, instruments, store))


def run_audited_incremental_refresh(instruments: DataFrame, store: Store) -> RunResult:
    """Like :func:`run_audited_refresh` on the store's own raw table, but rebuild only the days with new rows."""
    return _run_with_audit(
        store.landing().raw,
        store,
        lambda: incremental.rebuild_touched_days(store, instruments),
    )


def _run_with_audit(
    raw: Table, store: Store, rebuild: Callable[[], object]
) -> RunResult:
    try:
        source_rows = raw.read().count()
        if source_rows:
            rebuild()
            result = RunResult(
                OK, REFRESHED_MESSAGE, source_rows, store.curated.read().count()
            )
        else:
            result = RunResult(NO_DATA, NO_DATA_MESSAGE, 0, 0)
    except Exception as error:
        log.error("The refresh from %s failed: %s", raw.path, error)
        result = RunResult(ERROR, str(error).strip() or type(error).__name__)
    run_log.append_run(store.run_log, result)
    return result


def run_transform(raw: Table, instruments: DataFrame, store: Store) -> DataFrame:
    """Write the instrument dimension, run an audited refresh, define the views, and return the quality summary.

    If ``raw`` is missing or empty, nothing is written and the result is empty. A failed rebuild is logged and
    then raised, because quality metrics from stale tables would be misleading.
    """
    raw_df = raw.read_or_empty()
    if raw_df.isEmpty():
        return quality.quality_summary(raw_df, raw_df).limit(0)
    store.instruments.replace(instruments)
    result = run_audited_refresh(raw, store.instruments.read(), store)
    if result.status == ERROR:
        raise RuntimeError(f"Refresh {result.job_id} failed: {result.message}")
    return views.query_views(raw, store, "SELECT * FROM quality")
