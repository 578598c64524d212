"""Recovery for messages rejected with type errors: diagnose, replay dead letters, or reload everything as strings."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gavel.operators import landing as decoding
from gavel.operators import quality
from gavel.plans import views
from gavel.schemas import TRADE_COLUMNS
from gavel.sources.store import Landing, Store
from gavel.sources.tables import Table
from gavel.streaming import loader


class LandingDiagnosis(NamedTuple):
    """Row counts and latest raw rows for the landing tables."""

    counts: DataFrame
    newest_rows: DataFrame


def diagnose_landing(
    raw: Table, dead_letters: Table, replayed: Table | None = None
) -> LandingDiagnosis:
    """Return the raw and dead-letter row counts, whether a reset is needed, and the latest raw rows.

    Missing tables are treated as empty. Dead letters recorded as recovered in ``replayed`` are excluded.
    """
    raw_df = raw.read_or_empty()
    rejected_df = dead_letters.read_or_empty()
    if replayed and replayed.exists():
        rejected_df = rejected_df.join(
            replayed.read().filter("failed_fields IS NULL"), "payload", "left_anti"
        )
    return LandingDiagnosis(
        quality.landing_counts(raw_df, rejected_df), quality.latest_raw_records(raw_df)
    )


def replay_dead_letters(dead_letters: DataFrame, landing: Landing) -> DataFrame:
    """Repair payloads that have not been replayed yet, load those that now match the schema, and quarantine the rest.

    Results are persisted first and both tables are written from them, so a repeated or interrupted replay loads
    each payload exactly once. Returns every payload attempted so far, with its raw columns if it was recovered.
    """
    if landing.as_text:
        raise ValueError(
            "Dead letters are replayed into a typed landing; an all-string one refuses nothing on type."
        )
    pending = dead_letters.join(
        landing.replayed.read_or_empty(), "payload", "left_anti"
    )
    landing.replayed.append(decoding.repair_dead_letters(pending))

    completed_ids = set(landing.quarantine.loads())
    for replay_id in landing.replayed.loads():
        if replay_id not in completed_ids:
            results = landing.replayed.read_loads(replay_id)
            landing.raw.append(decoding.to_raw_rows(results), f"replay-{replay_id}")
            landing.quarantine.append(decoding.dead_letters(results), replay_id)

    attempted = landing.replayed.read().selectExpr(
        "*", "failed_fields IS NULL AS recovered"
    )
    value_exprs = [f"if(recovered, {name}, NULL) AS {name}" for name in TRADE_COLUMNS]
    return attempted.selectExpr("payload", "failures", "recovered", *value_exprs)


def reset_landing(
    messages: DataFrame, store: Store, as_text: bool = True, every: str | None = None
) -> StreamingQuery:
    """Stop the loader, drop the raw and dead-letter tables, and reload the ``messages`` stream from the beginning.

    The store's views, both in this session and wherever they are published, are repointed to the new raw table.
    """
    loader.stop_loader(store.landing())
    landing = store.open_landing(as_text)
    views.redefine_views(store)
    return loader.start_loader(messages, landing, every)
