"""Registry of all named queries, used by the CLI and the tests."""

import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gavel.queries import (
    cleaning,
    cleaning_steps,
    customers,
    ingest,
    ingest_steps,
    landing,
    models,
    prices,
    quality,
    refresh,
    reports,
    serving,
    streams,
)

NamedQuery = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, NamedQuery]:
    """Collect the named queries in ``modules``, in definition order."""
    members = (item for module in modules for item in vars(module).items())
    return {
        name: member for name, member in members if getattr(member, "is_query", False)
    }


def get_reference_sql(named_query: NamedQuery) -> str | None:
    """Return the DuckDB reference SQL for ``named_query``, or None if it has none."""
    return getattr(
        sys.modules[named_query.__module__], f"{named_query.__name__.upper()}_SQL", None
    )


JOBS = discover_queries(
    ingest,
    landing,
    cleaning,
    refresh,
    serving,
    reports,
    quality,
    prices,
    customers,
    models,
    streams,
)
STEPS = discover_queries(ingest_steps, cleaning_steps)
QUERIES = JOBS | STEPS
