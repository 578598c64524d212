"""The run log: one row for every attempt to refresh the curated layer."""

import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gavel.operators.refreshes import OK
from gavel.sources.tables import AppendOnlyTable

# Process name used for refreshes in the run log.
REFRESH_PROCESS = "etl_limpia"


@dataclass(frozen=True)
class RunResult:
    """The result of a single run. Row counts are ``None`` if the run failed."""

    status: str
    message: str
    source_rows: int | None = None
    target_rows: int | None = None
    process: str = REFRESH_PROCESS
    job_id: str = field(default_factory=lambda: str(uuid.uuid4()))


def append_run(log: AppendOnlyTable, result: RunResult) -> None:
    """Append ``result`` with the current timestamp. ``dup_rows`` counts all dropped rows, invalid or duplicate."""
    columns = [
        lit(value).cast(log.schema[name].dataType).alias(name)
        for name, value in asdict(result).items()
    ]
    result_df = log.spark.range(1, numPartitions=1).select(columns)
    log_entry = result_df.selectExpr(
        "*", "source_rows - target_rows AS dup_rows", "current_timestamp() AS run_at"
    )
    log.append(log_entry, result.job_id)


def successful_refreshes(log: DataFrame) -> DataFrame:
    """Filter the run log to successful refreshes."""
    return log.filter((col("process") == REFRESH_PROCESS) & (col("status") == OK))
