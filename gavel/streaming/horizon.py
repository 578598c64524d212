"""A quorum-based watermark that tolerates clock skew and out-of-order backlogs.

Spark's built-in watermark follows the maximum event time. One producer whose clock is a day ahead would make a day of
trades late, as would the first batch of an unordered backlog. To avoid this, the input stream's own watermark never
advances. Instead, the job records arrival counts per minute and feeds itself a second stream of cutoffs, which lag the
latest minute reached by a quorum of arrivals. Spark uses the larger of the two watermarks to evict state. No cutoff is
emitted until the backlog has been processed.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from gavel.functions import clock
from gavel.schemas import BOOLEAN, LONG, TIMESTAMP, schema
from gavel.session import cached
from gavel.sources import files
from gavel.sources.store import Job
from gavel.sources.tables import AppendOnlyTable
from gavel.streaming import runner

# The quorum is the share of arrivals that may have fast clocks: at least QUORUM_ROWS, but capped at half the arrivals.
QUORUM_SHARE = 0.02
QUORUM_ROWS = 20
MIN_ARRIVALS = 3

_INFINITE_DELAY = "4000000 days"
_WATERMARK_POLICY_KEY = "spark.sql.streaming.multipleWatermarkPolicy"


def arrivals_table(spark: SparkSession, job: Job) -> AppendOnlyTable:
    """Return the table of a watermarked job's row counts per batch, grouped by minute and late flag."""
    return AppendOnlyTable(
        spark,
        f"{job.records}/arrivals",
        schema(minute=TIMESTAMP, is_late=BOOLEAN, n_rows=LONG),
    )


def count_dropped_rows(spark: SparkSession, job: Job) -> int:
    """Count the rows, including duplicates, that the watermark of ``job`` has dropped so far."""
    return (
        arrivals_table(spark, job)
        .read_or_empty()
        .filter("is_late")
        .agg(F.sum("n_rows"))
        .first()[0]
        or 0
    )


@dataclass(frozen=True)
class Watermark:
    """The watermark of ``job`` on the ``time`` column of the ``rows`` stream, with ``lateness`` as the allowed delay."""

    rows: DataFrame
    time: str
    lateness: str
    job: Job

    @property
    def lateness_micros(self) -> int:
        """The allowed lateness in microseconds."""
        interval = expr(f"INTERVAL '{self.lateness}'").cast("interval day to second")
        return (
            self.rows.sparkSession.range(1).select(interval.cast("long")).first()[0]
            * clock.SECOND
        )

    def timed(self) -> DataFrame:
        """Return the stream with its event-time column marked, so windowed aggregations can evict state."""
        return self.rows.withWatermark(self.time, _INFINITE_DELAY)

    def start(
        self,
        results_df: DataFrame,
        handler: runner.BatchHandler,
        every: str | None = None,
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Like :func:`runner.start`, for results derived from :meth:`timed`. Blocks until the backlog is processed.

        If ``results_df`` has the time column, late rows are filtered out before they reach ``handler``.
        """
        spark = self.rows.sparkSession
        if active_query := runner.get_active_query(spark, self.job):
            return active_query
        if spark.conf.get(_WATERMARK_POLICY_KEY, "max") != "max":
            raise ValueError(
                f"Watermarked jobs need {_WATERMARK_POLICY_KEY} to be max or unset."
            )
        files.make_folder(spark, self._cutoffs.path)
        arrivals_df = self.rows.selectExpr(
            f"{clock.floor_to(self.time, clock.MINUTE)} AS arrived_minute"
        )
        stream_df = results_df.withColumn("is_result", lit(True))
        for control_df in (
            arrivals_df,
            self._cutoffs.stream().withWatermark("cutoff", "0 seconds"),
        ):
            stream_df = stream_df.unionByName(control_df, allowMissingColumns=True)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            cutoff = timestamp_millis(lit(self._cutoff_millis(batch_id)))
            with cached(batch_df):
                minutes_df = batch_df.select(
                    col("arrived_minute").alias("minute")
                ).dropna()
                if not minutes_df.isEmpty():
                    grouped = minutes_df.groupBy(
                        "minute", (col("minute") < cutoff).alias("is_late")
                    )
                    self._arrivals.append(
                        grouped.agg(count("*").alias("n_rows")),
                        runner.batch_load_name(batch_id),
                    )
                output_df = batch_df.filter("is_result").select(results_df.columns)
                handler(
                    (
                        output_df.filter(col(self.time) >= cutoff)
                        if self.time in output_df.columns
                        else output_df
                    ),
                    batch_id,
                )

        def process_batch_and_advance(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            self._advance()

        backlog_query = runner.start(
            stream_df, self.job, process_batch, None, output_mode
        )
        backlog_query.awaitTermination()
        if self._advance() or every:
            return runner.start(
                stream_df,
                self.job,
                process_batch_and_advance if every else process_batch,
                every,
                output_mode,
            )
        return backlog_query

    @property
    def _arrivals(self) -> AppendOnlyTable:
        return arrivals_table(self.rows.sparkSession, self.job)

    @property
    def _cutoffs(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.rows.sparkSession,
            f"{self.job.records}/cutoffs",
            schema(cutoff=TIMESTAMP),
        )

    def _cutoff_millis(self, batch_id: int) -> int:
        """Return Spark's late-data cutoff for a batch: the watermark in the previous batch's offset log."""
        if batch_id == 0:
            return 0
        offset_log = files.read_text(
            self.rows.sparkSession, f"{self.job.checkpoint}/offsets/{batch_id - 1}"
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]

    def _advance(self) -> bool:
        """Emit a cutoff if enough on-time rows have arrived since the last one, and return whether it was emitted."""
        last_cutoff_load = max(self._cutoffs.loads(), default="")
        pending_loads = [
            load for load in self._arrivals.loads() if load > last_cutoff_load
        ]
        on_time_df = self._arrivals.read_loads(*pending_loads).filter("NOT is_late")
        n_rows = on_time_df.agg(F.sum("n_rows")).first()[0] or 0
        if n_rows < MIN_ARRIVALS:
            return False
        quorum = min(max(QUORUM_SHARE * n_rows, QUORUM_ROWS), n_rows / 2)
        cumulative_count = F.sum("n_rows").over(Window.orderBy(desc("minute")))
        quorum_minutes_df = on_time_df.withColumn(
            "reached_by", cumulative_count
        ).filter(col("reached_by") >= quorum)
        cutoff_sql = clock.floor_to(
            clock.add_micros("max(minute)", -self.lateness_micros), clock.MINUTE
        )
        self._cutoffs.append(
            quorum_minutes_df.selectExpr(f"{cutoff_sql} AS cutoff"), pending_loads[-1]
        )
        return True
