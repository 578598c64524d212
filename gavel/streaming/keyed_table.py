"""Merge-on-read tables that support streaming upserts by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from gavel import schemas
from gavel.operators.enrichment import collect_trade_dates
from gavel.session import materialize_as_parquet
from gavel.sources.tables import AppendOnlyTable, DailyAppendOnlyTable
from gavel.streaming import runner

BATCHES_PER_SNAPSHOT = 32


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.join(
        keys_df, [df[name].eqNullSafe(keys_df[name]) for name in key], "left_semi"
    )


def _get_latest_revisions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "age", rank().over(Window.partitionBy(*key).orderBy(desc("revision")))
    ).filter("age = 1")


class KeyedTable:
    """A table where each micro-batch appends a revision of the keys it updates; reads use each key's latest revision.

    Nothing is rewritten in place, so a failed batch cannot corrupt the table, and a batch writes only what it
    changes. Periodic full snapshots bound the number of revisions a reader has to scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._revisions = AppendOnlyTable(
            spark, path, schemas.schema(schema, revision=schemas.LONG)
        )
        self._columns = schema.names
        self._key = list(key)
        self._batches_per_snapshot = batches_per_snapshot

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in ``keys_of``."""
        loads = self._revisions.loads()
        last_snapshot = max(
            (load for load in loads if load.endswith("-all")), default=""
        )
        loads = [load for load in loads if load >= last_snapshot]
        df = self._revisions.read_loads(*loads)
        if keys_of is not None:
            df = _filter_by_keys(df, keys_of, self._key)
        if len(loads) > 1:
            df = _get_latest_revisions(df, self._key)
        return df.selectExpr(self._columns)

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert each key in ``updates_df`` by applying ``merge_fn`` to the union of its existing and incoming rows.

        Replaying an applied batch changes nothing. Updates that are read twice are materialized first: Spark would
        miss the cache on one side of the join and rerun the batch's stateful operators, and the file sizes let it
        decide whether the keys can be broadcast.
        """
        is_snapshot = batch_id % self._batches_per_snapshot == 0
        load_name = (
            f"{runner.batch_load_name(batch_id)}-{'all' if is_snapshot else 'changes'}"
        )
        if self._revisions.has_load(load_name):
            runner.drain_batch(updates_df)
            return
        incoming_df = updates_df if is_snapshot else materialize_as_parquet(updates_df)
        existing_df = self.read(keys_of=None if is_snapshot else incoming_df)
        merged_df = merge_fn(
            existing_df.selectExpr(incoming_df.columns).union(incoming_df)
        )
        self._revisions.append(
            merged_df.withColumn("revision", lit(batch_id)), load_name
        )


class DailyKeyedTable:
    """Like :class:`KeyedTable`, but partitioned by the date of the ``dated_by`` column, for tables that grow over time.

    All rows of a key must share one date. A batch reads only the partitions it updates and never rewrites the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        dated_by: str,
    ):
        self._revisions = DailyAppendOnlyTable(
            spark, path, schemas.schema(schema, revision=schemas.LONG), dated_by
        )
        self._columns = schema.names
        self._key = list(key)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return _get_latest_revisions(
            self._revisions.read_or_empty(), self._key
        ).selectExpr(self._columns)

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like :meth:`KeyedTable.upsert`. Replaying a partially applied batch writes its remaining partitions."""
        load_name = runner.batch_load_name(batch_id)
        incoming_df = materialize_as_parquet(updates_df)
        affected_dates = collect_trade_dates(
            incoming_df.selectExpr(f"{self._revisions.dated_by} AS event_time")
        )
        history_df = self._revisions.read_before(load_name, affected_dates)
        existing_df = _get_latest_revisions(
            _filter_by_keys(history_df, incoming_df, self._key), self._key
        )
        merged_df = merge_fn(
            existing_df.selectExpr(incoming_df.columns).union(incoming_df)
        )
        self._revisions.append(
            merged_df.withColumn("revision", lit(batch_id)), load_name
        )
