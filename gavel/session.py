"""Spark session setup, shared scratch storage and concurrent execution of independent Spark jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results never depend on these settings; they only make the jobs faster or their output easier to read.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# These cannot be changed after session startup. They enable codegen reuse and cleanup of unreferenced checkpoints.
LAUNCH_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_settings_lock = threading.Lock()
_scratch_tables: ContextVar[list[str]] = ContextVar("own_tables")


def build_session(app_name: str = "gavel") -> SparkSession:
    """Get or create a session, applying the launch and recommended settings unless the cluster already sets them."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        SparkContext._ensure_initialized()
        submit_conf = SparkConf()
        launch_defaults = {
            key: value
            for key, value in LAUNCH_SETTINGS.items()
            if not submit_conf.contains(key)
        }
        spark = (
            SparkSession.builder.appName(app_name)
            .config(map=launch_defaults)
            .getOrCreate()
        )
    set_defaults(spark, RECOMMENDED_SETTINGS | local_mode_settings(spark))
    return spark


def local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: one shuffle partition per core, so streams don't open 200 state stores per batch."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if _is_local(spark)
        else {}
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply any ``settings`` that are not already set and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of the block. Streams started inside it retain the settings."""
    with _settings_lock:
        applied_keys = set_defaults(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="gavel-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` in the shared directory to truncate lineage and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table so the planner has accurate size statistics."""
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    _scratch_tables.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def milestones() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize_as_parquet` that also cleans up superseded scratch tables.

    Each successful write deletes the scratch tables this thread wrote earlier in the block, so they must not be read
    again. Tables created before the block are unaffected, and a failed write deletes nothing.
    """
    scratch_paths: list[str] = []

    def materialize_and_clean_up(rows: DataFrame) -> DataFrame:
        materialized_df = materialize_as_parquet(rows)
        spark = rows.sparkSession
        while len(scratch_paths) > 1:
            stale_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_paths.pop(0))
            stale_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                stale_path, True
            )
        return materialized_df

    token = _scratch_tables.set(scratch_paths)
    try:
        yield materialize_and_clean_up
    finally:
        _scratch_tables.reset(token)
        _scratch_tables.get([]).extend(scratch_paths)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block, which also gives the planner accurate size statistics."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. Any error is raised after all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
