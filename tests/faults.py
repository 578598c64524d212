"""Fault injection helpers for testing that jobs tolerate failures or can be safely rerun."""

import itertools
import threading
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from gavel.sources import files
from gavel.sources.tables import AppendOnlyTable, DailyAppendOnlyTable

INJECTED_FAILURE_MESSAGE = "made-up interruption"


@contextmanager
def failing_append(path: str, after_writing: bool = False):
    """Fail appends to the table at ``path``, before or after the write, and expect the block to raise."""

    def patch_append(table_cls: type):
        original_append = table_cls.append

        def mock_append(table, *args, **kwargs):
            if table.path != path or after_writing:
                original_append(table, *args, **kwargs)
            if table.path == path:
                raise OSError(INJECTED_FAILURE_MESSAGE)

        return mock.patch.object(table_cls, "append", mock_append)

    with patch_append(AppendOnlyTable), patch_append(
        DailyAppendOnlyTable
    ), pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        yield


@contextmanager
def failing_rename(after: int):
    """Allow the first ``after`` renames, fail the rest, and expect the block to raise."""
    original_rename = files.rename
    call_counter = itertools.count()

    def mock_rename(*args):
        if next(call_counter) >= after:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_rename(*args)

    with mock.patch.object(files, "rename", mock_rename), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


@contextmanager
def losing_executors(spark: SparkSession):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks.

    The interval between drops grows so that any job can eventually finish.
    """
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss():
        for count in itertools.count(10):
            if stop_event.wait(count / 20):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_thread = threading.Thread(target=simulate_executor_loss)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
