"""Helpers for configuring the Spark session and running queries in tests."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from gavel.operators import skew
from tests.explain import assert_no_cross_join_or_row_udf

MAX_CONCURRENT_QUERIES = 5


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, object]):
    """Override session settings and restore the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def cluster_conditions(spark: SparkSession):
    """Simulate large-scale execution on small data: disable partition coalescing and broadcast joins, and force salting."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, settings), mock.patch.multiple(
        skew, MAX_BROADCAST_ROWS=0, ROWS_PER_SALT=3
    ):
        yield


def run_selected_queries(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Callable],
    spark: SparkSession,
    data_dir: str,
) -> dict[str, Future]:
    """Run the query for each selected test that uses the calling fixture and return completed futures by ``name``.

    Queries run concurrently because single-threaded planning dominates their runtime on small tables.
    """

    def run_query(name: str) -> pa.Table:
        df = queries[name](spark, data_dir)
        assert_no_cross_join_or_row_udf(df)
        return df.toArrow()

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(run_query, name) for name in dict.fromkeys(names)}
