"""Tests for session helpers, including which cluster settings the library reads and leaves unchanged."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException

from gavel import session
from gavel.sources import files


def make_mock_session(master: str, settings: dict[str, str]) -> mock.Mock:
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set."""
    spark = mock.Mock()
    spark.conf.get, spark.conf.set = settings.get, settings.__setitem__
    spark.sparkContext.configure_mock(
        master=master, defaultParallelism=4, **{"getCheckpointDir.return_value": None}
    )
    return spark


@pytest.mark.parametrize("master", ["yarn", "local[4]"])
def test_shared_dir_uses_configured_checkpoint_dir(master):
    spark = make_mock_session(master, {"spark.checkpoint.dir": "hdfs:///scratch"})
    session.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_mock_session("yarn", {}))


@pytest.mark.parametrize(
    ("master", "chosen", "expected"),
    [("local[4]", None, "4"), ("local[4]", "50", "50"), ("yarn", None, None)],
)
def test_shuffle_partitions_default_applies_only_in_local_mode_when_unset(
    master, chosen, expected
):
    spark = make_mock_session(master, {"spark.sql.shuffle.partitions": chosen})
    session.set_defaults(spark, session.local_mode_settings(spark))
    assert spark.conf.get("spark.sql.shuffle.partitions") == expected


def is_stored(table) -> bool:
    return files.exists(table.sparkSession, table.inputFiles()[0])


def test_checkpoint_deletes_only_tables_in_its_own_scope(spark):
    outer_df = session.materialize_as_parquet(spark.range(3))
    with session.milestones() as checkpoint:
        first_df = session.materialize_as_parquet(outer_df)
        with session.milestones() as inner_checkpoint:
            second_df = inner_checkpoint(first_df)
        assert is_stored(first_df)
        (other_thread_df,) = session.run_concurrently(
            spark, lambda: session.materialize_as_parquet(outer_df)
        )
        final_df = checkpoint(first_df.union(second_df))
    assert list(map(is_stored, (outer_df, other_thread_df, first_df, second_df))) == [
        True,
        True,
        False,
        False,
    ]
    assert final_df.count() == 6


def test_failed_checkpoint_preserves_earlier_tables(spark):
    with session.milestones() as checkpoint:
        first_df = checkpoint(spark.range(3))
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            checkpoint(first_df.selectExpr("1 / id AS inverse"))
    assert first_df.count() == 3


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
