"""Tests for query plan properties that matter at scale but cannot be verified from results alone."""

import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrameWriter

from gavel.operators import cleaning, enrichment, skew
from gavel.plans import incremental, views
from gavel.queries import base
from gavel.queries.catalog import QUERIES
from gavel.session import materialize, scratch_path, get_shared_dir
from gavel.sources import dataset, files
from gavel.sources.instruments import default_instruments
from gavel.sources.scans import ensure_parallelism
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import utc_time, make_df, make_raw_trade
from tests.explain import get_physical_plan, get_plan_operators


@pytest.fixture
def raw(spark, awkward_dir):
    return dataset.read(spark, awkward_dir, "raw_trades")


def get_plan_attribute(df, name):
    return re.search(rf"^{name}: (.*)$", get_physical_plan(df), re.MULTILINE).group(1)


def get_shuffled_columns(df):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*$", get_physical_plan(df), re.MULTILINE
    )
    return [
        set(re.findall(r"(\w+)#", exchange_input)) for exchange_input in exchange_inputs
    ]


def test_cleaning_drops_duplicates_before_its_only_shuffle(raw):
    operators = get_plan_operators(cleaning.clean_trades(raw))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_rebuild_shuffles_trades_once_and_writes_one_file_per_partition(
    spark, store, raw, monkeypatch
):
    shuffles = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        if "customer_name" in writer._df.columns:
            shuffles.extend(get_shuffled_columns(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    incremental.rebuild_all_days(raw, default_instruments(spark), store)
    assert sum("customer_name" in columns for columns in shuffles) == 1
    assert len(store.curated.read().inputFiles()) == len(store.curated.days())


@pytest.mark.parametrize(
    ("copies", "broadcast_bytes"), [(1, 10**6), (1000, 10**6), (1, 0)]
)
def test_rebuild_writes_same_rows_regardless_of_partitioning(
    spark, store, monkeypatch, copies, broadcast_bytes
):
    monkeypatch.setattr(cleaning, "ROWS_PER_RANGE", 100)
    monkeypatch.setattr(cleaning, "_ROWS_PER_DRAW", 1)
    monkeypatch.setattr(enrichment, "MAX_BROADCAST_BYTES", broadcast_bytes)
    variants = [
        make_raw_trade(
            customer_id=raw_id,
            event_time=utc_time(f"2024-01-0{1 + n % 5}"),
            amount=amount,
            payment_method=method,
        )
        for n in range(100)
        for amount in (10.0, 20.0)
        for raw_id, method in [
            (f"{n}", None),
            (f"0{n}", " efectivo"),
            (f"{n}", "DÉBITO"),
        ]
    ]
    raw_df = make_df(spark, variants + [make_raw_trade()] * copies)
    instruments = default_instruments(spark)
    now = utc_time("2025-04-01")
    incremental.rebuild_all_days(raw_df, instruments, store, now)
    assert_same_rows(
        store.curated.read(), enrichment.curated_operations(raw_df, instruments, now)
    )
    assert (
        len(store.curated.read().inputFiles())
        <= len(store.curated.days()) + raw_df.count() // 100
    )

    operators = get_plan_operators(cleaning.clean_trades(raw_df, in_time_ranges=True))
    assert (operators[operators.index("Exchange") - 1] == "WindowGroupLimit") == (
        copies > 100
    )


def test_live_view_count_shuffles_only_keys(spark, awkward_dir):
    views.define_live_view(
        *(
            dataset.table(spark, awkward_dir, name)
            for name in ("raw_trades", "instruments")
        )
    )
    shuffles = get_shuffled_columns(spark.sql("SELECT count(*) FROM live_operations"))
    assert shuffles == [set(cleaning.TIME_FIRST_KEY), {"count"}]


def test_type_conversions_are_not_repeated_in_filters(raw):
    conditions = re.findall(
        r"^Condition : .*$",
        get_physical_plan(cleaning.get_valid_rows(raw)),
        re.MULTILINE,
    )
    assert conditions and not any("RLIKE" in condition for condition in conditions)


def test_trade_key_scan_prunes_descriptive_columns(raw):
    columns = set(
        re.findall(
            r"(\w+):", get_plan_attribute(cleaning.get_trade_keys(raw), "ReadSchema")
        )
    )
    assert columns == {
        "customer_id",
        "product_id",
        "event_time",
        "amount",
        "price",
        "quantity",
        "gender",
    }


def test_revenue_pulse_pushes_down_time_filter(spark, awkward_dir):
    pulse_df = QUERIES["revenue_pulse"](
        spark, awkward_dir, as_of=utc_time("2025-03-18 12:00:00")
    )
    assert "GreaterThanOrEqual(event_time" in get_plan_attribute(
        pulse_df, "PushedFilters"
    )


def test_time_filter_is_pushed_down_through_cleaning(raw):
    recent_df = cleaning.clean_trades(raw).filter(
        "event_time >= TIMESTAMP '2025-03-18'"
    )
    assert "GreaterThanOrEqual(event_time" in get_plan_attribute(
        recent_df, "PushedFilters"
    )


def test_incremental_rebuild_skips_processed_batches_and_unaffected_partitions(
    spark, store
):
    raw = store.landing().raw
    instruments = default_instruments(spark)
    raw.append(
        make_df(
            spark, [make_raw_trade(), make_raw_trade(event_time=utc_time("2024-01-02"))]
        )
    )
    incremental.rebuild_touched_days(store, instruments)
    for folder in (raw.path, store.curated.folders()[1]):
        for path in Path(folder).rglob("*.parquet"):
            path.write_text("made-up bytes that no job could read")

    raw.append(make_df(spark, [make_raw_trade(), make_raw_trade(customer_id="2")]))
    assert incremental.rebuild_touched_days(store, instruments) == ["2024-01-01"]
    assert collect_rows(store.product_mart.read().select("n_events")) == [(3,)]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_typed", 0),
        ("publish_envelope", 0),
        ("latest_raw_records", 0),
        ("duplicate_audit", 1),
        ("integrated_sources", 1),
        ("source_reconciliation", 2),
        ("price_candles", 2),
    ],
)
def test_query_shuffle_count(spark, awkward_dir, name, shuffles):
    assert (
        get_plan_operators(QUERIES[name](spark, awkward_dir)).count("Exchange")
        == shuffles
    )


def test_python_udf_runs_once_and_only_to_split_payloads(spark, awkward_dir):
    assert (
        get_plan_operators(QUERIES["ingest_funnel"](spark, awkward_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    for name in ("decode_typed", "curated_operations"):
        assert "Python" not in get_physical_plan(QUERIES[name](spark, awkward_dir))


def test_udfs_deserialize_without_package_installed(spark, awkward_dir, monkeypatch):
    pickled_commands = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(serializer, command):
        pickled_commands.append(original_dumps(serializer, command))
        return pickled_commands[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
    for name in ("payload_records", "product_return_correlation"):
        QUERIES[name](spark, awkward_dir)
    unpickle_script = (
        "import pickle, sys; sys.modules['gavel'] = None; pickle.load(sys.stdin.buffer)"
    )
    assert len(pickled_commands) >= 2
    for command in pickled_commands:
        subprocess.run(
            [sys.executable, "-c", unpickle_script], input=command, check=True
        )


def test_dimension_is_broadcast_only_within_size_threshold(
    spark, awkward_dir, settings
):
    assert "BroadcastHashJoin" in get_plan_operators(
        base.load_trades_with_sector(spark, awkward_dir)
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": 10})
    assert "BroadcastHashJoin" not in get_plan_operators(
        base.load_trades_with_sector(spark, awkward_dir)
    )


def test_summary_is_broadcast_only_within_row_limit(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 5)
    for row_count, expect_shuffle in [(5, False), (6, True)]:
        joined_df = skew.join_summary(
            spark.range(100),
            spark.range(row_count).selectExpr("id", "id AS size"),
            ["id"],
            "size",
        )
        assert ("SortMergeJoin" in get_plan_operators(joined_df)) == expect_shuffle


def test_ensure_parallelism_repartitions_only_scans_with_too_few_splits(raw):
    assert (
        ensure_parallelism(raw, size=1000) is raw
        and ensure_parallelism(raw, size=10**12) is raw
    )
    partition_sizes = Counter(
        collect_rows(
            ensure_parallelism(raw, size=10**6).selectExpr("spark_partition_id()")
        )
    )
    assert len(partition_sizes) == 8 and sum(partition_sizes.values()) == raw.count()


def test_ensure_parallelism_repartitions_small_file_scans(spark, raw, tmp_path):
    raw.write.option("maxRecordsPerFile", 12).parquet(str(tmp_path / "small"))
    repartitioned_df = ensure_parallelism(
        spark.read.parquet(str(tmp_path / "small")), size=10**6
    )
    assert (
        len(set(collect_rows(repartitioned_df.selectExpr("spark_partition_id()")))) == 8
    )


def test_payment_share_writes_no_intermediate_files(spark, awkward_dir):
    files_before = set(files.list_names(spark, get_shared_dir(spark)))
    QUERIES["payment_share"](spark, awkward_dir).collect()
    assert set(files.list_names(spark, get_shared_dir(spark))) <= files_before


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    files_before = files.list_names(spark, shared_dir)
    df = materialize(spark.range(3))
    assert (
        len(set(files.list_names(spark, shared_dir)) - set(files_before)) == 1
        and df.count() == 3
    )
    assert spark.conf.get("spark.checkpoint.dir", "") in shared_dir and scratch_path(
        spark, "table"
    ).startswith(shared_dir)


@pytest.mark.parametrize(
    "name", ["robust_price_bands", "price_jumps", "webhook_ingest"]
)
def test_results_do_not_depend_on_persisted_rdds(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert not result_df.isEmpty()
