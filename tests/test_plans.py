"""Tests for the batch jobs: the output they write to a store, and recovery when rerun after a failure."""

import json
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from gavel import schemas
from gavel.operators import cleaning, enrichment, integration, quality
from gavel.plans import compaction, incremental, refresh, views
from gavel.plans.feed import feed_to_marts
from gavel.sources import dataset
from gavel.sources.instruments import default_instruments
from gavel.sources.store import Store
from gavel.sources.tables import Table, VersionedTable
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import (
    as_text,
    utc_time,
    make_clean_trade,
    append_parquet_file,
    make_df,
    make_record,
    requests,
    make_raw_trade,
)
from tests.faults import failing_append, failing_rename


@pytest.fixture
def instruments(spark):
    return default_instruments(spark)


def list_data_files(table, path_filter=""):
    roots = table.folders() if isinstance(table, VersionedTable) else [table.path]
    return sorted(
        path
        for root in roots
        for path in Path(root).rglob("*.parquet")
        if path_filter in str(path)
    )


def assert_same_tables(store, expected_store):
    assert_same_rows(
        store.curated.read().drop("loaded_at"),
        expected_store.curated.read().drop("loaded_at"),
    )
    for name in ("product_mart", "payment_mart", "minute_mart"):
        assert_same_rows(
            getattr(store, name).read(), getattr(expected_store, name).read()
        )


def test_refresh_overwrites_all_partitions_and_sorts_each_file(
    spark, store, instruments, awkward_dir
):
    refresh.refresh_curated(
        make_df(spark, [make_raw_trade(event_time=utc_time("2001-01-01"))]),
        instruments,
        store,
    )
    refresh.refresh_curated(
        dataset.read(spark, awkward_dir, "raw_trades"), instruments, store
    )
    assert not list_data_files(store.curated, "event_date=2001-01-01")
    assert list_data_files(store.curated, "event_date=2025-03-18")
    for path in list_data_files(store.curated):
        arrow_table = pq.ParquetFile(path).read()
        assert str(arrow_table.schema.field("amount").type) == "decimal128(27, 9)"
        sort_keys = [("product", "ascending"), ("payment_method", "ascending")]
        assert arrow_table == arrow_table.sort_by(sort_keys, null_placement="at_start")

    expected = collect_rows(store.curated.read().selectExpr("count(*)", "sum(amount)"))
    for mart in (store.product_mart, store.payment_mart, store.minute_mart):
        assert (
            collect_rows(mart.read().selectExpr("sum(n_events)", "sum(total_amount)"))
            == expected
        )


def test_audited_refresh_logs_each_status_and_preserves_tables(
    spark, store, instruments, tmp_path
):
    append_parquet_file(
        tmp_path / "full",
        [
            make_raw_trade(),
            make_raw_trade(),
            make_raw_trade(gender="X"),
            make_raw_trade(customer_id="2"),
        ],
    )
    append_parquet_file(tmp_path / "empty", [])
    (tmp_path / "corrupt").write_text("made-up bytes that are no Parquet file")
    sources = [
        Table(spark, str(tmp_path / name), schemas.RAW)
        for name in ("full", "empty", "missing", "corrupt")
    ]
    runs = [refresh.run_audited_refresh(sources[0], instruments, store)]
    initial_files = list_data_files(store.curated)
    runs += [
        refresh.run_audited_refresh(source, instruments, store)
        for source in sources[1:]
    ]

    log_df = store.run_log.read().orderBy("run_at")
    assert collect_rows(
        log_df.select("process", "status", "source_rows", "target_rows", "dup_rows")
    ) == [
        ("etl_limpia", "OK", 4, 2, 2),
        ("etl_limpia", "SIN_DATOS", 0, 0, 0),
        *[("etl_limpia", "ERROR", None, None, None)] * 2,
    ]
    assert collect_rows(log_df.select("job_id", "message")) == [
        (run.job_id, run.message) for run in runs
    ]
    assert (
        runs[0].message == "Refresco de capa limpia completado."
        and "missing" in runs[2].message
    )
    assert list_data_files(store.curated) == initial_files


def test_failed_rebuild_preserves_previous_table(spark, store, instruments):
    refresh.refresh_curated(make_df(spark, [make_raw_trade()]), instruments, store)
    failing_df = (
        make_df(spark, [make_raw_trade()] * 2)
        .repartition(2)
        .withColumn("product", expr("string(raise_error(product))"))
    )
    with pytest.raises(Exception, match="Nvidia"):
        refresh.refresh_curated(failing_df, instruments, store)
    assert store.curated.read().count() == 1


def test_refresh_keeps_snapshots_readable_and_lists_superseded_versions(
    spark, store, instruments
):
    raw = store.landing().raw
    raw.append(make_df(spark, [make_raw_trade()]))
    refresh.refresh_curated(raw, instruments, store)
    snapshots = [store.curated.read(), store.product_mart.read()]
    first_version_dir = Path(store.curated.folders()[0]).parent
    assert store.superseded() == []

    raw.append(make_df(spark, [make_raw_trade(customer_id="2", product="Apple")]))
    incremental.rebuild_touched_days(store, instruments)
    refresh.refresh_curated(raw, instruments, store)
    assert [len(df.collect()) for df in snapshots] == [1, 1]
    assert str(first_version_dir) in store.superseded()
    for folder in store.superseded():
        shutil.rmtree(folder)
    assert [
        table.read().count()
        for table in (store.curated, store.product_mart, store.minute_mart)
    ] == [2, 2, 2]


def test_new_row_after_full_refresh_rewrites_one_partition(spark, store, instruments):
    raw = store.landing().raw
    raw.append(
        make_df(
            spark,
            [
                make_raw_trade(event_time=utc_time(f"2024-01-0{day}"))
                for day in (1, 2, 3)
            ],
        )
    )
    refresh.run_transform(raw, instruments, store)
    files_before = set(list_data_files(store.curated))
    raw.append(
        make_df(spark, [make_raw_trade(event_time=utc_time("2024-01-02 12:00:00"))])
    )
    assert incremental.rebuild_touched_days(store, instruments) == ["2024-01-02"]
    assert {
        path.parent.name for path in files_before ^ set(list_data_files(store.curated))
    } == {"event_date=2024-01-02"}
    assert collect_rows(spark.table("quality")) == [(4, 4, 0, 0)]


def test_incremental_rebuild_resets_after_refresh_from_another_source(
    spark, store, instruments
):
    store.landing().raw.append(make_df(spark, [make_raw_trade()]))
    incremental.rebuild_touched_days(store, instruments)
    refresh.refresh_curated(
        make_df(spark, [make_raw_trade(event_time=utc_time("2001-01-01"))]),
        instruments,
        store,
    )
    assert (
        incremental.rebuild_touched_days(store, instruments)
        == store.curated.days()
        == ["2024-01-01"]
    )


def test_attached_history_appears_only_in_integrated_view(spark, store, instruments):
    def collect_customer_origins(session, view_name):
        return sorted(
            collect_rows(session.table(view_name).select("customer_id", "origin"))
        )

    raw = store.landing().raw
    raw.append(make_df(spark, [make_raw_trade(), make_raw_trade(customer_id="2")]))
    refresh.run_transform(raw, instruments, store)
    views.publish_views(store, "with_history")
    for _ in range(2):
        views.attach_history(
            make_df(
                spark,
                [make_clean_trade(), make_clean_trade(customer_id=7)] * 2,
                schemas.CLEAN,
            ),
            store,
        )
    raw.append(make_df(spark, [make_raw_trade(customer_id="3")]))
    incremental.rebuild_touched_days(store, instruments)

    expected = [(1, "BATCH"), (2, "REALTIME"), (3, "REALTIME"), (7, "BATCH")]
    assert collect_customer_origins(spark, "integrated_sources") == expected
    assert (
        collect_customer_origins(spark.newSession(), "with_history.integrated_sources")
        == expected
    )
    assert raw.read().count() == store.curated.read().count() == 3


def test_transform_writes_nothing_when_raw_is_empty(store, instruments):
    assert (
        refresh.run_transform(store.landing().raw, instruments, store).collect() == []
    )
    assert not Path(store.root).exists()


def test_transform_with_no_valid_rows(spark, store, instruments):
    store.landing().raw.append(make_df(spark, [make_raw_trade(price=0.0)]))
    assert collect_rows(
        refresh.run_transform(store.landing().raw, instruments, store)
    ) == [(1, 0, 1, 100)]
    assert collect_rows(spark.table("flow_monitor")) == [
        (None, None, "OK: flujo activo")
    ]


@pytest.mark.parametrize("name", ["raw_trades", "raw_trades_text"])
def test_views_match_operator_results(spark, store, awkward_dir, name):
    raw = dataset.table(spark, awkward_dir, name)
    instruments = dataset.read(spark, awkward_dir, "instruments")
    refresh.run_transform(raw, instruments, store)
    curated_df = store.curated.read()
    assert_same_rows(
        spark.table("live_operations"),
        enrichment.live_operations(raw.read(), instruments),
    )
    assert_same_rows(
        spark.table("quality"), quality.quality_summary(raw.read(), curated_df)
    )
    assert_same_rows(
        spark.table("duplicate_audit"), quality.duplicate_audit(raw.read())
    )
    assert_same_rows(
        spark.table("integrated_sources"), integration.integrated_sources(curated_df)
    )
    monitor_dfs = spark.table("flow_monitor"), quality.flow_monitor(curated_df)
    assert_same_rows(*(df.drop("minutes_idle") for df in monitor_dfs))


def test_views_reflect_appends_and_rebuilds_without_redefinition(
    spark, store, instruments, tmp_path
):
    raw = Table(spark, str(tmp_path / "raw"), schemas.RAW)
    row_counts_sql = "SELECT (SELECT count(*) FROM live_operations), raw_rows, clean_rows FROM quality"
    append_parquet_file(tmp_path / "raw", [make_raw_trade()])
    refresh.run_transform(raw, instruments, store)
    assert collect_rows(spark.sql(row_counts_sql)) == [(1, 1, 1)]
    append_parquet_file(
        tmp_path / "raw",
        [make_raw_trade(), make_raw_trade(event_time=utc_time("2000-01-01"))],
    )
    assert collect_rows(spark.sql(row_counts_sql)) == [(2, 3, 1)]
    refresh.run_audited_refresh(raw, instruments, store)
    assert collect_rows(spark.sql(row_counts_sql)) == [(2, 3, 2)]


@pytest.mark.parametrize(
    "stage", ["rejects", "landing/0001-typed/dead_letters", "run_log"]
)
def test_feed_pipeline_recovers_from_failure_at_any_stage(
    spark, store, instruments, tmp_path, stage
):
    batch = [
        make_record(),
        make_record(),
        make_record(monto=0),
        make_record(cantidad=2.5),
        make_record(genero="X"),
    ]
    append_parquet_file(
        tmp_path / "bodies", requests(json.dumps(batch), "oops"), schemas.PAYLOADS
    )
    payload_stream = Table(spark, str(tmp_path / "bodies"), schemas.PAYLOADS).stream()
    with failing_append(store.path(stage)):
        feed_to_marts(payload_stream, instruments, store)
    append_parquet_file(
        tmp_path / "bodies",
        requests(json.dumps(make_record(id_cliente=2)), first_id=2),
        schemas.PAYLOADS,
    )

    assert collect_rows(feed_to_marts(payload_stream, instruments, store)) == [
        (4, 2, 2, 50)
    ]
    tables = store.requests, store.rejects, store.messages, store.landing().dead_letters
    assert [table.read().count() for table in tables] == [3, 1, 5, 1]
    assert collect_rows(store.product_mart.read().select("product", "n_events")) == [
        ("Nvidia", 2)
    ]


@pytest.mark.parametrize("lands_text", [False, True])
def test_incremental_rebuild_rewrites_only_affected_partitions(
    spark, store, instruments, tmp_path, lands_text
):
    def append_trades(*rows):
        raw.append(
            make_df(
                spark, [as_text(row) if lands_text else row for row in rows], raw.schema
            )
        )

    raw = store.open_landing(lands_text).raw
    append_trades(
        *(
            make_raw_trade(
                event_time=utc_time(f"2024-01-0{day} 23:59:59.999999"), price=float(day)
            )
            for day in (1, 2, 3, 4)
        )
    )
    incremental.rebuild_touched_days(store, instruments)
    unaffected_files = list_data_files(store.curated, "event_date=2024-01-02")

    preferred_duplicate = make_raw_trade(
        event_time=utc_time("2024-01-01 23:59:59.999999"), product="Apple"
    )
    append_trades(
        preferred_duplicate,
        make_raw_trade(event_time=utc_time("2024-01-02"), gender="X"),
    )
    append_trades(
        make_raw_trade(event_time=utc_time("2024-01-03"), payment_method="vale"),
        make_raw_trade(event_time=utc_time("2024-01-05")),
    )
    with failing_rename(after=2):
        incremental.rebuild_touched_days(store, instruments)
    assert incremental.rebuild_touched_days(store, instruments) == [
        "2024-01-01",
        "2024-01-03",
        "2024-01-05",
    ]
    assert incremental.rebuild_touched_days(store, instruments) == []
    assert list_data_files(store.curated, "event_date=2024-01-02") == unaffected_files

    expected_store = Store(spark, str(tmp_path / "rebuilt"))
    refresh.refresh_curated(raw.read(), instruments, expected_store)
    assert_same_tables(store, expected_store)


def rebuild_all(store, instruments):
    refresh.refresh_curated(store.landing().raw, instruments, store)


@pytest.fixture(scope="module")
def stale_and_fresh(spark, tmp_path_factory):
    """Return a store with unprocessed raw rows and a fully refreshed store with the expected tables."""
    stale_store, fresh_store = (
        Store(spark, str(tmp_path_factory.mktemp(name))) for name in ("stale", "fresh")
    )
    raw = stale_store.landing().raw
    instruments = default_instruments(spark)
    raw.append(
        make_df(
            spark,
            [
                make_raw_trade(),
                make_raw_trade(customer_id="2"),
                make_raw_trade(event_time=utc_time("2024-01-02")),
            ],
        )
    )
    incremental.rebuild_touched_days(stale_store, instruments)
    raw.append(
        make_df(
            spark, [make_raw_trade(product="Apple"), make_raw_trade(customer_id="3")]
        )
    )
    refresh.refresh_curated(raw.read(), instruments, fresh_store)
    return stale_store, fresh_store


@pytest.mark.parametrize("rebuild", [incremental.rebuild_touched_days, rebuild_all])
@pytest.mark.parametrize("step", range(6))
def test_incremental_rebuild_recovers_from_failure_at_any_step(
    store, instruments, stale_and_fresh, rebuild, step
):
    stale_store, fresh_store = stale_and_fresh
    shutil.copytree(stale_store.root, store.root)
    with failing_rename(after=step):
        rebuild(store, instruments)
    tables = store.curated, store.product_mart, store.payment_mart, store.minute_mart
    assert not any(table.read().isEmpty() for table in tables)
    incremental.rebuild_touched_days(store, instruments)
    assert_same_tables(store, fresh_store)


def test_incremental_rebuild_handles_many_partitions_and_extreme_timestamps(
    spark, store, instruments
):
    def append_trades(*event_times):
        raw.append(
            make_df(
                spark,
                [
                    as_text(make_raw_trade(event_time=event_time))
                    for event_time in event_times
                ],
                raw.schema,
            )
        )

    raw = store.open_landing(as_text=True).raw
    append_trades("2024-01-20")
    incremental.rebuild_touched_days(store, instruments)
    normal_dates = [f"2024-01-{day:02d}" for day in range(1, 25) if day != 20]
    append_trades(
        "9999-12-31T23:00:00-03:00", "0001-01-01T00:00:00+03:00", *normal_dates
    )
    assert incremental.rebuild_touched_days(store, instruments) == [
        "+10000-01-01",
        "0000-12-31",
        *normal_dates,
    ]
    assert collect_rows(store.payment_mart.read().select("n_events")) == [(26,)]


@pytest.fixture
def incoming(spark, store):
    """Seed the clean table with four trades and return a batch to upsert.

    The batch holds a higher-ranked duplicate, a lower-ranked duplicate, an exact duplicate and a new trade.
    """
    existing_rows = [
        make_clean_trade(customer_id=customer_id) for customer_id in (1, 2, 3)
    ]
    existing_rows.append(
        make_clean_trade(customer_id=4, event_time=utc_time("2024-02-01"))
    )
    incremental.merge_into_clean(store, make_df(spark, existing_rows, schemas.CLEAN))
    names_by_id = {1: "Abel", 2: "Zoe", 3: "Ana Pérez", 5: "Eva"}
    incoming_rows = [
        make_clean_trade(customer_id=customer_id, customer_name=name)
        for customer_id, name in names_by_id.items()
    ]
    return make_df(spark, incoming_rows, schemas.CLEAN)


def test_merge_is_idempotent(store, incoming):
    unaffected_files = list_data_files(store.clean, "event_date=2024-02-01")
    changes_df = incremental.merge_into_clean(store, incoming).filter(
        "change != 'unchanged'"
    )
    assert_same_rows(
        changes_df.select("customer_name", "change"),
        [("Abel", "updated"), ("Eva", "inserted")],
    )
    assert_same_rows(
        incremental.merge_into_clean(store, incoming).select("change"),
        [("unchanged",)] * 5,
    )
    assert list_data_files(store.clean, "event_date=2024-02-01") == unaffected_files


def test_merge_loses_no_rows_after_failed_rename(store, incoming):
    expected = cleaning.dedup_business_key(
        store.clean.read().select(incoming.columns).union(incoming)
    ).toArrow()
    with failing_rename(after=0):
        incremental.merge_into_clean(store, incoming)
    assert_same_rows(
        incremental.merge_into_clean(store, incoming).drop("change"), expected
    )


@pytest.mark.parametrize("name", ["raw_trades", "raw_trades_text"])
def test_compaction_preserves_rows_and_writes_one_file_per_partition(
    spark, awkward_dir, tmp_path, name
):
    source = Table(spark, str(tmp_path / "small_files"), dataset.SCHEMAS[name])
    dataset.read(spark, awkward_dir, name).repartition(12).write.parquet(source.path)
    compacted = compaction.compact_raw_table(source, str(tmp_path / "compacted"))
    assert_same_rows(compacted.read().drop("event_date"), source.read())
    file_counts = dict(
        collect_rows(
            compaction.partition_report(compacted).select("event_date", "n_files")
        )
    )
    assert (
        None in file_counts
        and set(file_counts.values()) == {1}
        and len(file_counts) == len(list_data_files(compacted))
    )
    with pytest.raises(FileExistsError):
        compaction.compact_raw_table(source, compacted.path)


def test_store_reads_compacted_raw_table_and_later_batches(spark, store, instruments):
    def append_batches(*batch_ids):
        for batch_id in batch_ids:
            raw.append(
                make_df(spark, [make_raw_trade(customer_id=str(batch_id))]).coalesce(1),
                f"loader-{batch_id:010d}",
            )

    def count_view_input_files():
        return spark.sql(
            f"SELECT DISTINCT input_file_name() FROM {raw.as_sql()}"
        ).count()

    raw = store.landing().raw
    append_batches(0, 1, 2)
    raw.append(make_df(spark, [make_raw_trade()]).coalesce(1))
    refresh.run_transform(raw, instruments, store)
    rows_before = spark.table("live_operations").toArrow()
    assert count_view_input_files() == 4
    compaction.compact_landing(store)
    assert count_view_input_files() == len(raw.read().inputFiles()) == 1
    assert_same_rows(spark.table("live_operations"), rows_before)

    append_batches(3)
    assert count_view_input_files() == 2 and spark.table("live_operations").count() == 4
    compaction.compact_landing(store)
    assert count_view_input_files() == 1 and collect_rows(
        refresh.run_transform(raw, instruments, store)
    ) == [(5, 4, 1, 20)]


def test_compaction_splits_large_partition_into_files_near_target_size(spark, tmp_path):
    rng, target_bytes = random.Random(3), 100_000
    append_parquet_file(
        tmp_path / "raw",
        [make_raw_trade(customer_name=rng.randbytes(50).hex()) for _ in range(5000)],
    )
    append_parquet_file(
        tmp_path / "raw", [make_raw_trade(event_time=utc_time("2024-01-02"))] * 10
    )
    source = Table(spark, str(tmp_path / "raw"), schemas.RAW)
    compacted = compaction.compact_raw_table(
        source, str(tmp_path / "out"), target_bytes
    )
    file_sizes = [
        path.stat().st_size
        for path in list_data_files(compacted, "event_date=2024-01-01")
    ]
    assert len(file_sizes) > 1 and all(
        target_bytes / 2 < size < target_bytes * 1.2 for size in file_sizes
    )
    assert len(list_data_files(compacted, "event_date=2024-01-02")) == 1
