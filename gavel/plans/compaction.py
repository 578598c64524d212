"""Small-file compaction: rewrite a streamed raw table into a few files per day."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, floor

from gavel import schemas
from gavel.functions import clock
from gavel.operators import cleaning
from gavel.operators.skew import MAX_BROADCAST_ROWS
from gavel.plans import views
from gavel.session import materialize, materialize_as_parquet
from gavel.sources import files
from gavel.sources.scans import stored_bytes
from gavel.sources.store import Store
from gavel.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

_SIZE_SAMPLE_ROWS = 200_000


def compact_raw_table(
    source: Table, target_path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> Table:
    """Copy every row of ``source`` into a new table partitioned by ``event_date``, in files of about the target size.

    Rows with no event time get their own partition. Large days are split across tasks, one per output file.
    The table is moved to ``target_path`` only after its row count is verified; ``source`` is not modified.
    """
    return _compact([source.read()], target_path, target_file_bytes)


def compact_landing(store: Store, target_file_bytes: int = TARGET_FILE_BYTES) -> Table:
    """Compact the store's raw table, and point its readers and views at the compacted copy plus any later loads."""
    raw = store.landing().raw
    raw.create()
    scans, bookmark = raw.parts()
    compacted = _compact(scans, raw.new_base_path(), target_file_bytes)
    raw.adopt(compacted.path, bookmark)
    views.redefine_views(store)
    return compacted


def _compact(
    scans: Sequence[DataFrame], target_path: str, target_file_bytes: int
) -> Table:
    spark = scans[0].sparkSession
    df = reduce(DataFrame.union, scans)
    target = Table(
        spark, target_path, schemas.schema(df.schema, event_date=schemas.DATE)
    )
    if target.exists():
        raise FileExistsError(f"{target_path} exists already.")
    staging = Table(spark, target.path_aside("incoming"), target.schema)
    expected_count = df.count()
    # SQL views infer their schema from a file, and an empty partitioned write produces no files.
    partition_col = "event_date" if expected_count else None
    _repartition_by_output_file(scans, target_file_bytes).write.parquet(
        staging.path, partitionBy=partition_col
    )

    written_count = staging.read().count()
    if written_count != expected_count:
        raise RuntimeError(
            f"Compaction wrote {written_count} of {expected_count} rows to {staging.path}."
        )
    files.rename(spark, staging.path, target.path)
    return target


def _repartition_by_output_file(
    scans: Sequence[DataFrame], target_file_bytes: int
) -> DataFrame:
    """Add ``event_date`` and repartition into each day's files, hashing row positions to spread duplicates evenly."""
    date_sql = clock.utc_date(
        cleaning.type_cast_rules(scans[0].schema).get("event_time", "event_time")
    )
    extra_exprs = (
        f"{date_sql} AS event_date",
        "xxhash64(_metadata.file_path, _metadata.row_index) AS draw",
    )
    df = reduce(DataFrame.union, (scan.selectExpr("*", *extra_exprs) for scan in scans))

    n_files = (
        floor(
            count("*")
            * _estimate_bytes_per_row(scans, target_file_bytes)
            / target_file_bytes
        )
        + 1
    )
    files_per_day = df.groupBy(col("event_date").alias("day")).agg(
        n_files.alias("n_files")
    )
    layout = materialize(
        files_per_day.withColumn(
            "files_so_far", F.sum("n_files").over(Window.orderBy("day"))
        )
    )
    n_days, total_files = layout.selectExpr(
        "count(*)", "coalesce(sum(n_files), 1)"
    ).first()
    if n_days <= MAX_BROADCAST_ROWS:
        layout = broadcast(layout)

    partition_id = expr("int(files_so_far - 1 - pmod(draw, n_files))")
    repartitioned = df.join(layout, expr("event_date <=> day")).repartitionById(
        total_files, partition_id
    )
    return repartitioned.select(*scans[0].columns, "event_date")


def _estimate_bytes_per_row(
    scans: Sequence[DataFrame], target_file_bytes: int
) -> float:
    """Estimate bytes per row by writing a sample file, since small files compress too poorly to be representative."""
    if sum(map(stored_bytes, scans)) < target_file_bytes:
        return 0.0
    df = reduce(DataFrame.union, scans)
    sample = materialize_as_parquet(
        df.sample(min(1.0, _SIZE_SAMPLE_ROWS / max(df.count(), 1)), seed=0).repartition(
            1
        )
    )
    return stored_bytes(sample) / max(sample.count(), 1)


def partition_report(compacted: Table) -> DataFrame:
    """Count the rows, distinct rows and data files in each partition of a compacted table."""
    df = compacted.read()
    per_file = df.groupBy("event_date", "_metadata.file_path").agg(
        count("*").alias("n_rows")
    )
    distinct_rows = df.distinct().selectExpr("event_date", "bigint(NULL) AS n_rows")
    return (
        per_file.select("event_date", "n_rows")
        .union(distinct_rows)
        .groupBy("event_date")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count_if(n_rows IS NULL) AS distinct_rows"),
            expr("count(n_rows) AS n_files"),
        )
    )
