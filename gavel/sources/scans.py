"""Helpers for batch and streaming file reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024

_BYTES_WORTH_A_TASK = 112 * 1024
# A scan cannot be split within a row group. Assume the worst case for JSON, which is far more expensive to parse.
_ROW_GROUP_BYTES = 4 * 1024 * 1024
_JSON_ROW_GROUP_BYTES = 128 * 1024 * 1024
_JSON_COLUMNS = {"body", "payload"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer knows to be empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(columns).limit(0)


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that reads every file under a directory once, capping batches to bound shuffle size.

    By default, Spark reads the entire backlog in one batch and skips files a week older than the newest it has seen.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return reader.option(
        "maxBytesPerTrigger", num_partitions * BATCH_BYTES_PER_PARTITION
    )


def stored_bytes(scan: DataFrame) -> int:
    """Return the size in bytes of the input files of ``scan``, using Spark's existing file listing."""
    return int(
        scan._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )


def ensure_parallelism(scan: DataFrame, size: int | None = None) -> DataFrame:
    """Repartition ``scan`` across the available cores if it has too few splits to use half of them.

    Parsing a row costs far more than shuffling it. Scans with enough splits are returned unchanged. For a streaming
    DataFrame, ``size`` (in bytes) is required.
    """
    size = stored_bytes(scan) if size is None else size
    num_splits = 1 + size // (
        _JSON_ROW_GROUP_BYTES
        if _JSON_COLUMNS.intersection(scan.columns)
        else _ROW_GROUP_BYTES
    )
    num_tasks = min(
        scan.sparkSession.sparkContext.defaultParallelism, size // _BYTES_WORTH_A_TASK
    )
    if num_tasks < 2 * num_splits:
        return scan
    return scan.repartition(
        num_tasks, col("_metadata.file_path"), expr("_metadata.row_index div 16")
    )
