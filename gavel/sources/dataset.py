"""Dataset readers. A dataset directory holds each input table as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.sources.scans import ensure_parallelism, stored_bytes
from gavel.sources.tables import Table

SCHEMAS = {
    "raw_trades": schemas.RAW,
    "raw_trades_text": schemas.RAW_TEXT,
    "landed_trades": schemas.LANDED,
    "batch_trades": schemas.CLEAN,
    "webhook_payloads": schemas.PAYLOADS,
    "queue_messages": schemas.QUEUE_MESSAGES,
    "dead_letters": schemas.DEAD_LETTERS,
    "instruments": schemas.INSTRUMENTS,
    "run_log": schemas.RUN_LOG,
}


def table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the input table ``name`` with its declared schema."""
    return Table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name``."""
    return table(spark, data_dir, name).read()


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name``, repartitioning if needed to parallelize parsing."""
    return table(spark, data_dir, name).read_for_parsing()


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` as a stream, repartitioning if needed to parallelize parsing."""
    source = table(spark, data_dir, name)
    return ensure_parallelism(source.stream(), stored_bytes(source.read()))
