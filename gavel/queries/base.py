"""Shared helpers and dataset loaders for the named queries."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from gavel.functions.sql import build_select_list
from gavel.operators import cleaning, enrichment, ingest, marts
from gavel.schemas import PRODUCT_MART
from gavel.sources import dataset


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns of ``df`` to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.selectExpr(
        build_select_list(
            df.columns, {name: f"double({name})" for name in decimal_columns}
        )
    )


def query(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function as a named query. Monetary values stay exact until the final result is cast to doubles."""

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        return cast_decimals_to_double(build(*args, **kwargs))

    wrapper.is_query = True
    return wrapper


def load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's webhook payloads."""
    return dataset.read_for_parsing(spark, data_dir, "webhook_payloads")


def load_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records in the dataset's payloads, each with its validation result."""
    return ingest.validate_records(load_payloads(spark, data_dir))


def load_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's queue messages."""
    return dataset.read_for_parsing(spark, data_dir, "queue_messages")


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's raw trades."""
    return dataset.read_for_parsing(spark, data_dir, "raw_trades")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's product dimension."""
    return dataset.read(spark, data_dir, "instruments")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's batch history, or an empty DataFrame if the table does not exist."""
    return dataset.table(spark, data_dir, "batch_trades").read_or_empty()


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the dataset's trades."""
    return cleaning.clean_trades(raw(spark, data_dir))


def load_trade_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the business keys of the clean trades, which is much cheaper than loading full rows."""
    return cleaning.get_trade_keys(raw(spark, data_dir))


def load_trades_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's clean trades, enriched with their sector."""
    return enrichment.with_sector(
        load_trades(spark, data_dir), instruments(spark, data_dir)
    )


def product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart from clean trades, joining sectors after aggregation to avoid a lookup per trade."""
    product_stats_df = marts.price_statistics(load_trades(spark, data_dir), ["product"])
    return enrichment.with_sector(
        product_stats_df, instruments(spark, data_dir)
    ).selectExpr(PRODUCT_MART.names)
