"""The store's product dimension, with a default for deployments that do not provide one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

from gavel.sources.store import Store

# Maps each company traded in the auction to its sector.
DEFAULT_SECTORS = {
    "Nvidia": "Semiconductores",
    "Apple": "Hardware",
    "Cisco": "Redes / Hardware",
    "Microsoft": "Software / Cloud",
    "Alphabet": "Software / Cloud",
    "Meta": "Software / Cloud",
    "Salesforce": "Software / Cloud",
    "Amazon": "Servicios / Retail",
    "Disney": "Servicios / Media",
}


def default_instruments(spark: SparkSession) -> DataFrame:
    """Return :data:`DEFAULT_SECTORS` as a DataFrame with ``product`` and ``sector`` columns."""
    sector_map = map_from_arrays(
        lit(list(DEFAULT_SECTORS)), lit(list(DEFAULT_SECTORS.values()))
    )
    return spark.range(1, numPartitions=1).select(
        explode(sector_map).alias("product", "sector")
    )


def load_instruments(store: Store) -> DataFrame:
    """Read the store's product dimension, falling back to the default if it does not exist."""
    return (
        store.instruments.read()
        if store.instruments.exists()
        else default_instruments(store.spark)
    )
