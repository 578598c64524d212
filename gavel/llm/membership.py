"""Semi and anti joins against a key table that shuffle as little document text as possible.

A small key table is broadcast. For a larger one, rows are prefiltered with a size-capped Bloom filter, and only those
that pass are shuffled for the join. A table that would saturate the filter is joined directly. All three are exact.
"""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from gavel.operators import skew

# Maximum number of 4 KB Spark bitmaps in the Bloom filter table. Each key sets three bits in a single bitmap.
MAX_BITMAPS = 8_192

_POSITION_BITS = 15
_PROBES = 3
_BITS_PER_KEY = 16
_FEWEST_BITS_PER_KEY = 3


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Mapping[str, Column], how: str
) -> DataFrame:
    """Filter ``df`` with a ``semi`` or ``anti`` join against the materialized table ``keys_df``.

    ``on`` maps each join key column of ``keys_df`` to an expression on ``df``, which must have the same type. The join
    is null-safe, and duplicates on either side do not affect whether a row is kept.
    """
    keyed_df = df.select(
        struct("*").alias("row"),
        struct(*(on[name].alias(name) for name in on)).alias("key"),
    )
    lookup_df = keys_df.select(struct(*on).alias("key"))
    n_keys = keys_df.count()
    if n_keys <= skew.MAX_BROADCAST_ROWS:
        return keyed_df.join(broadcast(lookup_df), "key", how).select("row.*")
    if n_keys * _FEWEST_BITS_PER_KEY > MAX_BITMAPS << _POSITION_BITS:
        return keyed_df.join(lookup_df, "key", how).select("row.*")
    flagged_df = with_bloom_filter_flag(keyed_df, lookup_df, n_keys)
    joined_df = (
        flagged_df.filter("maybe_listed").join(lookup_df, "key", how).select("row.*")
    )
    return (
        joined_df
        if how == "semi"
        else joined_df.union(flagged_df.filter("NOT maybe_listed").select("row.*"))
    )


def with_bloom_filter_flag(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Add ``maybe_listed``: true if ``key`` is among the ``n_keys`` keys in ``keys_df``, with some false positives."""
    n_bitmaps = min(
        math.ceil(max(n_keys, 1) * _BITS_PER_KEY / 2**_POSITION_BITS), MAX_BITMAPS
    )
    *probe_hashes, bucket_hash = (
        shiftrightunsigned(xxhash64("key"), n * _POSITION_BITS)
        for n in range(_PROBES + 1)
    )
    bucket = bucket_hash % n_bitmaps
    positions = [
        pmod(probe_hash, lit(2**_POSITION_BITS)) for probe_hash in probe_hashes
    ]
    set_bits_df = keys_df.select(
        bucket.alias("number"), explode(array(*positions)).alias("position")
    )
    bitmaps_df = set_bits_df.groupBy("number").agg(
        bitmap_construct_agg("position").alias("bitmap")
    )
    might_contain = reduce(
        operator.and_, (_is_bit_set(col("bitmap"), position) for position in positions)
    )
    joined_df = df.withColumn("number", bucket).join(
        broadcast(bitmaps_df), "number", "left"
    )
    return joined_df.select(
        *df.columns, might_contain.eqNullSafe(True).alias("maybe_listed")
    )


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = conv(
        F.hex(bitmap.substr((shiftright(position, 3) + 1).cast("int"), lit(1))), 16, 10
    ).cast("int")
    return getbit(byte, (position % 8).cast("int")) == 1
