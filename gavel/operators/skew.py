"""Skew-resistant joins between a large DataFrame and a summary with one row per join key.

Adaptive query execution (AQE) handles skew only when both sides come directly from a shuffle, which a summary does not.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Broadcast threshold for fixed-width rows, such as ids and numbers.
MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 50_000
MAX_SALTS = 200_000


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    size: str,
    how: str = "inner",
    n_keys: int | None = None,
) -> DataFrame:
    """Join ``df`` to a fixed-width ``summary``, using a broadcast join if it is small and a salted join otherwise.

    Unless ``n_keys`` gives an upper bound on its row count, the summary is counted and should be materialized first.
    """
    if (summary.count() if n_keys is None else n_keys) <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(summary), list(on), how)
    return salted_join(df, summary, on, size, how, ROWS_PER_SALT)


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    size: str,
    how: str,
    rows_per_salt: int,
) -> DataFrame:
    """Join ``df`` to a ``summary`` of any length, whose ``size`` column estimates the matching rows per key.

    Rows with a hot key are distributed across several salts, and the summary row is replicated for each. Each salt
    targets ``rows_per_salt`` rows, or the total row count divided by :data:`MAX_SALTS` if that is larger. This caps
    the number of hot keys at :data:`MAX_SALTS`, and only those keys and their salt counts are broadcast.
    """
    total_rows = summary.agg(F.sum(size)).first()[0] or 0
    n_salts = ceil(col(size) / max(rows_per_salt, total_rows / MAX_SALTS))
    hot_keys = summary.filter(n_salts > 1).select(*on, n_salts.alias("_salts"))
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = when(col("_salts").isNull(), 0).otherwise(
        pmod(xxhash64(*hashable_columns), col("_salts"))
    )
    salted = df.join(broadcast(hot_keys), list(on), "left").withColumn("_salt", salt)
    replicated = summary.withColumn(
        "_salt", explode(sequence(lit(0), greatest(n_salts - 1, lit(0))))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt", "_salts")
