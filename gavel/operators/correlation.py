"""Pairwise correlation of daily asset returns."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from gavel.functions import money
from gavel.operators import ordering
from gavel.operators.enrichment import with_derived_columns
from gavel.schemas import DOUBLE, LONG, schema
from gavel.session import materialize

ASSETS_PER_BAND = 500

_PAIRS_SCHEMA = schema(product_a=LONG, product_b=LONG, n_days=LONG, correlation=DOUBLE)


def daily_returns(trades: DataFrame) -> DataFrame:
    """Compute each asset's daily log return from its exact median price, where it also traded the day before."""
    ranked = ordering.with_rank_ranges(
        with_derived_columns(trades, "event_date"),
        ["product_id", "event_date"],
        "price",
    )
    middle_sum = ordering.value_at_rank(
        "price", "(n + 1) div 2"
    ) + ordering.value_at_rank("price", "n div 2 + 1")
    medians = ranked.groupBy("product_id", "event_date").agg(
        (middle_sum / 2).alias("level")
    )
    previous_day_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    with_previous = medians.withColumn(
        "before", F.max("level").over(previous_day_window)
    ).where("before IS NOT NULL")
    return with_previous.selectExpr(
        "product_id",
        "event_date",
        f"ln({money.ratio('level', 'before')}) AS log_return",
    )


def return_correlation(
    trades: DataFrame, min_days: int = 5, assets_per_band: int = ASSETS_PER_BAND
) -> DataFrame:
    """Compute the Pearson correlation of every asset pair with returns on at least ``min_days`` common dates.

    Assets with too few returns, such as one-off lots, are filtered out first. The rest are hashed into bands of bounded
    size, and each task computes the tile of the correlation matrix between two bands, so only the pairs in the result
    are ever emitted. The correlation is null where either return series is constant.
    """
    returns = daily_returns(trades).withColumn(
        "n_days", count("*").over(Window.partitionBy("product_id"))
    )
    series = materialize(returns.where(col("n_days") >= min_days).drop("n_days"))
    n_bands = max(
        1, math.ceil(series.select("product_id").distinct().count() / assets_per_band)
    )
    tiled = series.selectExpr(
        "*",
        f"pmod(xxhash64(product_id), {n_bands}) AS band",
        f"explode(sequence(0L, {n_bands - 1})) AS other",
    ).selectExpr(
        "*", "least(band, other) AS tile_row", "greatest(band, other) AS tile_column"
    )
    return tiled.groupBy("tile_row", "tile_column").applyInPandas(
        _make_tile_correlator(min_days), _PAIRS_SCHEMA
    )


def _make_tile_correlator(min_days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-tile pandas function. Closures are pickled by value, so executors do not need this package."""

    def pearson(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Correlate row-wise, ignoring NaNs, which must align in both inputs. Return NaN if either row is constant."""
        has_variance = (np.nanmax(x, axis=1) > np.nanmin(x, axis=1)) & (
            np.nanmax(y, axis=1) > np.nanmin(y, axis=1)
        )
        x, y = (values - np.nanmean(values, axis=1, keepdims=True) for values in (x, y))
        denominator = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
        return np.clip(
            np.nansum(x * y, axis=1) / np.where(has_variance, denominator, np.nan),
            -1,
            1,
        )

    def correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
        matrix = tile.pivot(
            index=["product_id", "band", "other"],
            columns="event_date",
            values="log_return",
        )
        ids, bands, other_bands = (
            matrix.index.get_level_values(level).to_numpy()
            for level in matrix.index.names
        )
        returns = matrix.to_numpy()

        results = []
        for asset_id, other_band, asset_returns in zip(ids, other_bands, returns):
            overlap_mask = ~np.isnan(returns + asset_returns)
            n_days = overlap_mask.sum(axis=1)
            pair_mask = (bands == other_band) & (ids > asset_id) & (n_days >= min_days)
            x, y = (
                np.where(overlap_mask, values, np.nan)[pair_mask]
                for values in (asset_returns, returns)
            )
            results.append(
                (
                    np.full(len(x), asset_id),
                    ids[pair_mask],
                    n_days[pair_mask],
                    pearson(x, y),
                )
            )
        return pd.DataFrame(
            {
                name: np.concatenate(chunks)
                for name, chunks in zip(_PAIRS_SCHEMA.names, zip(*results))
            }
        )

    return correlate_tile
