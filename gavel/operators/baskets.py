"""Market basket analysis. A basket is the set of assets that one customer buys on one day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from gavel.operators.enrichment import derived_column
from gavel.operators.skew import join_summary
from gavel.session import materialize, materialize_as_parquet

ITEMS_PER_SALT = 128

_BASKET_KEY = ["customer_id", "event_date"]
_BASKET_SIZE_ORDER = "struct(size, customer_id, event_date)"


def bought_together(
    trades: DataFrame, min_baskets: int = 5, items_per_salt: int = ITEMS_PER_SALT
) -> DataFrame:
    """Return every asset pair that occurs in at least ``min_baskets`` baskets, with its exact count and lift.

    An automated trader's basket contains a share of all one-off lots, so pairing them would be quadratic in the input.
    Prefix filtering (Chaudhuri et al., 2006) avoids this: an asset's ``min_baskets - 1`` largest baskets cannot make a
    pair frequent on their own, so they generate no candidate pairs and are only probed for other baskets' candidates.
    """
    if min_baskets < 2:
        raise ValueError("A pair must be asked to share at least two baskets.")
    items = materialize(
        trades.select(
            "customer_id", derived_column("event_date"), "product_id"
        ).distinct()
    )
    baskets = materialize(items.groupBy(_BASKET_KEY).agg(count("*").alias("size")))
    n_baskets = baskets.count()
    items_with_size = join_summary(
        items, baskets, _BASKET_KEY, "size", n_keys=n_baskets
    )
    assets = materialize(_frequent_assets(items, items_with_size, min_baskets))

    frequent_items = join_summary(
        items_with_size.filter("size > 1"), assets, ["product_id"], "baskets"
    )
    candidates = _count_pairs(
        frequent_items.filter(f"{_BASKET_SIZE_ORDER} < largest[0]"), items_per_salt
    )
    pairs = _add_largest_basket_counts(candidates, assets, items).filter(
        col("n_baskets") >= min_baskets
    )
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "n_baskets",
        "baskets_a",
        "baskets_b",
        f"double(n_baskets) * {n_baskets} / (double(baskets_a) * baskets_b) AS lift",
    )


def _frequent_assets(
    items: DataFrame, items_with_size: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the assets in at least ``min_baskets`` baskets, with their ``largest`` baskets in ascending order."""
    frequent = (
        items.groupBy("product_id")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    size_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(*map(desc, ["size", *_BASKET_KEY]))
    )
    top = items_with_size.withColumn("place", size_rank).filter(
        col("place") < min_baskets
    )
    largest = top.groupBy("product_id").agg(
        expr(f"sort_array(collect_list({_BASKET_SIZE_ORDER})) AS largest")
    )
    return frequent.join(largest, "product_id")


def _count_pairs(items: DataFrame, items_per_salt: int) -> DataFrame:
    """Count the baskets in ``items`` that contain each pair. Salting spreads large baskets across several tasks."""
    n_salts = f"ceil(size / {items_per_salt})"
    left = items.selectExpr(
        *_BASKET_KEY,
        "product_id AS product_a",
        f"pmod(xxhash64(product_id), {n_salts}) AS salt",
    )
    right = items.selectExpr(
        *_BASKET_KEY,
        "product_id AS product_b",
        f"explode(sequence(0L, {n_salts} - 1)) AS salt",
    )
    pairs = left.join(right, [*_BASKET_KEY, "salt"]).filter("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(count("*").alias("proposals"))


def _add_largest_basket_counts(
    candidates: DataFrame, assets: DataFrame, items: DataFrame
) -> DataFrame:
    """Add the baskets skipped by prefix filtering to each candidate pair's count.

    They are all among the ``largest`` baskets of whichever asset in the pair has the smaller ``largest[0]``.
    """
    candidates = pairs = materialize_as_parquet(candidates)
    n_assets = assets.count()
    for side in "ab":
        stats = assets.selectExpr(
            f"product_id AS product_{side}",
            f"baskets AS baskets_{side}",
            f"largest AS {side}",
        )
        pair_counts = pairs.groupBy(f"product_{side}").agg(count("*").alias("partners"))
        summary = stats.join(pair_counts, f"product_{side}")
        candidates = join_summary(
            candidates, summary, [f"product_{side}"], "partners", n_keys=n_assets
        ).drop("partners")
    pair_columns = ["product_a", "product_b", "baskets_a", "baskets_b", "proposals"]
    probes = candidates.selectExpr(
        *pair_columns,
        "if(a[0] <= b[0], product_b, product_a) AS product_id",
        "inline(if(a[0] <= b[0], a, b))",
    )
    probe_results = probes.join(
        items.withColumn("found", lit(True)), [*_BASKET_KEY, "product_id"], "left"
    )
    return probe_results.groupBy(pair_columns).agg(
        expr("proposals + count(found) AS n_baskets")
    )
