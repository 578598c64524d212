"""Recommend assets to each customer based on the purchases of similar customers.

Customers with the same most-traded asset form a cohort. Assets are ranked by total interaction weight (``attention``)
within each cohort and across the whole market. Each customer is recommended the top assets that they do not own from
their cohort's ranking, falling back to the market ranking when there are too few.

The cost is linear in the number of purchases. Neither asset pairs nor a customer-asset cross join are built, yet no
candidate is lost: the top unowned ranks are derived from the ranks of the assets that the customer already owns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from gavel.operators import ordering
from gavel.operators.skew import join_summary
from gavel.session import materialize

# A customer's total weight is capped at this many trades, so that an automated trader counts as one regular customer.
FULL_WEIGHT_TRADES = 20

_WEIGHT_SCALE = 1_000_000
_RANKING_KEY = ["is_market", "favourite"]


def recommend(trades: DataFrame, k: int = 5) -> DataFrame:
    """Return up to ``k`` top-scoring assets per customer, excluding those that they have already bought.

    A positive score is the asset's weight in the customer's cohort; a negative score increases with its market weight.
    """
    interactions = materialize(_build_interactions(trades))
    ranking_keys_expr = "stack(2, false, favourite, true, 0L) AS (is_market, favourite)"
    stacked = interactions.selectExpr(
        "customer_id", "product_id", "n_owned", "attention", ranking_keys_expr
    )
    rankings = materialize(_rank_assets(stacked))
    n_ranks = rankings.count()
    owned = join_summary(
        stacked.drop("attention"),
        rankings,
        [*_RANKING_KEY, "product_id"],
        "buyers",
        n_keys=n_ranks,
    )
    candidates = join_summary(
        _top_unowned_ranks(owned, k),
        rankings,
        [*_RANKING_KEY, "place"],
        "buyers",
        n_keys=n_ranks,
    )

    scored = (
        candidates.repartition("customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    ranked = scored.withColumn(
        "suggestion_rank", F.row_number().over(score_window).cast("long")
    )
    return ranked.filter(col("suggestion_rank") <= k).select(
        "customer_id", "suggestion_rank", "product_id", "score"
    )


def _build_interactions(trades: DataFrame) -> DataFrame:
    """Return one row per customer and purchased asset. Weights are integers, so their sums are order-independent."""
    purchases = materialize(
        trades.groupBy("customer_id", "product_id").agg(count("*").alias("n_events"))
    )
    customer_stats = purchases.groupBy("customer_id").agg(
        expr("count(*) AS n_owned"),
        expr(f"greatest(sum(n_events), {FULL_WEIGHT_TRADES}) AS capacity"),
        expr("min(struct(-n_events, product_id)).product_id AS favourite"),
    )
    weight_expr = f"ceil(n_events / capacity * {_WEIGHT_SCALE}) AS attention"
    with_stats = join_summary(
        purchases, materialize(customer_stats), ["customer_id"], "n_owned"
    )
    return with_stats.selectExpr(
        "customer_id", "product_id", "n_owned", "favourite", weight_expr
    )


def _rank_assets(interactions: DataFrame) -> DataFrame:
    """Compute each asset's ``score`` and rank (``place``) in every cohort or market ranking that includes it."""
    total_weight = f"sum(attention) / {_WEIGHT_SCALE}"
    assets = interactions.groupBy(*_RANKING_KEY, "product_id").agg(
        expr(f"if(is_market, -1 / ({total_weight}), {total_weight}) AS score"),
        expr("count(*) AS buyers"),
    )
    return ordering.scan_in_order(
        assets, _RANKING_KEY, [desc("score"), "product_id"], place=ordering.row_number()
    )


def _top_unowned_ranks(owned: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ranks per customer and ranking, skipping the ranks of assets that the customer owns.

    Each is within the first ``n_owned + k`` ranks, and at most ``k`` past the start of the ranking or an owned rank.
    """
    keys = ["customer_id", *_RANKING_KEY]
    starts = owned.selectExpr(
        *keys,
        f"explode(if(place < n_owned + {k}, array(0L, place), array(0L))) AS start",
    )
    candidates = starts.distinct().selectExpr(
        *keys, "start", f"explode(sequence(start, start + {k})) AS place"
    )
    unowned = (
        candidates.groupBy(*keys, "place")
        .agg(F.max("start").alias("start"))
        .filter("place > start")
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("place"))
    return (
        unowned.withColumn("turn", row_number)
        .filter(col("turn") <= k)
        .select(*keys, "place")
    )
