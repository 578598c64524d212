"""Anomaly scores for trades, relative to each trade's asset and customer.

Each of four components is scored as a surprisal: the negative log-likelihood of the trade's value relative to a
typical value. A score of 0 is typical, each additional 2.3 is ten times rarer, and the components are additive.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from gavel.functions.sql import literal
from gavel.operators.cleaning import CONTROLLED_METHODS
from gavel.operators.enrichment import with_derived_columns
from gavel.operators.skew import join_summary
from gavel.schemas import BUSINESS_KEY
from gavel.session import materialize, run_concurrently

SCORE_COMPONENTS = ("price", "size", "hour", "payment")
# Pseudo-count used to smooth each customer's statistics towards the market-wide distribution.
PRIOR_TRADES = 5
# Minimum spread of log price and log quantity, so a near-constant history does not make every change an outlier.
MIN_PRICE_SPREAD = 0.01
MIN_SIZE_SPREAD = 0.25

# One count column per category of each feature: hours of the day, and controlled payment methods plus a catch-all.
_COUNT_COLUMNS = {
    feature: [f"{feature}_{category}" for category in range(n_categories)]
    for feature, n_categories in {
        "hour": 24,
        "payment": len(CONTROLLED_METHODS) + 1,
    }.items()
}
_IQR_IN_SIGMAS = 1.349


def anomaly_scores(trades: DataFrame) -> DataFrame:
    """Return each trade's business key, component scores, total score and highest-scoring component.

    Price is compared with the asset's daily quartiles, which are robust to mistyped prices. Size, hour and payment
    method are compared with the customer's other trades.
    """
    features = materialize(_extract_features(trades))
    daily_stats, customer_stats = run_concurrently(
        trades.sparkSession,
        lambda: materialize(_daily_asset_stats(features)),
        lambda: materialize(_customer_stats(features)),
    )
    sum_exprs = (
        f"zeroifnull(sum({name})) AS {name}"
        for name in customer_stats.columns
        if name != "customer_id"
    )
    market_stats = customer_stats.selectExpr(
        "count(*) AS n_customers", *sum_exprs
    ).first()

    enriched = join_summary(
        features, daily_stats, ["product_id", "event_date"], "day_events"
    )
    scored = join_summary(
        enriched,
        customer_stats,
        ["customer_id"],
        "n_events",
        n_keys=market_stats.n_customers,
    ).selectExpr(
        *BUSINESS_KEY,
        f"{_price_surprisal()} AS price_score",
        f"{_size_surprisal(market_stats)} AS size_score",
        *(
            f"{_categorical_surprisal(feature, market_stats)} AS {feature}_score"
            for feature in _COUNT_COLUMNS
        ),
    )
    score_structs = ", ".join(
        f"struct({name}_score AS score, {literal(name)} AS aspect)"
        for name in SCORE_COMPONENTS
    )
    total = " + ".join(f"{name}_score" for name in SCORE_COMPONENTS)
    return scored.selectExpr(
        "*",
        f"{total} AS anomaly_score",
        f"greatest({score_structs}).aspect AS main_aspect",
    )


def _extract_features(trades: DataFrame) -> DataFrame:
    methods = ", ".join(map(literal, CONTROLLED_METHODS))
    return with_derived_columns(trades, "event_date", "hour").selectExpr(
        *BUSINESS_KEY,
        "event_date",
        "int(hour) AS hour",
        "ln(price) AS log_price",
        "ln(quantity) AS log_size",
        f"int(array_position(array({methods}), nullif(payment_method, ''))) AS payment",
    )


def _daily_asset_stats(features: DataFrame) -> DataFrame:
    quartiles = percentile_approx("log_price", [0.25, 0.5, 0.75], 1000)
    return features.groupBy("product_id", "event_date").agg(
        F.count("*").alias("day_events"), quartiles.alias("quartiles")
    )


def _customer_stats(features: DataFrame) -> DataFrame:
    """Aggregate per customer using only counts and sums, so the results roll up to market totals."""
    count_exprs = (
        f"count_if({feature} = {category}) AS {name}"
        for feature, names in _COUNT_COLUMNS.items()
        for category, name in enumerate(names)
    )
    measures = (
        "count(*) AS n_events",
        "sum(log_size) AS size_sum",
        "sum(log_size * log_size) AS size_squares",
    )
    return features.groupBy("customer_id").agg(*map(expr, (*measures, *count_exprs)))


def _student_t_surprisal(deviation: str) -> str:
    """Build SQL for the surprisal of a standardized ``deviation`` under Student's t with four degrees of freedom."""
    return f"2.5 * log1p(pow({deviation}, 2) / 4)"


def _price_surprisal() -> str:
    spread = f"greatest((quartiles[2] - quartiles[0]) / {_IQR_IN_SIGMAS}, {MIN_PRICE_SPREAD})"
    return _student_t_surprisal(f"(log_price - quartiles[1]) / {spread}")


def _size_surprisal(market_stats: Row) -> str:
    prior_weight = PRIOR_TRADES / max(market_stats.n_events, 1)
    total_weight = f"(n_events - 1 + {PRIOR_TRADES})"
    mean = f"(size_sum - log_size + {prior_weight * market_stats.size_sum}D) / {total_weight}"
    mean_square = f"(size_squares - log_size * log_size + {prior_weight * market_stats.size_squares}D) / {total_weight}"
    spread = f"sqrt(greatest({mean_square} - pow({mean}, 2), {MIN_SIZE_SPREAD**2}))"
    return _student_t_surprisal(f"(log_size - {mean}) / {spread}")


def _categorical_surprisal(feature: str, market_stats: Row) -> str:
    """Build SQL for the surprisal of the trade's category relative to a uniform distribution. Nulls score 0."""
    count_columns = _COUNT_COLUMNS[feature]
    market_counts = [market_stats[name] + 1 for name in count_columns]
    priors = ", ".join(
        f"{PRIOR_TRADES * count / sum(market_counts)}D" for count in market_counts
    )
    support = f"get(array({', '.join(count_columns)}), {feature}) - 1 + get(array({priors}), {feature})"
    return f"greatest(-ln({len(count_columns)} * ({support}) / ({' + '.join(count_columns)} - 1 + {PRIOR_TRADES})), 0D)"
