"""Test sketches against exact counts and evaluate models on held-out trades."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gavel import schemas
from gavel.models import anomalies, forecast, payment, recommendations, segments
from gavel.operators import sketches
from gavel.queries import base, models
from gavel.queries.models import TRAINING_CUTOFF
from tests.compare import to_arrow, assert_same_rows, collect_rows
from tests.datasets import utc_time, make_clean_trade, make_df

PAYMENT_METHODS = ["Credito", "Debito", "Efectivo"]
PROBABILITY_COLUMNS = ["p_credito", "p_debito", "p_efectivo"]


def to_pandas(df) -> pd.DataFrame:
    return to_arrow(df).to_pandas()


@pytest.fixture(scope="module")
def trades(spark, medium_dir):
    return to_pandas(
        base.cast_decimals_to_double(base.load_trades_with_sector(spark, medium_dir))
    )


@pytest.fixture(scope="module")
def training(trades):
    return trades[trades.event_time < TRAINING_CUTOFF]


@pytest.fixture(scope="module")
def held_out(trades):
    return trades[trades.event_time >= TRAINING_CUTOFF]


def assert_heavy_customers(rows, exact_counts: pd.Series):
    total = exact_counts.sum()
    assert set(exact_counts[exact_counts > 0.002 * total].index) <= {
        row.customer_id for row in rows
    }
    for customer_id, estimate, total_rows in rows:
        assert total_rows == total and exact_counts[customer_id] >= 0.001 * total
        assert abs(estimate - exact_counts[customer_id]) <= 0.001 * total


def test_finds_heavy_customers_when_cardinality_exceeds_sketch_capacity(
    spark, like_a_cluster
):
    exact_counts = pd.Series([100_000, 701, 702, 340, 500] + [1] * 247_757)
    customer_ids = (
        np.random.default_rng(0)
        .permutation(exact_counts.index.repeat(exact_counts))
        .astype(str)
    )
    raw_df = spark.createDataFrame(pa.table({"customer_id": customer_ids})).repartition(
        7
    )
    assert_heavy_customers(sketches.heavy_customers(raw_df).collect(), exact_counts)


def test_segment_inertia_is_close_to_best_of_ten_kmeans_fits(spark, medium_dir, trades):
    actual = (
        to_pandas(models.customer_segments(spark, medium_dir))
        .set_index("customer_id")
        .sort_index()
    )
    by_customer = trades.assign(night=trades.event_time.dt.hour >= 18).groupby(
        "customer_id"
    )
    profiles = np.column_stack(
        [by_customer.size(), by_customer[["quantity", "amount", "night"]].mean()]
    )
    np.testing.assert_allclose(actual.drop(columns="segment"), profiles)

    features = np.column_stack([np.log(profiles[:, :3]), profiles[:, 3]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(labels):
        return sum(
            features[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def fit_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(features, 4, replace=False)
        for _ in range(100):
            labels = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [features[labels == label].mean(axis=0) for label in set(labels)]
            )
        return labels

    assert set(actual.segment) == {0, 1, 2, 3}
    assert compute_inertia(actual.segment.to_numpy()) <= 1.1 * min(
        compute_inertia(fit_kmeans(seed)) for seed in range(10)
    )


def test_identical_customers_share_a_segment(spark):
    trades_df = make_df(
        spark,
        [make_clean_trade(customer_id=customer) for customer in range(3)],
        schemas.CLEAN,
    )
    assert (
        collect_rows(segments.customer_segments(trades_df).select("segment"))
        == [(0,)] * 3
    )


def test_handles_fewer_distinct_profiles_than_segments(spark):
    rows = [
        make_clean_trade(customer_id=customer, quantity=1 + customer % 3)
        for customer in range(9)
    ]
    segments_df = segments.customer_segments(make_df(spark, rows, schemas.CLEAN))
    assert_same_rows(
        segments_df.select("avg_quantity", "segment").distinct().select("segment"),
        [(0,), (1,), (2,)],
    )


def test_forecast_outperforms_flat_baseline(spark, medium_dir, training, held_out):
    predictions = to_pandas(models.hourly_flow_forecast(spark, medium_dir)).set_index(
        ["sector", "hour_start"]
    )
    assert (
        predictions.index.is_unique
        and len(predictions) == 168 * training.sector.nunique()
    )
    observed_counts = held_out.groupby(
        ["sector", held_out.event_time.dt.floor("h")]
    ).size()
    recent_counts = training[
        training.event_time >= TRAINING_CUTOFF - timedelta(hours=504)
    ].sector.value_counts()
    np.testing.assert_array_equal(
        predictions.actual_events,
        observed_counts.reindex(predictions.index, fill_value=0),
    )
    np.testing.assert_allclose(
        predictions.baseline_events,
        recent_counts[predictions.index.get_level_values("sector")] / 504,
    )

    squared_errors = (
        predictions[["forecast_events", "baseline_events"]]
        .sub(predictions.actual_events, axis=0)
        .pow(2)
        .sum()
    )
    assert (
        predictions.forecast_events.min() >= 0
        and squared_errors.forecast_events <= 0.85 * squared_errors.baseline_events
    )


def test_forecast_ignores_trades_at_or_after_cutoff(spark):
    def predict(*rows):
        trades_df = make_df(
            spark,
            [dict(sector=sector, event_time=utc_time(time)) for sector, time in rows],
            schemas.ENRICHED,
        )
        return forecast.hourly_flow_forecast(trades_df, utc_time("2024-02-01")).drop(
            "actual_events"
        )

    training_rows = (
        ("busy", "2024-01-31 23:59:59"),
        ("busy", "2024-01-11"),
        ("long idle", "2000-01-01"),
    )
    assert predict(*training_rows).count() == 2 * 168
    assert_same_rows(
        predict(*training_rows, ("busy", "2024-02-01"), ("new", "2024-02-02")),
        predict(*training_rows),
    )


def test_old_trades_affect_forecast_but_not_baseline(spark):
    event_times = {
        "old": "2023-12-01",
        "recent": "2024-01-30",
        "unset clock": "2000-01-01",
    }
    trades_df = make_df(
        spark,
        [
            dict(sector=sector, event_time=utc_time(time))
            for sector, time in event_times.items()
        ],
        schemas.ENRICHED,
    )
    by_sector = forecast.hourly_flow_forecast(
        trades_df, utc_time("2024-02-01"), memory_weeks=4
    ).groupBy("sector")
    weekly_totals = {
        sector: totals
        for sector, *totals in collect_rows(
            by_sector.sum("baseline_events", "forecast_events")
        )
    }
    assert [weekly_totals[sector][0] for sector in event_times] == pytest.approx(
        [0, 168 / 504, 0]
    )
    assert (
        weekly_totals["unset clock"][1]
        < 0.001
        < weekly_totals["old"][1]
        == pytest.approx(weekly_totals["recent"][1] / 5)
    )


def test_payment_predictions_outperform_class_prior_baseline(
    spark, medium_dir, training, held_out
):
    predictions = to_pandas(models.payment_method_prediction(spark, medium_dir))
    assert (
        len(predictions)
        == held_out.payment_method.fillna("").isin(["", *PAYMENT_METHODS]).sum()
    )
    np.testing.assert_allclose(predictions[PROBABILITY_COLUMNS].sum(axis=1), 1)

    labelled = predictions[predictions.payment_method.isin(PAYMENT_METHODS)]
    true_class_probs = labelled[PROBABILITY_COLUMNS].to_numpy()[
        np.arange(len(labelled)), labelled.payment_method.map(PAYMENT_METHODS.index)
    ]
    class_priors = training.payment_method[
        training.payment_method.isin(PAYMENT_METHODS)
    ].value_counts(normalize=True)
    assert (
        -np.log(true_class_probs).mean()
        <= 0.95 * -np.log(labelled.payment_method.map(class_priors)).mean()
    )


def test_payment_predictions_avoid_label_leakage_and_zero_probabilities(
    spark, like_a_cluster
):
    held_out_rows = [
        make_clean_trade(
            customer_id=customer,
            payment_method="Debito",
            event_time=utc_time("2024-02-01"),
        )
        for customer in (1, 2)
    ]
    predictions_df = payment.payment_method_prediction(
        make_df(spark, [make_clean_trade(), *held_out_rows], schemas.CLEAN),
        utc_time("2024-02-01"),
    )
    assert_same_rows(
        predictions_df.select("customer_id", *PROBABILITY_COLUMNS),
        [(1, 0.625, 0.1875, 0.1875), (2, 0.5, 0.25, 0.25)],
    )


def test_recommendations_outperform_popularity_baseline(
    spark, medium_dir, training, held_out
):
    actual = to_pandas(models.product_recommendations(spark, medium_dir))
    purchase_history = training.groupby("customer_id").product_id.agg(set)
    popular_products = (
        training.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        customer: [product for product in popular_products if product not in products][
            :5
        ]
        for customer, products in purchase_history.items()
    }
    assert set(actual.customer_id) == {
        customer for customer, products in baseline.items() if products
    }
    for customer, recommended in actual.sort_values(
        ["score", "product_id"], ascending=[False, True]
    ).groupby("customer_id"):
        assert list(recommended.suggestion_rank) == list(
            range(1, len(baseline[customer]) + 1)
        )
        assert (
            recommended.product_id.is_unique
            and set(recommended.product_id)
            <= set(popular_products) - purchase_history[customer]
        )

    held_out_purchases = set(zip(held_out.customer_id, held_out.product_id))
    baseline_hits = sum(
        (customer, product) in held_out_purchases
        for customer, products in baseline.items()
        for product in products
    )
    assert (
        len(held_out_purchases & set(zip(actual.customer_id, actual.product_id)))
        >= 1.1 * baseline_hits
    )


def test_recommendations_can_include_least_popular_products(spark, like_a_cluster):
    purchase_history = {1: range(40), 2: range(38), 3: [0, 0, 1], 4: [30]}
    rows = [
        make_clean_trade(customer_id=customer, product_id=product)
        for customer, products in purchase_history.items()
        for product in products
    ]
    actual = to_pandas(
        recommendations.recommend(make_df(spark, rows, schemas.CLEAN))
    ).sort_values("suggestion_rank")
    recommended = actual.groupby("customer_id").product_id.agg(list).to_dict()
    assert recommended == {2: [38, 39], 3: [2, 3, 4, 5, 6], 4: [0, 1, 2, 3, 4]}


def test_injected_anomalies_score_highest_with_correct_main_aspect(spark):
    def make_normal_trade(customer, index):
        event_time = utc_time("10:00:00") + timedelta(seconds=index)
        return make_clean_trade(
            customer_id=customer,
            event_time=event_time,
            price=100 + index % 3,
            quantity=1 + index % 3,
        )

    anomaly_overrides = {
        "price": {"price": 1000},
        "size": {"quantity": 500},
        "hour": {"event_time": utc_time("03:00:00")},
        "payment": {"payment_method": "Efectivo"},
    }
    rows = [
        make_normal_trade(customer, index)
        for customer in range(5)
        for index in range(60)
    ]
    rows += [
        make_normal_trade(customer, 61) | overrides
        for customer, overrides in enumerate(
            [*anomaly_overrides.values(), {"payment_method": None}]
        )
    ]
    scores_df = anomalies.anomaly_scores(make_df(spark, rows, schemas.CLEAN))
    assert_same_rows(
        scores_df.where("anomaly_score > 3").select("customer_id", "main_aspect"),
        list(enumerate(anomaly_overrides)),
    )


def test_every_edge_case_trade_has_finite_anomaly_score(
    spark, awkward_dir, like_a_cluster
):
    scores_df = models.trade_anomaly_scores(spark, awkward_dir).where(
        "anomaly_score BETWEEN 0 AND 1000"
    )
    assert_same_rows(
        scores_df.select(*schemas.BUSINESS_KEY),
        base.cast_decimals_to_double(base.load_trade_keys(spark, awkward_dir)),
    )
