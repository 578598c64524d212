"""Test the distributed algorithms against brute-force references, using many partitions and low thresholds."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cache

import pytest

from gavel import schemas
from gavel.operators import (
    baskets,
    cleaning,
    correlation,
    graph,
    ordering,
    prices,
    spelling,
)
from gavel.operators.skew import salted_join
from gavel.queries import base
from gavel.queries import prices as price_queries
from gavel.schemas import LONG, schema
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.datasets import utc_time, make_clean_trade, make_df, make_raw_trade

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_long_df(spark, rows, *columns):
    return make_df(
        spark,
        [dict(zip(columns, row)) for row in rows],
        schema(**dict.fromkeys(columns, LONG)),
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_scans_match_window_functions_and_split_skewed_group(spark, settings, by):
    settings({"spark.sql.shuffle.partitions": 9})
    rng = random.Random(4)
    groups = [rng.choice([5, rng.randint(0, 40)]) for _ in range(900)]
    rows = [(group, step, rng.randint(-9, 9)) for step, group in enumerate(groups)]
    df = make_long_df(spark, rows, "group", "step", "n")
    scans = dict(
        place=ordering.row_number(),
        so_far=ordering.running_sum("n"),
        before=ordering.lag("n"),
        after=ordering.lead("n"),
        total=ordering.group_sum("n"),
    )
    partition_by = "PARTITION BY group" if by else ""
    window_exprs = (
        f"{function} OVER ({partition_by} ORDER BY step)"
        for function in ("count(*)", "sum(n)", "lag(n)", "lead(n)")
    )
    expected = df.selectExpr("*", *window_exprs, f"sum(n) OVER ({partition_by})")
    assert_same_rows(
        ordering.scan_in_order(df, by, ["step"], **scans), collect_rows(expected)
    )
    assert (
        max(
            ordering.range_partition(df, [*by, "step"])
            .groupBy("_slice")
            .count()
            .toPandas()["count"]
        )
        < 200
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, how):
    skewed_df = make_long_df(
        spark,
        [(key, i) for i, key in enumerate([1] * 600 + [2, 3, 3, None])],
        "key",
        "number",
    )
    summary_df = make_long_df(spark, [(1, 600), (3, 2), (4, 0)], "key", "size")
    joined_df = salted_join(
        skewed_df, summary_df, ["key"], "size", how, rows_per_salt=10
    )
    assert_same_rows(joined_df, skewed_df.join(summary_df, "key", how))
    assert (
        max(
            Counter(collect_rows(joined_df.selectExpr("spark_partition_id()"))).values()
        )
        < 400
    )


def test_connected_components_handles_long_chain_and_star(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 100), 200)
    star_edges = [(999, leaf) for leaf in range(500, 800)]
    edges = [
        *itertools.pairwise(chain),
        *star_edges,
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    nodes_by_root = {-100: range(-99, 100), 500: [*range(501, 800), 999], 300: [301]}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert_same_rows(
        graph.connected_components(make_long_df(spark, edges, "a", "b")), expected
    )


@pytest.mark.parametrize("min_baskets", [2, 5])
def test_pair_counts_are_exact_with_large_baskets(spark, min_baskets):
    rng = random.Random(6)
    purchases = [set(rng.sample(range(90), 80)) for _ in range(4)]
    purchases += [
        {int(rng.expovariate(0.05)) for _ in range(rng.randint(1, 6))}
        for _ in range(150)
    ]
    rows = [
        make_clean_trade(customer_id=customer, product_id=asset)
        for customer, assets in enumerate(purchases)
        for asset in assets
    ]

    item_counts = Counter(asset for assets in purchases for asset in assets)
    pair_counts = Counter(
        pair
        for assets in purchases
        for pair in itertools.combinations(sorted(assets), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(purchases) / item_counts[a] / item_counts[b],
        )
        for (a, b), n in pair_counts.items()
    ]
    actual = baskets.bought_together(
        make_df(spark, rows * 2, schemas.CLEAN), min_baskets, items_per_salt=4
    )
    assert_same_rows(actual, [row for row in expected if row[2] >= min_baskets])


def test_correlation_is_independent_of_tiling(spark, awkward_dir):
    actual = correlation.return_correlation(
        base.load_trades(spark, awkward_dir), assets_per_band=2
    ).toArrow()
    assert_same_rows(
        actual, run_sql(price_queries.PRODUCT_RETURN_CORRELATION_SQL, awkward_dir)
    )
    assert 0 < actual["correlation"].null_count < actual.num_rows


def test_suggests_closest_listed_name_by_edit_distance(spark):
    @cache
    def edit_distance(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        )

    rng = random.Random(7)
    listed, traded = (
        {"".join(rng.choices("AÉ🙂", k=rng.randint(0, 9))) for _ in range(n)}
        for n in (25, 400)
    )
    instruments = make_df(
        spark,
        [{"product": name, "sector": "s"} for name in listed],
        schemas.INSTRUMENTS,
    )
    trades = make_df(
        spark, [make_clean_trade(product=name) for name in traded], schemas.CLEAN
    )
    actual = spelling.unclassified_products(trades, instruments)

    best_matches = {
        name: min((edit_distance(name, candidate), candidate) for candidate in listed)
        for name in traded - listed
    }
    expected = [
        (name, *(best if name and best[0] <= 2 else (None, None)))
        for name, best in best_matches.items()
    ]
    assert_same_rows(
        actual.select("product", "distance", "suggested_product"), expected
    )


def reference_price_bands(trades):
    prices_by_asset = defaultdict(list)
    for asset, price in collect_rows(trades.select("product_id", "price")):
        prices_by_asset[asset].append(Fraction(price))
    for asset, sample in prices_by_asset.items():
        n_events, n_passes = len(sample), 0
        while n_passes < 20 and len(sample) > 1:
            mean, variance = statistics.mean(sample), statistics.variance(sample)
            inliers = [price for price in sample if (price - mean) ** 2 <= 9 * variance]
            if len(inliers) == len(sample):
                break
            sample, n_passes = inliers, n_passes + 1
        stddev = statistics.stdev(sample) if len(sample) > 1 else None
        stats = (
            float(statistics.mean(sample)),
            stddev,
            float(min(sample)),
            float(max(sample)),
        )
        yield asset, n_events, len(sample), n_passes, *stats


def test_price_bands_match_reference(spark, small_dir):
    expected = list(reference_price_bands(base.load_trades(spark, small_dir)))
    assert_same_rows(price_queries.robust_price_bands(spark, small_dir), expected)


def test_price_bands_handle_edge_cases(spark):
    cases = {
        "one price": [5],
        "equal prices": ["0.1"] * 30,
        "exactly three deviations away": ["10.1"] * 17 + ["10.2", "10.0"],
        "equal but for a giant": ["0.1"] * 30 + [10**17],
        "tiny differences between large prices": [
            10**12 + Decimal(step) / 1000 for step in range(40)
        ]
        + [1],
        "more outliers than passes": [1, 2] * 10 + [4**power for power in range(3, 28)],
    }
    indexed_cases = enumerate(cases.values())
    rows = [
        make_clean_trade(product_id=asset, price=price)
        for asset, trade_prices in indexed_cases
        for price in trade_prices
    ]
    trades = make_df(spark, rows, schemas.CLEAN)
    expected = list(reference_price_bands(trades))
    assert [row[3] for row in sorted(expected)] == [0, 0, 0, 1, 1, 20]
    assert_same_rows(
        base.cast_decimals_to_double(prices.robust_price_bands(trades)), expected
    )


def test_rolling_volatility_is_numerically_stable_for_large_prices(spark):
    trade_prices = [10**6 + Decimal(ticks) / 128 for ticks in (0, 1, 0, 3, 2)]
    start = utc_time("23:30:00")
    rows = [
        make_clean_trade(price=price, event_time=start + timedelta(minutes=14 * i))
        for i, price in enumerate(trade_prices)
    ]
    rows.append(make_clean_trade(price=1, event_time=start - timedelta(minutes=4)))
    last_row = (
        prices.rolling_price_volatility(make_df(spark, rows, schemas.CLEAN))
        .orderBy("minute")
        .collect()[-1]
    )
    assert last_row.n_events == 5
    assert last_row.price_cv == pytest.approx(
        float(statistics.stdev(trade_prices) / statistics.mean(trade_prices)),
        rel=1e-9,
        abs=0,
    )


def test_price_jumps_must_strictly_exceed_threshold(spark):
    trade_prices = [100.0, 105.0, 99.75, 104.737500001, 100.0]
    raw_df = make_df(
        spark,
        [
            make_raw_trade(price=price, customer_id=str(i))
            for i, price in enumerate(trade_prices)
        ],
    )
    assert collect_rows(
        prices.price_jumps(cleaning.clean_trades(raw_df)).select("customer_id")
    ) == [(3,)]
    assert (
        prices.price_jumps(cleaning.clean_trades(raw_df), Decimal("4.9")).count() == 3
    )
