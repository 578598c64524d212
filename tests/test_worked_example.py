"""Check cleaning, marts, reports and data quality metrics against hand-computed results for 17 synthetic raw rows."""

from decimal import Decimal as D

import pytest

from gavel import schemas
from gavel.operators import (
    cleaning,
    dashboards,
    enrichment,
    integration,
    marts,
    quality,
    reports,
)
from gavel.operators.dashboards import MarketFilters, OperationsFilters
from gavel.session import materialize
from gavel.sources.instruments import default_instruments
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import as_text, utc_time, make_clean_trade, make_df, make_raw_trade

RAW_ROWS = [
    dict(zip(schemas.TRADE_COLUMNS, (*values, event_time and utc_time(event_time))))
    for *values, event_time in [
        (
            "1",
            " ana pérez ",
            "m",
            "1",
            " NVIDIA",
            100.0,
            2,
            200.0,
            "crédito",
            "05:59:59",
        ),
        (
            "1",
            " ana pérez ",
            "m",
            "1",
            " NVIDIA",
            100.0,
            2,
            200.0,
            "crédito",
            "05:59:59",
        ),
        (
            "01",
            " ana pérez ",
            "m",
            "1",
            " NVIDIA",
            100.0,
            2,
            200.0,
            "crédito",
            "05:59:59",
        ),
        ("2", "luis", "H", "1", "nvidia", 110.0, 1, 110.5, "DEBITO", "06:00:00"),
        ("3", "eva-maría", "M", "1", "Nvidia", 90.0, 1, 90.51, "Débito", "11:59:59"),
        ("4", "d", "H", "1", "Nvidia", 120.0, 3, 360.0, "efectivo", "12:00:00"),
        ("5", "e", "M", "1", "Nvidia", 80.0, 1, 80.0, "CREDITO", "17:59:59"),
        ("6", "f", "H", "10", "acme", 10.0, 5, 50.0, "vale vista", "18:00:00"),
        ("7", "g", "M", "2", "apple", 50.0, 2, 100.0, None, "18:00:30"),
        ("8", "h", "H", "3", None, 20.0, 1, 20.0, "efectivo", "18:00:45"),
        ("x", "i", "H", "2", "apple", 1.0, 1, 1.0, "efectivo", "19:00:01"),
        ("9", "i", "H", None, "apple", 1.0, 1, 1.0, "efectivo", "19:00:02"),
        ("9", "i", "H", "2", "apple", 1.0, 1, 1.0, "efectivo", None),
        ("9", "i", "H", "2", "apple", 0.0, 1, 1.0, "efectivo", "19:00:04"),
        ("9", "i", "H", "2", "apple", 1.0, -1, 1.0, "efectivo", "19:00:05"),
        ("9", "i", "H", "2", "apple", 1.0, 1, 0.0, "efectivo", "19:00:06"),
        ("9", "i", "X", "2", "apple", 1.0, 1, 1.0, "efectivo", "19:00:07"),
    ]
]
LOADED_AT = utc_time("20:00:00")


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, RAW_ROWS)


@pytest.fixture(scope="module")
def curated(spark, raw):
    return materialize(
        enrichment.curated_operations(raw, default_instruments(spark), LOADED_AT)
    )


def test_curated_rows(curated):
    columns = (
        "customer_name",
        "payment_method",
        "day_part",
        "sector",
        "amount_consistent",
    )
    assert collect_rows(curated.orderBy("customer_id").select(*columns)) == [
        ("Ana Pérez", "Credito", "Madrugada", "Semiconductores", True),
        ("Luis", "Debito", "Manana", "Semiconductores", True),
        ("Eva-María", "Debito", "Manana", "Semiconductores", False),
        ("D", "Efectivo", "Tarde", "Semiconductores", True),
        ("E", "Credito", "Tarde", "Semiconductores", True),
        ("F", "Vale Vista", "Noche", "Sin clasificar", True),
        ("G", None, "Noche", "Hardware", True),
        ("H", "Efectivo", "Noche", "Sin clasificar", True),
    ]
    assert set(collect_rows(curated.select("weekday", "origin", "loaded_at"))) == {
        ("Monday", "REALTIME", LOADED_AT)
    }


def test_string_typed_duplicated_and_reordered_input_gives_same_output(spark, curated):
    duplicated_df = make_df(
        spark, [as_text(row) for row in RAW_ROWS[::-1] * 3], schemas.RAW_TEXT
    )
    assert_same_rows(
        enrichment.curated_operations(
            duplicated_df, default_instruments(spark), LOADED_AT
        ),
        curated,
    )


def test_chained_cleaning_steps_match_clean_trades(raw):
    df = cleaning.normalize_text(cleaning.normalize_types(raw))
    for step in (
        cleaning.filter_required_keys,
        cleaning.filter_positive_measures,
        cleaning.filter_gender_domain,
    ):
        df = step(df)
    assert_same_rows(cleaning.dedup_business_key(df), cleaning.clean_trades(raw))


def test_dedup_keeps_one_intact_valid_row_per_business_key(spark):
    rows_with_duplicates = [
        make_raw_trade(customer_name="Aaa", gender="X"),
        make_raw_trade(customer_name=None, price=1.0),
        make_raw_trade(customer_name="Élan", price=2.0),
        make_raw_trade(customer_name="zed", price=4.0, payment_method="a"),
        make_raw_trade(customer_name="Zed", price=3.0, payment_method=None),
        make_raw_trade(amount=202.0),
    ]
    deduplicated_df = cleaning.clean_trades(
        make_df(spark, rows_with_duplicates)
    ).select("customer_name", "price", "payment_method")
    assert_same_rows(
        deduplicated_df, [("Zed", 3, None), ("Ana Pérez", D("100.5"), "Credito")]
    )


def test_product_mart_and_reports(curated):
    mart = marts.product_mart(curated)
    assert_same_rows(
        mart.drop("sector"),
        [
            ("Nvidia", 5, 8, D("841.01"), 100, 80, 120, 40, 0.1581),
            ("Apple", 1, 2, 100, 50, 50, 50, 0, None),
            ("Acme", 1, 5, 50, 10, 10, 10, 0, None),
            (None, 1, 1, 20, 20, 20, 20, 0, None),
        ],
    )
    assert [
        row.product for row in reports.top_products_by_revenue(mart, k=3).collect()
    ] == ["Nvidia", "Apple", "Acme"]
    assert [row.product for row in reports.top_volatile_products(mart).collect()] == [
        "Nvidia"
    ]


def test_marts_tolerate_quantity_overflow(spark):
    raw_df = make_df(
        spark,
        [
            make_raw_trade(quantity=2**63 - 1),
            make_raw_trade(quantity=2**63 - 1, price=1e17, amount=1.0),
        ],
    )
    curated_df = enrichment.curated_operations(raw_df, default_instruments(spark))
    assert collect_rows(curated_df.select("amount_consistent")) == [(False,), (False,)]
    assert collect_rows(
        marts.product_mart(curated_df).select("n_events", "units", "total_amount")
    ) == [(2, None, 202)]


def test_payment_share(curated):
    assert collect_rows(reports.payment_share(marts.payment_mart(curated))) == [
        ("Efectivo", 2, 380, D("37.59"), 190),
        ("Credito", 2, 280, D("27.70"), 140),
        ("Debito", 2, D("201.01"), D("19.88"), D("100.51")),
        (None, 1, 100, D("9.89"), 100),
        ("Vale Vista", 1, 50, D("4.95"), 50),
    ]


def test_revenue_pulse_excludes_minute_starting_before_window(curated):
    mart = marts.minute_mart(curated)
    expected = [(utc_time("17:59:00"), 1, 80), (utc_time("18:00:00"), 3, 170)]
    assert collect_rows(reports.revenue_pulse(mart, utc_time("18:59:00"))) == expected
    assert (
        collect_rows(reports.revenue_pulse(mart, utc_time("18:59:01"))) == expected[1:]
    )


@pytest.mark.parametrize(
    ("as_of", "minutes", "status"),
    [
        ("18:06:44", 5, "OK: flujo activo"),
        ("18:06:45", 6, "ALERTA: flujo detenido"),
        ("17:58:46", -1, "OK: flujo activo"),
    ],
)
def test_flow_monitor(curated, as_of, minutes, status):
    assert collect_rows(quality.flow_monitor(curated, utc_time(as_of))) == [
        (utc_time("18:00:45"), minutes, status)
    ]


def test_data_quality_checks(raw, curated):
    assert collect_rows(quality.quality_summary(raw, curated)) == [
        (17, 8, 9, D("52.94"))
    ]
    assert collect_rows(quality.duplicate_audit(raw)) == [
        ("1", "1", utc_time("05:59:59"), 200.0, 2)
    ]
    expected_counts = dict.fromkeys(cleaning.VALIDITY_RULES, 1) | {
        "kept": 8,
        "duplicate": 2,
    }
    assert (
        dict(collect_rows(quality.discard_reasons(raw).drop("event_date")))
        == expected_counts
    )


def test_history_takes_precedence_and_is_optional(spark, curated):
    overlapping_trade = make_clean_trade(
        customer_id=2,
        customer_name="Zoe",
        event_time=utc_time("06:00:00"),
        amount="110.5",
    )
    history_df = make_df(
        spark, [overlapping_trade, make_clean_trade(customer_id=99)], schemas.CLEAN
    )
    integrated_df = integration.integrated_sources(curated, history_df)
    assert_same_rows(
        integrated_df.groupBy("origin").count(), [("BATCH", 2), ("REALTIME", 7)]
    )
    assert_same_rows(
        integration.integrated_sources(curated).groupBy("origin").count(),
        [("REALTIME", 8)],
    )


@pytest.mark.parametrize(
    ("filters", "customers"),
    [
        (MarketFilters(), [1, 2, 3, 4, 5, 6, 7, 8]),
        (MarketFilters(product=[]), []),
        (MarketFilters(product=["Acme", "Apple"], sector=["Sin clasificar"]), [6]),
        (OperationsFilters(payment_method={"Efectivo", None}, hour=[18]), [8]),
        (OperationsFilters(day_part=["Manana"]), [2, 3]),
    ],
)
def test_dashboard_filters(curated, filters, customers):
    assert_same_rows(
        dashboards.apply_filters(curated, filters).select("customer_id"),
        list(zip(customers)),
    )
