"""Test named queries on small synthetic datasets against hand-computed results."""

import json
from datetime import date

import pytest

from gavel.queries.catalog import QUERIES
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import (
    NAN,
    utc_time,
    make_clean_trade,
    message,
    make_record,
    requests,
    make_trade_json,
    make_raw_trade,
    write_dataset,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
THURSDAY = date(2024, 1, 4)
UNCLASSIFIED_SECTOR = "Sin clasificar"
LISTED_INSTRUMENTS = [
    dict(product="IO", sector="Robotica"),
    dict(product="Nvidia", sector="Chips"),
]
# Four distinct trades. The last row duplicates the third and is dropped, so it never counts as a card payment.
MARKET_TRADES = [
    make_raw_trade(
        product="Io", price=10.0, amount=10.0, event_time=utc_time("12:00:00")
    ),
    make_raw_trade(
        product="io",
        price=20.0,
        amount=20.01,
        event_time=utc_time("12:00:59"),
        gender="H",
    ),
    make_raw_trade(
        amount=30.01, event_time=utc_time("18:00:00"), payment_method="efectivo"
    ),
    make_raw_trade(
        product=None, amount=39.98, event_time=utc_time("11:59:59"), payment_method=None
    ),
    make_raw_trade(amount=30.01, event_time=utc_time("18:00:00"), customer_name="Zoe"),
]


@pytest.fixture
def ask(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_dataset(tmp_path, {"instruments": LISTED_INSTRUMENTS} | tables)
    )


def make_run_log_row(time, status="OK", process="etl_limpia", **overrides):
    return (
        dict(job_id=time, process=process, status=status, run_at=utc_time(time))
        | overrides
    )


def test_revenue_ranking_breaks_ties_by_name(ask):
    assert_same_rows(
        ask(
            "dashboard_revenue_ranking",
            raw_trades=[*MARKET_TRADES, make_raw_trade(product="", amount=39.98)],
        ),
        [
            ("", UNCLASSIFIED_SECTOR, 1, 39.98, 1, 1),
            (None, UNCLASSIFIED_SECTOR, 1, 39.98, 2, 2),
            ("Io", "Robotica", 2, 30.01, 3, 1),
            ("Nvidia", "Chips", 1, 30.01, 4, 1),
        ],
    )


def test_price_volatility_includes_only_selected_sectors(ask):
    expected = [
        ("Io", "Robotica", 2, 10.0, 0.4714),
        (None, UNCLASSIFIED_SECTOR, 1, 0.0, None),
    ]
    assert_same_rows(
        ask("dashboard_price_volatility", raw_trades=MARKET_TRADES), expected
    )


def test_scorecard_totals_match_across_rollup_levels(ask):
    assert_same_rows(
        ask("dashboard_revenue_scorecard", raw_trades=MARKET_TRADES),
        [
            ("all", None, None, 4, 100.0),
            ("sector", "Robotica", None, 2, 30.01),
            ("sector", "Chips", None, 1, 30.01),
            ("sector", UNCLASSIFIED_SECTOR, None, 1, 39.98),
            ("product", "Robotica", "Io", 2, 30.01),
            ("product", "Chips", "Nvidia", 1, 30.01),
            ("product", UNCLASSIFIED_SECTOR, None, 1, 39.98),
        ],
    )


def test_minute_series_filters_after_deduplication(ask):
    assert_same_rows(
        ask("dashboard_minute_series", raw_trades=MARKET_TRADES),
        [(utc_time("12:00:00"), 2, 30.01)],
    )


def test_payment_mix_rounds_half_cents_up(ask):
    actual = ask("dashboard_payment_mix", raw_trades=MARKET_TRADES).filter(
        "level = 'all' OR hour = 12"
    )
    assert_same_rows(
        actual,
        [
            ("all", None, None, "Credito", 2, 30.01, 15.01, 30.01),
            ("all", None, None, "Efectivo", 1, 30.01, 30.01, 30.01),
            ("all", None, None, None, 1, 39.98, 39.98, 39.98),
            ("hour", "Tarde", 12, "Credito", 2, 30.01, 15.01, 100.0),
        ],
    )


def test_gender_mix_can_count_customer_under_both_genders(ask):
    groupings = [
        ("all", None, None),
        ("payment_method", "Credito", None),
        ("day_part", None, "Tarde"),
    ]
    groupings.append(("both", "Credito", "Tarde"))
    expected = [
        (*grouping, *totals)
        for grouping in groupings
        for totals in [("M", 1, 10.0), ("H", 1, 20.01)]
    ]
    assert_same_rows(
        ask("dashboard_gender_mix", raw_trades=MARKET_TRADES[:2]), expected
    )


def test_latest_raw_records_are_returned_unmodified(ask):
    rows = [
        make_raw_trade(event_time=None),
        make_raw_trade(price=None),
        make_raw_trade(price=NAN),
        *[make_raw_trade(price=-1.0)] * 2,
    ]
    actual = ask(
        "latest_raw_records",
        raw_trades=[
            *rows,
            make_raw_trade(customer_id=" x", event_time=utc_time("11:00:00")),
        ],
    )
    expected = [
        (" x", "100.5"),
        ("1", "-1.0"),
        ("1", "-1.0"),
        ("1", "NaN"),
        ("1", None),
    ]
    assert collect_rows(actual.selectExpr("customer_id", "string(price)")) == expected


def test_candle_open_and_close_break_timestamp_ties_by_customer_and_amount(ask):
    rows = [
        make_raw_trade(customer_id="10", price=8.0),
        make_raw_trade(customer_id="9", price=5.0, quantity=1),
    ]
    rows += [
        make_raw_trade(price=price, amount=amount, event_time=utc_time("10:59:59"))
        for price, amount in [(6.0, 2.0), (1.0, 1.0)]
    ]
    assert_same_rows(
        ask("price_candles", raw_trades=rows),
        [(1, utc_time("10:00:00"), 5.0, 8.0, 1.0, 6.0, 4, 7, 5.0)],
    )


def test_arbitrage_ignores_gains_between_simultaneous_trades(ask):
    quotes = [
        ("10:00:00", 2.0),
        ("10:00:00", 20.0),
        ("11:00:00", 5.0),
        ("2024-01-02", 1.0),
        ("2024-01-02", 9.0),
    ]
    rows = [
        make_raw_trade(event_time=utc_time(time), price=price, amount=price)
        for time, price in quotes
    ]
    expected = [(1, MONDAY, 3, 3.0, 0.75), (1, TUESDAY, 2, 0.0, 0.0)]
    assert_same_rows(ask("arbitrage_and_drawdown", raw_trades=rows), expected)


def test_snapshot_delay_uses_only_successful_refreshes(ask):
    times = ["10:00:00", "10:00:00.5", "11:30:01"]
    messages = [message(i, "oops", utc_time(time)) for i, time in enumerate(times)]
    log = [
        make_run_log_row("10:00:00"),
        make_run_log_row("10:15:00", "ERROR"),
        make_run_log_row("10:30:00", process="other"),
        make_run_log_row("11:30:00"),
    ]
    expected = [
        (utc_time("10:00:00"), 2, 0, 2699.75, 5399.5),
        (utc_time("11:00:00"), 1, 1, None, None),
    ]
    assert_same_rows(
        ask("snapshot_delay", queue_messages=messages * 2, run_log=log), expected
    )


def test_ingest_lag_counts_each_valid_message_once(ask):
    times = ["09:59:50", "10:00:03.5", "10:00:00", "09:00:01"]
    messages = [
        message(i, make_trade_json(fecreg=f'"2024-01-01 {time}"'))
        for i, time in enumerate(times)
    ]
    messages += [messages[3]] * 3 + [
        message(8, make_trade_json(cantidad="2.0")),
        message(9, make_trade_json(fecreg="null")),
    ]
    assert_same_rows(
        ask("ingest_lag", queue_messages=messages),
        [(utc_time("10:00:00"), 4, 1, 1.0, 3600.0, 3600.0)],
    )


def test_ingest_funnel_attributes_each_dropped_record_to_one_stage(ask):
    batch = [
        make_record(),
        make_record(cliente="Zoe"),
        make_record(monto=0),
        make_record(cantidad=2.5),
        make_record(genero="X"),
        7,
    ]
    resent_payload = dict(
        payload_id=9, received_at=utc_time("2024-01-02"), body=json.dumps(make_record())
    )
    expected = [(MONDAY, 2, 1, 6, 2, 1, 1, 1, 1), (TUESDAY, 1, 0, 1, 0, 0, 0, 1, 0)]
    assert_same_rows(
        ask(
            "ingest_funnel",
            webhook_payloads=[*requests(json.dumps(batch), "[]"), resent_payload],
        ),
        expected,
    )


def test_gapless_series_rolls_across_midnight_and_skips_days_without_trades(ask):
    amounts = {"23:30:00": 1.0, "2024-01-02 00:29:59": 2.0, "2024-01-04 00:00:00": 4.0}
    rows = [
        make_raw_trade(event_time=utc_time(time), amount=amount)
        for time, amount in amounts.items()
    ]
    series = {
        minute: metrics
        for minute, *metrics in collect_rows(
            ask("gapless_minute_series", raw_trades=rows)
        )
    }
    assert len(series) == 3 * 1440
    assert series[utc_time("23:29:00")] == [0, 0, 0, 0]
    assert series[utc_time("2024-01-02 00:29:00")] == [1, 2, 3, 3]
    assert series[utc_time("2024-01-02 00:30:00")] == [0, 0, 2, 3]
    assert series[utc_time("2024-01-04 23:59:00")] == [0, 0, 0, 7]


def test_daily_growth_is_null_without_previous_day_trades(ask):
    sales = [
        ("01", "Io", 10.0),
        ("02", "Io", 15.0),
        ("02", "Nvidia", 45.0),
        ("04", "Io", 5.0),
    ]
    rows = [
        make_raw_trade(
            event_time=utc_time(f"2024-01-{day}"), product=name, amount=amount
        )
        for day, name, amount in sales
    ]
    assert_same_rows(
        ask("sector_daily_revenue", raw_trades=rows),
        [
            (MONDAY, "Robotica", 1, 10.0, 1.0, None),
            (TUESDAY, "Robotica", 1, 15.0, 0.25, 0.5),
            (TUESDAY, "Chips", 1, 45.0, 0.75, None),
            (THURSDAY, "Robotica", 1, 5.0, 1.0, None),
        ],
    )


def test_source_reconciliation_is_null_safe(ask):
    rows = [
        make_raw_trade(product=None),
        make_raw_trade(customer_id="2"),
        make_raw_trade(customer_id="3"),
    ]
    history = [make_clean_trade(product=None)] * 2
    history += [
        make_clean_trade(customer_id=2, product="NVIDIA"),
        make_clean_trade(event_time=None),
    ]
    expected = [(MONDAY, 0, 1, 1, 1), (None, 1, 0, 0, 0)]
    assert_same_rows(
        ask("source_reconciliation", raw_trades=rows, batch_trades=history), expected
    )


def test_incidents_start_at_last_success_timestamp_inclusive(ask):
    log = [
        make_run_log_row("09:00:00", "ERROR", message="first"),
        make_run_log_row("10:00:00"),
        make_run_log_row("10:20:00"),
        make_run_log_row("10:40:00.000001"),
    ]
    log += [
        make_run_log_row("10:30:00", "SIN_DATOS"),
        make_run_log_row("10:35:00", "error"),
        make_run_log_row("12:00:00", "ERROR", "other", message=None),
    ]
    log += [
        make_run_log_row("10:40:00.000001", "ERROR", job_id=name, message=name)
        for name in "ba"
    ]
    assert_same_rows(
        ask("refresh_incidents", run_log=log),
        [
            ("etl_limpia", None, utc_time("10:00:00"), None, 1, 0, "first"),
            (
                "etl_limpia",
                utc_time("10:20:00"),
                utc_time("10:40:00.000001"),
                20,
                0,
                1,
                None,
            ),
            ("etl_limpia", utc_time("10:40:00.000001"), None, None, 2, 0, "a"),
            ("other", None, None, None, 1, 0, None),
        ],
    )


def test_hourly_revenue_is_final_at_first_refresh_after_last_trade_lands(ask):
    def make_landed_trade(time, **overrides):
        return make_raw_trade(**overrides) | {"landed_at": utc_time(time)}

    rows = [
        make_landed_trade("11:00:00"),
        make_landed_trade("13:00:00"),
        make_landed_trade("10:00:00", amount=7.0, gender="X"),
    ]
    rows += [make_landed_trade("11:00:01", amount=7.0)]
    rows += [
        make_landed_trade("23:00:00", event_time=utc_time("09:00:00")),
        make_landed_trade("10:00:00", event_time=utc_time("11:00:00")),
    ]
    log = [
        make_run_log_row("11:00:00"),
        make_run_log_row("11:15:00", "ERROR"),
        make_run_log_row("11:30:00"),
    ]
    assert_same_rows(
        ask("revenue_restatements", landed_trades=rows, run_log=log),
        [
            (utc_time("09:00:00"), 1, 201.0, utc_time("11:00:00"), 1, 201.0, None),
            (
                utc_time("10:00:00"),
                2,
                208.0,
                utc_time("11:00:00"),
                1,
                7.0,
                utc_time("11:30:00"),
            ),
            (utc_time("11:00:00"), 1, 201.0, None, None, None, None),
        ],
    )
