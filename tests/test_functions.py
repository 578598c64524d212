"""Test scalar expressions against Python reference implementations, using edge cases and random inputs."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from gavel.functions import casts, clock, money, text
from gavel.schemas import DOUBLE, LONG, MONEY, MONEY_TOTAL, STRING, TIMESTAMP, schema
from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import INF, NAN, make_df


def evaluate(spark, expression, cases, **column_types):
    """Return each case with the result of ``expression`` appended. The shuffle prevents constant folding."""
    df = make_df(
        spark, [dict(zip(column_types, case)) for case in cases], schema(**column_types)
    )
    return collect_rows(df.repartition(1).selectExpr("*", expression))


def random_texts(tokens, count=3000, longest=7):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_title_case(spark):
    inputs = [
        "ÑULA-ÉLMOR D'ORV",
        "Ab " * 20_000,
        *random_texts([*"AÉabñ1' -&_(\t\n\xa0　́вЖ\x1f", "Ana", "🙂"]),
    ]
    actual = evaluate(
        spark, text.title_case("value"), [(None,), *zip(inputs)], value=STRING
    )
    assert ("ÑULA-ÉLMOR D'ORV", "Ñula-Élmor D'orv") in actual
    assert_same_rows(
        actual, [(None, None), *((value, plain.title_case(value)) for value in inputs)]
    )


def test_trim_removes_exactly_unicode_whitespace(spark):
    padded = [(f"{char}a{char}b{char}",) for char in map(chr, range(1, 0x3002))]
    actual = evaluate(spark, text.trim("value"), padded, value=STRING)
    assert_same_rows(
        actual, [(value, value.strip(plain.SPACES)) for (value,) in padded]
    )


@pytest.mark.parametrize("name", ["to_long", "to_double", "to_money"])
def test_numeric_casts_match_reference(spark, either_mode, name):
    inputs = [
        *(str(sign * 2**63 + offset) for sign in (1, -1) for offset in (-1, 0)),
        *(
            "0" * 50 + "7",
            "0.0000000005",
            "-0.0000000005",
            "0.00000000049999",
            "1e18",
            "999999999999999999.9999999995",
        ),
        *(
            "0e50",
            "1e-400000000",
            "1e400000000",
            "0." + "0" * 60 + "1e61",
            "1d",
            "0x10",
            "1_000",
            "٣",
            "\x017",
        ),
        *random_texts([*"0159.+-e ,\xa0", "nan", "INF", "Infinity"], longest=5),
    ]
    actual = evaluate(spark, getattr(casts, name)("value"), zip(inputs), value=STRING)
    assert_same_rows(actual, [(value, getattr(plain, name)(value)) for value in inputs])


def test_double_to_money_uses_shortest_decimal_representation(spark, either_mode):
    rng = random.Random(2)
    doubles = [
        0.1 + 0.2,
        1.0000000005,
        123456789.005,
        5e-10,
        4.9e-10,
        -0.0,
        1e15,
        1e17,
        1e18,
        1e30,
        NAN,
        INF,
        -INF,
    ]
    doubles += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 14), rng.randint(0, 11))
        for _ in range(5000)
    ]
    actual = evaluate(
        spark, casts.to_money_decimal("value"), zip(doubles), value=DOUBLE
    )
    assert_same_rows(
        actual, [(value, plain.to_money(repr(value))) for value in doubles]
    )


def test_rounded_doubles_map_one_to_one_to_decimals(spark, either_mode):
    rng = random.Random(8)
    base_values = [
        0.0,
        0.3,
        5e-10,
        1e-9,
        1.0000000005,
        2.0**23,
        1e15,
        1e18,
        1e308,
        INF,
        NAN,
    ]
    base_values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 14), rng.randint(0, 11))
        for _ in range(4000)
    ]
    doubles = [
        *base_values,
        *(
            math.nextafter(value, direction)
            for value in base_values
            for direction in (-INF, INF)
        ),
    ]
    expected_amounts = [plain.to_money(repr(value)) for value in doubles]

    actual = evaluate(
        spark,
        casts.round_money_double("value"),
        enumerate(doubles),
        number=LONG,
        value=DOUBLE,
    )
    rounded = [value for *_, value in sorted(actual)]
    assert rounded == [
        None if amount is None else float(amount) for amount in expected_amounts
    ]
    assert [plain.to_money(repr(value)) for value in rounded] == expected_amounts


def test_timestamp_parsing_matches_reference(spark, either_mode):
    dates = [
        "2024-02-29",
        "2025-02-29",
        "1500-03-01",
        "0000-01-01",
        "2025-13-01",
        "2025-3-1",
        "01/03/2025",
        "2025",
        "",
    ]
    times = [
        "",
        " 00:00:00",
        "T23:59:59",
        " 24:00:00",
        " 10:00",
        "t10:00:00",
        " 10:00:60",
        "T1:00:00",
    ]
    suffixes = [
        "",
        ".5",
        ".123456",
        ".1234567",
        ".",
        "Z",
        ".25+05:45",
        "-03:00",
        "-0300",
        " UTC",
        "\xa0",
    ]
    inputs = [
        f"{pad}{date}{time}{suffix}"
        for pad in ("", "\t")
        for date in dates
        for time in times
        for suffix in suffixes
    ]
    actual = evaluate(spark, casts.to_timestamp("value"), zip(inputs), value=STRING)
    assert_same_rows(actual, [(value, plain.to_timestamp(value)) for value in inputs])


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (clock.utc_date("time"), datetime.date),
        (clock.hour_of_day("time"), lambda ts: ts.hour),
        (clock.weekday_name("time"), lambda ts: f"{ts:%A}"),
        (
            clock.day_part("time"),
            lambda ts: ["Madrugada", "Manana", "Tarde", "Noche"][ts.hour // 6],
        ),
        (
            clock.floor_to("time", clock.MINUTE),
            lambda ts: ts.replace(second=0, microsecond=0),
        ),
        (
            clock.floor_to("time", clock.DAY),
            lambda ts: datetime(ts.year, ts.month, ts.day),
        ),
    ],
    ids=["date", "hour", "weekday", "day_part", "minute", "midnight"],
)
def test_datetime_functions_use_utc_before_and_after_epoch(spark, expression, expected):
    boundaries = [
        datetime(year, 1, 1) + timedelta(hours=hours)
        for year in (1970, 2025)
        for hours in range(-96, 96, 6)
    ]
    timestamps = [
        boundary - timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (0, 1)
    ]
    actual = evaluate(spark, expression, zip(timestamps), time=TIMESTAMP)
    assert_same_rows(actual, [(ts, expected(ts)) for ts in timestamps])


def test_multiplication_avoids_double_rounding(spark, either_mode):
    cases = [
        ("1.00499996", 1),
        ("0.335", 3),
        ("999999999999999999.004999999", 9),
        ("0.004999999", 2**63 - 1),
    ]
    cases += [
        ("2000000000", 10**10),
        ("1000000000.999999999", 2**63 - 1),
        ("999999999999999999.000000001", 10**10),
    ]
    actual = evaluate(
        spark,
        money.round_to_cents(money.multiply_exact("price", "units")),
        cases,
        price=MONEY,
        units=LONG,
    )
    assert_same_rows(
        actual,
        [
            (Decimal(price), units, plain.cents(Fraction(price) * units))
            for price, units in cases
        ],
    )


def test_mean_avoids_double_rounding(spark, either_mode):
    cases = [
        ("201.01", 2),
        ("1004999999999.999999999", 10**12),
        ("1005000000000", 10**12),
        ("1e27", 10**10),
        ("0", 5),
    ]
    actual = evaluate(
        spark, money.mean("total", "n"), [*cases, ("1", 0)], total=MONEY_TOTAL, n=LONG
    )
    expected = [
        (Decimal(total), n, plain.cents(Fraction(total) / n)) for total, n in cases
    ]
    assert_same_rows(actual, [(1, 0, None), *expected])


def test_percent_avoids_double_rounding(spark, either_mode):
    midpoint_cases = [("1", "32"), ("-1", "32"), ("312499999999.999999999", "1e13")]
    cases = [*midpoint_cases, ("1e-9", "3e-9"), ("1e25", "3e25"), ("0", "1")]
    actual = evaluate(
        spark,
        money.percent("part", "whole"),
        [*cases, ("0", "0")],
        part=MONEY_TOTAL,
        whole=MONEY_TOTAL,
    )
    expected = [
        (Decimal(a), Decimal(b), plain.cents(100 * Fraction(a) / Fraction(b)))
        for a, b in cases
    ]
    assert_same_rows(actual, [(0, 0, None), *expected])
