"""Strict casts from strings. Surrounding whitespace is ignored, and invalid values become null.

Spark's built-in casts are too lenient: they parse ``1d`` as a number, ``2024`` as January 1 and ``10:00:00`` as today.
Each cast therefore validates the format first, checking the most common one up front to avoid the cost of trimming.
"""

from gavel.functions.sql import matches
from gavel.functions.text import trim
from gavel.schemas import MONEY

_INTEGER = r"[+-]?\d++"
_PLAIN_NUMBER = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
_NUMBER = rf"{_PLAIN_NUMBER}(?:[eE][+-]?\d++)?"
_INFINITY = r"[+-]?(?i:inf|infinity)"
_NOT_A_NUMBER = r"[+-]?(?i:nan)"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIME = rf"{_DATE}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_ZONED_TIME = rf"{_LOCAL_TIME}(?:Z|[+-]\d\d:\d\d)"


def to_long(text: str) -> str:
    """Parse an optionally signed 64-bit integer: ``007`` becomes 7, while ``7.0`` becomes null."""
    trimmed = trim(text)
    return f"""CASE
        WHEN {matches(text, _INTEGER)} THEN try_cast({text} AS BIGINT)
        WHEN {matches(trimmed, _INTEGER)} THEN try_cast({trimmed} AS BIGINT)
    END"""


def to_double(text: str) -> str:
    """Parse a decimal number with optional exponent, or an optionally signed, case-insensitive nan, inf or infinity."""
    trimmed = trim(text)
    return f"""CASE
        WHEN {matches(text, _NUMBER)} THEN try_cast({text} AS DOUBLE)
        WHEN {matches(trimmed, f"{_NUMBER}|{_INFINITY}")} THEN try_cast({trimmed} AS DOUBLE)
        WHEN {matches(trimmed, _NOT_A_NUMBER)} THEN double('NaN')
    END"""


def to_money_decimal(number: str) -> str:
    """Cast a number to the money type, rounding like :func:`to_money`.

    Doubles use their shortest decimal representation, and NaN becomes null.
    """
    return f"try_cast({number} AS {MONEY.simpleString()})"


def round_money_double(number: str) -> str:
    """Round a double like :func:`to_money_decimal` but keep its type; results compare exactly as their decimals do.

    Values in whole cents need no rounding, so they skip the string conversion that ``round`` performs.
    """
    rounded = f"if(rint({number} * 100) / 100 = {number}, {number}, round({number}, {MONEY.scale}))"
    return f"if(abs({number}) < 1e{MONEY.precision - MONEY.scale}, {rounded}, NULL)"


def to_money(text: str) -> str:
    """Parse a decimal with optional exponent, rounding half away from zero to nine places; null at 10^18 or above.

    Near-zero values are detected as doubles and zeroed, because rescaling a decimal like ``1e-400000000`` takes minutes.
    """
    trimmed = trim(text)
    zero_or_trimmed = f"if(abs(try_cast({trimmed} AS DOUBLE)) < 1e-10, '0', {trimmed})"
    return f"""CASE
        WHEN {matches(text, _PLAIN_NUMBER)} THEN {to_money_decimal(text)}
        WHEN {matches(trimmed, _NUMBER)} THEN {to_money_decimal(zero_or_trimmed)}
    END"""


def to_timestamp(text: str) -> str:
    """Parse a valid ISO date or timestamp with up to six fractional digits and an optional offset (default UTC)."""
    trimmed = trim(text)
    with_offset = f"""CASE
        WHEN {matches(text, _LOCAL_TIME)} THEN concat({text}, 'Z')
        WHEN {matches(trimmed, _ZONED_TIME)} THEN {trimmed}
        WHEN {matches(trimmed, _LOCAL_TIME)} THEN concat({trimmed}, 'Z')
        WHEN {matches(trimmed, _DATE)} THEN concat({trimmed}, 'T00:00:00Z')
    END"""
    return f"try_cast({with_offset} AS TIMESTAMP)"
