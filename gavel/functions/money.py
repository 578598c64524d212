"""Exact decimal arithmetic.

When a result needs more than 38 digits of precision, Spark silently reduces its scale, so a later ``round`` causes
double rounding. These builders keep every intermediate value within 38 digits.
"""

from gavel.schemas import CENTS, MONEY_TOTAL


def cast_to_total(value: str) -> str:
    """Cast ``value`` to ``MONEY_TOTAL``, in which two values can be added or subtracted exactly."""
    return f"try_cast({value} AS {MONEY_TOTAL.simpleString()})"


def round_to_cents(value: str) -> str:
    """Round ``value`` half away from zero to two decimal places."""
    return f"try_cast({value} AS {CENTS.simpleString()})"


def multiply_exact(price: str, quantity: str) -> str:
    """Multiply without precision loss; null only at 10^28 or above, which overflows ``MONEY_TOTAL``.

    If the factors have too many digits, the integer and fractional parts of the price are multiplied separately.
    """
    units = f"try_cast({quantity} AS DECIMAL(19, 0))"
    direct_product = f"{price} * try_cast({quantity} AS DECIMAL(10, 0))"
    int_part = f"try_cast({price} - {price} % 1 AS DECIMAL(18, 0))"
    frac_part = f"try_cast({price} % 1 AS DECIMAL(9, 9))"
    return cast_to_total(
        f"coalesce({direct_product}, {cast_to_total(f'{int_part} * {units}')} + {frac_part} * {units})"
    )


def sum_or_null(value: str) -> str:
    """Sum ``value``, returning null instead of a partial sum or an error on any null input or overflow."""
    return f"if(count({value}) = count(*), try_sum({value}), NULL)"


def mean(total: str, count: str) -> str:
    """Divide a non-negative ``total`` by ``count``, rounding half up to two places once; null for a zero or null count.

    Adding half a cent per unit and subtracting the remainder makes the division exact.
    """
    adjusted_total = f"({total} + {count} * 0.005)"
    return round_to_cents(
        f"try_divide({adjusted_total} - try_mod({adjusted_total}, {count} * 0.01), {count})"
    )


def percent(part: str, total: str) -> str:
    """Compute ``100 * part / total``, rounded half away from zero to two places.

    The result is exact for inputs below 10^21, and null if ``total`` is zero or null.
    """
    abs_pct = mean(
        f"try_cast(abs({part}) AS DECIMAL(30, 9)) * 100",
        f"try_cast({total} AS DECIMAL(30, 9))",
    )
    return round_to_cents(
        f"coalesce({abs_pct} * tinyint(sign({part})), {round_to_cents(f'100 * {ratio(part, total)}')})"
    )


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double; decimal division of two sums would keep only six places."""
    return f"try_divide(double({numerator}), double({denominator}))"
