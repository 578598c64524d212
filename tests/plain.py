"""Pure-Python, scalar reference implementations of the feed rules, used to verify the Spark expressions."""

import json
import re
import string
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

from gavel.schemas import WIRE_KEYS

SPACES = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIME = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"


def title_case(text: str) -> str:
    delimiters = SPACES + string.punctuation.replace("'", "")
    text = text.strip(SPACES)
    return "".join(
        char.upper() if prev_char in delimiters else char.lower()
        for prev_char, char in zip(" " + text, text)
    )


def to_long(text: str) -> int | None:
    text = text.strip(SPACES)
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def to_double(text: str) -> float | None:
    text = text.strip(SPACES)
    return (
        float(text)
        if re.fullmatch(f"{NUMBER}|[+-]?(nan|inf|infinity)", text, re.IGNORECASE)
        else None
    )


def to_money(text: str) -> Decimal | None:
    text = text.strip(SPACES)
    if not re.fullmatch(NUMBER, text) or abs(float(text)) > 1e19:
        return None
    rounded = Decimal(text).quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=40))
    return rounded if abs(rounded) < 10**18 else None


def to_timestamp(text: str) -> datetime | None:
    text = text.strip(SPACES)
    try:
        timestamp = datetime.fromisoformat(
            text if re.fullmatch(TIME, text, re.ASCII) else ""
        )
    except ValueError:
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def cents(value: Fraction) -> Decimal:
    abs_cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(f"{'-' if value < 0 else ''}{abs_cents}e-2")


def parse_records(body: str | None) -> list | None:
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return (value if isinstance(value, list) else [value]) if value else None


def reject_reason(record) -> str | None:
    if not isinstance(record, dict):
        return "el registro no es un objeto JSON"
    if missing_keys := [key for key in WIRE_KEYS.values() if key not in record]:
        return "faltan campos: " + ", ".join(missing_keys)
    values = [record[key] for key in ("precio", "cantidad", "monto")]
    numbers = [
        to_double(value) if isinstance(value, str) else value for value in values
    ]
    if not all(isinstance(number, int | float) for number in numbers):
        return "precio/cantidad/monto no son numericos"
    return (
        "precio/cantidad/monto deben ser mayores a 0"
        if any(number <= 0 for number in numbers)
        else None
    )


def parse_trade_fields(payload: str) -> dict | None:
    """Return the ten trade fields by column name, with scalars as strings, or None if ``payload`` is not a JSON object."""
    try:
        value = json.loads(payload, parse_int=str, parse_float=str, parse_constant=str)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    fields = {name: value.get(key) for name, key in WIRE_KEYS.items()}
    return {
        name: json.dumps(field) if isinstance(field, bool) else field
        for name, field in fields.items()
    }


def land(payload: str) -> tuple | str:
    """Parse ``payload`` into a typed raw row, or return the comma-separated names of the invalid fields."""
    fields = parse_trade_fields(payload)
    if fields is None:
        return "payload"
    converters = {
        "price": to_double,
        "quantity": to_long,
        "amount": to_double,
        "event_time": to_timestamp,
    }
    row = {
        name: converters.get(name, str)(text) if isinstance(text, str) else None
        for name, text in fields.items()
    }
    return ",".join(
        name for name in row if row[name] is None and fields[name] is not None
    ) or tuple(row.values())
