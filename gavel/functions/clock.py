"""The UTC calendar, as arithmetic on the epoch, so that no result depends on the session's time zone."""

from datetime import datetime, timezone

from gavel.functions.sql import literal

# Lengths of time in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# The names of the four six-hour parts of a day, from midnight on.
DAY_PARTS = ("Madrugada", "Manana", "Tarde", "Noche")


def timestamp_literal(when: datetime | None) -> str:
    """``when`` as a literal, read as UTC if it has no zone; None stands for the time of the query."""
    if when is None:
        return "current_timestamp()"
    zoned = when if when.tzinfo else when.replace(tzinfo=timezone.utc)
    return f"TIMESTAMP '{zoned.isoformat()}'"


def floor_to(time: str, length: int) -> str:
    """The start of the period of ``length`` microseconds that holds ``time``."""
    return (
        f"timestamp_micros(unix_micros({time}) - pmod(unix_micros({time}), {length}))"
    )


def period_starts_between(start: str, end: str, length: int) -> str:
    """The starts of all periods of ``length`` microseconds from the one that holds ``start`` to that of ``end``."""
    micros = f"sequence(unix_micros({floor_to(start, length)}), unix_micros({end}), {length}L)"
    return f"transform({micros}, micros -> timestamp_micros(micros))"


def add_micros(time: str, micros: int | str) -> str:
    """``time`` moved by a number of microseconds."""
    return f"timestamp_micros(unix_micros({time}) + ({micros}))"


def micros_between(start: str, end: str) -> str:
    """The signed microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def minutes_between(start: str, end: str) -> str:
    """The signed whole minutes from ``start`` to ``end``, cut toward zero."""
    return f"({micros_between(start, end)} div {MINUTE})"


def utc_date(time: str) -> str:
    """The date of ``time``."""
    return f"date_from_unix_date(int(unix_micros({floor_to(time, DAY)}) div {DAY}))"


def hour_of_day(time: str) -> str:
    """The hour of ``time``, from 0 to 23."""
    return f"(pmod(unix_micros({time}), {DAY}) div {HOUR})"


def weekday_name(time: str) -> str:
    """The full English weekday of ``time``."""
    return f"elt(weekday({utc_date(time)}) + 1, {', '.join(map(literal, WEEKDAYS))})"


def day_part(time: str) -> str:
    """The part of the day that holds ``time``."""
    return (
        f"elt(int({hour_of_day(time)} div 6) + 1, {', '.join(map(literal, DAY_PARTS))})"
    )
