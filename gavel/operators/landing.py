"""Decode messages into raw rows, without cleaning. Messages that do not match the raw schema become dead letters."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from gavel.functions import casts, json_fields, text
from gavel.functions.sql import (
    literal,
    build_select_list,
    build_select_list_no_pushdown,
)
from gavel.schemas import TRADE_COLUMNS, WIRE_KEYS

COLUMN_CASTS = {
    "price": casts.to_double,
    "quantity": casts.to_long,
    "amount": casts.to_double,
    "event_time": casts.to_timestamp,
}

# (pattern, replacement) pairs for two common producer type errors: quantities like "2.0", and day-first timestamps.
REPAIR_RULES = {
    "quantity": (r"^([+-]?\d+)\.0+\z", "$1"),
    "event_time": (r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)\z", "$3-$2-$1 $4"),
}


def with_json_fields(
    df: DataFrame, json_col: str, verbatim_cols: Collection[str] = ()
) -> DataFrame:
    """Parse the trade in ``json_col``, adding the columns that :mod:`gavel.functions.json_fields` expressions read."""
    parsed = df
    for projection in json_fields.build_field_projections(
        json_col, WIRE_KEYS.values(), [WIRE_KEYS[name] for name in verbatim_cols]
    ):
        parsed = parsed.selectExpr(build_select_list(parsed.columns, projection))
    return parsed


def decode_typed(
    messages: DataFrame, repairs: Mapping[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Decode each ``payload`` into the ten typed raw columns, plus ``failed_fields`` (null if it matches the schema).

    ``failed_fields`` lists the columns whose value has the wrong type, or is 'payload' if the payload is not a JSON
    object. Missing keys and nulls never fail validation, and unknown keys are ignored.
    """
    repairs = repairs or {}
    text_exprs = {name: json_fields.text(key) for name, key in WIRE_KEYS.items()}
    for name, (pattern, replacement) in repairs.items():
        text_exprs[name] = (
            f"regexp_replace({text.trim(text_exprs[name])}, {literal(pattern)}, {literal(replacement)})"
        )
    verbatim_cols = [
        name for name in text_exprs if name in repairs or name not in COLUMN_CASTS
    ]
    parsed = with_json_fields(messages, "payload", verbatim_cols)
    extracted = parsed.selectExpr(
        "*", *(f"{expr} AS _{name}" for name, expr in text_exprs.items())
    )

    column_exprs, error_exprs = {}, []
    for name, key in WIRE_KEYS.items():
        cast_fn = COLUMN_CASTS.get(name)
        column_exprs[name] = cast_fn(f"_{name}") if cast_fn else f"_{name}"
        is_invalid = (
            f"_{name} IS NOT NULL AND {name} IS NULL"
            if cast_fn
            else json_fields.is_nested(key)
        )
        error_exprs.append(f"if({is_invalid}, {literal(name)}, NULL)")
    return _with_validation_result(
        extracted,
        messages.columns,
        column_exprs,
        f"nullif(concat_ws(',', {', '.join(error_exprs)}), '')",
    )


def decode_all_string(messages: DataFrame) -> DataFrame:
    """Decode like :func:`decode_typed`, but into ten string columns, so only payloads that are not JSON objects fail.

    Nested objects and arrays are serialized as strict JSON, so any NaN or Infinity inside them is quoted.
    """
    column_exprs = {name: json_fields.text(key) for name, key in WIRE_KEYS.items()}
    parsed = with_json_fields(
        messages,
        "payload",
        [name for name in column_exprs if name not in ("price", "amount")],
    )
    return _with_validation_result(parsed, messages.columns, column_exprs, "NULL")


def _with_validation_result(
    parsed: DataFrame,
    passthrough_cols: list[str],
    column_exprs: dict[str, str],
    errors_expr: str,
) -> DataFrame:
    validation_exprs = {
        "failed_fields": f"if({json_fields.IS_OBJECT}, {errors_expr}, 'payload')"
    }
    decoded = parsed.selectExpr(build_select_list(parsed.columns, column_exprs))
    return decoded.selectExpr(
        build_select_list_no_pushdown(
            passthrough_cols, {name: name for name in column_exprs} | validation_exprs
        )
    )


def to_raw_rows(decoded: DataFrame) -> DataFrame:
    """Return the raw rows for decoded messages that passed schema validation."""
    return decoded.filter("failed_fields IS NULL").selectExpr(*TRADE_COLUMNS)


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed validation, stamped with the current time. ``message_id`` is null if absent."""
    message_id = (
        "message_id"
        if "message_id" in decoded.columns
        else "bigint(NULL) AS message_id"
    )
    invalid = decoded.filter("failed_fields IS NOT NULL")
    return invalid.selectExpr(
        message_id, "payload", "failed_fields", "current_timestamp() AS failed_at"
    )


def repair_dead_letters(failed_messages: DataFrame) -> DataFrame:
    """Decode each distinct payload once and count its ``failures``. Only :data:`REPAIR_RULES` fixes are applied."""
    return decode_typed(
        failed_messages.groupBy("payload").agg(count("*").alias("failures")),
        REPAIR_RULES,
    )
