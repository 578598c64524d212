"""Clean raw records into trades: cast, standardize, validate and deduplicate.

Money columns that land as doubles are rounded immediately but cast to decimal only after deduplication: doubles are
far cheaper to sort, hash and shuffle than wide decimals, and reports that use no money columns skip the cast.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gavel.functions import casts, text
from gavel.functions.sql import (
    is_one_of,
    map_lookup,
    build_select_list,
    build_select_list_no_pushdown,
)
from gavel.schemas import ATTRIBUTES, BUSINESS_KEY, DOUBLE, STRING

# The feed's gender codes, and the controlled name of each payment method keyed by upper-case spelling.
GENDERS = ("H", "M")
PAYMENT_METHODS = {
    "CREDITO": "Credito",
    "CRÉDITO": "Credito",
    "DEBITO": "Debito",
    "DÉBITO": "Debito",
    "EFECTIVO": "Efectivo",
}
CONTROLLED_METHODS = tuple(dict.fromkeys(PAYMENT_METHODS.values()))

TEXT_CONVERSIONS = {
    "customer_id": casts.to_long,
    "product_id": casts.to_long,
    "price": casts.to_money,
    "quantity": casts.to_long,
    "amount": casts.to_money,
    "event_time": casts.to_timestamp,
}

_USUAL_PAYMENT_SPELLINGS = {
    spelling.title(): method for spelling, method in PAYMENT_METHODS.items()
}
_GENDER_RULE = {
    "gender": f"if({is_one_of('gender', GENDERS)}, gender, {text.upper_case('gender')})"
}
_PAYMENT_RULE = {"payment_method": f"""coalesce(
        {map_lookup("payment_method", _USUAL_PAYMENT_SPELLINGS)},
        {map_lookup(text.upper_case("payment_method"), PAYMENT_METHODS)},
        {text.title_case("payment_method")})"""}
LABEL_RULES = {
    name: text.title_case(name) for name in ("customer_name", "product")
} | _PAYMENT_RULE

# Predicates that a valid row satisfies, keyed by failure reason, in the order in which failures are reported.
REQUIRED_KEYS = {
    f"no_{name}": f"{name} IS NOT NULL"
    for name in ("customer_id", "product_id", "event_time")
}
POSITIVE_MEASURES = {
    f"bad_{name}": f"{name} > 0" for name in ("price", "quantity", "amount")
}
KNOWN_GENDER = {"bad_gender": is_one_of("gender", GENDERS)}
VALIDITY_RULES = REQUIRED_KEYS | POSITIVE_MEASURES | KNOWN_GENDER
IS_VALID = " AND ".join(VALIDITY_RULES.values())

# The business key reordered for sorting, which is fastest when the leading column has high cardinality.
TIME_FIRST_KEY = ("event_time", "customer_id", "product_id", "amount")
# Spark normalizes doubles in a window's partition key, so range partitioning on amount would cause a second shuffle.
_RANGE_KEY = ("event_time", "customer_id", "product_id")

# Target rows per range partition, sized for an in-memory sort. Partitions are made smaller only to use all cores.
ROWS_PER_RANGE = 500_000
_ROWS_WORTH_A_TASK = 25_000
_ROWS_PER_DRAW = 1000


def type_cast_rules(raw_schema: StructType) -> dict[str, str]:
    """Return casts for the columns that lack their target type, supporting both typed and all-string landings."""
    rules = {}
    for name, convert in TEXT_CONVERSIONS.items():
        if raw_schema[name].dataType == STRING:
            rules[name] = convert(name)
        elif raw_schema[name].dataType == DOUBLE:
            rules[name] = casts.round_money_double(name)
    return rules


def money_cast_rules(schema: StructType) -> dict[str, str]:
    """Return decimal casts for the money columns in ``schema`` that :func:`type_cast_rules` leaves as doubles."""
    double_columns = [field.name for field in schema if field.dataType == DOUBLE]
    return {
        name: casts.to_money_decimal(name)
        for name in ("price", "amount")
        if name in double_columns
    }


def validation_columns(raw_schema: StructType) -> list[str]:
    """Build a select list that normalizes only the columns needed for validation."""
    return build_select_list_no_pushdown(
        raw_schema.names, type_cast_rules(raw_schema) | _GENDER_RULE
    )


def dedup_window(first_by: Iterable[str] = (), last_by: Iterable[str] = ()) -> str:
    """Build the SQL window spec over a trade's duplicates, ordered so that the row to keep comes first."""
    sort_keys = [*first_by, *(f"{name} NULLS LAST" for name in ATTRIBUTES), *last_by]
    return f"(PARTITION BY {', '.join(TIME_FIRST_KEY)} ORDER BY {', '.join(sort_keys)})"


def survivor_order(columns: Iterable[str] = ATTRIBUTES) -> str:
    """Build a struct that sorts by ``columns`` ascending, nulls last, so that ``min`` selects the duplicate to keep."""
    return f"struct({', '.join(f'{name} IS NULL, {name}' for name in columns)})"


def normalize_types(raw: DataFrame) -> DataFrame:
    """Cast ids and quantity to integers, money to decimals and event time to a timestamp; failed casts yield null."""
    return with_decimal_money(
        raw.selectExpr(build_select_list(raw.columns, type_cast_rules(raw.schema)))
    )


def normalize_text(trades: DataFrame) -> DataFrame:
    """Standardize names, gender and payment method to one spelling per value."""
    return trades.selectExpr(
        build_select_list(trades.columns, _GENDER_RULE | LABEL_RULES)
    )


def normalize_payment_method(trades: DataFrame) -> DataFrame:
    """Map credit, debit and cash to their controlled names, and convert other methods to title case."""
    return trades.selectExpr(build_select_list(trades.columns, _PAYMENT_RULE))


def filter_required_keys(trades: DataFrame) -> DataFrame:
    """Keep typed rows with a non-null customer id, product id and event time."""
    return trades.filter(" AND ".join(REQUIRED_KEYS.values()))


def filter_positive_measures(trades: DataFrame) -> DataFrame:
    """Keep typed rows with a positive price, quantity and amount."""
    return trades.filter(" AND ".join(POSITIVE_MEASURES.values()))


def filter_gender_domain(trades: DataFrame) -> DataFrame:
    """Keep normalized rows with a known gender."""
    return trades.filter(KNOWN_GENDER["bad_gender"])


def normalize_for_validation(raw: DataFrame) -> DataFrame:
    """Normalize all raw rows just enough to apply :data:`VALIDITY_RULES` and compare business keys."""
    return raw.selectExpr(validation_columns(raw.schema))


def get_valid_rows(raw: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Return the normalized rows that pass validation, duplicates included. Money can be compared but not yet summed.

    If ``n_partitions`` is set, rows are range-partitioned by time before labels are normalized, so that sampling the
    range bounds skips the case conversion.
    """
    valid = normalize_for_validation(raw).filter(IS_VALID)
    if n_partitions:
        valid = valid.repartitionByRange(n_partitions, *_RANGE_KEY)
    return valid.selectExpr(build_select_list(raw.columns, LABEL_RULES))


def get_valid_keys(raw: DataFrame) -> DataFrame:
    """Return the business keys of :func:`get_valid_rows` without reading the label columns."""
    return normalize_for_validation(raw).filter(IS_VALID).selectExpr(*BUSINESS_KEY)


def with_decimal_money(df: DataFrame) -> DataFrame:
    """Cast the money columns of normalized rows to decimal if they are still doubles."""
    return df.selectExpr(build_select_list(df.columns, money_cast_rules(df.schema)))


def get_valid_trades(raw: DataFrame) -> DataFrame:
    """Return :func:`get_valid_rows` with the money columns cast to decimal."""
    return with_decimal_money(get_valid_rows(raw))


def dedup_business_key(trades: DataFrame, first_by: Iterable[str] = ()) -> DataFrame:
    """Deduplicate by business key, keeping the first row ordered by ``first_by`` and then the attributes, nulls last.

    Spark applies the window group limit both before and after the shuffle, so even a heavily duplicated trade
    shuffles only one row per input split.
    """
    ranked = trades.selectExpr(
        "*", f"row_number() OVER {dedup_window(first_by)} AS copy_number"
    )
    return ranked.filter("copy_number = 1").drop("copy_number")


def clean_trades(raw: DataFrame, in_time_ranges: bool = False) -> DataFrame:
    """Return one valid, normalized row per business key. Validation runs first, so invalid duplicates are never chosen.

    With ``in_time_ranges``, the deduplication shuffle also range-partitions by time, so the trades can be written by
    day without another shuffle. Deduplication runs as a separate, earlier step only if one trade's duplicates would
    fill a partition.
    """
    if not in_time_ranges:
        return with_decimal_money(dedup_business_key(get_valid_rows(raw)))
    n_rows, max_rows_per_key = _estimate_rows_and_skew(raw)
    min_partitions = min(
        raw.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_WORTH_A_TASK
    )
    n_partitions = max(1 + n_rows // ROWS_PER_RANGE, min_partitions)
    if max_rows_per_key > ROWS_PER_RANGE:
        return with_decimal_money(
            dedup_business_key(get_valid_rows(raw)).repartitionByRange(
                n_partitions, *TIME_FIRST_KEY
            )
        )
    return with_decimal_money(dedup_business_key(get_valid_rows(raw, n_partitions)))


def _estimate_rows_and_skew(raw: DataFrame) -> list[int]:
    """Estimate the valid row count and the maximum rows per range key. These affect partitioning only, not results."""
    sample_counts = (
        get_valid_keys(raw.sample(1 / _ROWS_PER_DRAW, seed=0))
        .groupBy(*_RANGE_KEY)
        .count()
    )
    return [
        (n or 0) * _ROWS_PER_DRAW
        for n in sample_counts.selectExpr("sum(count)", "max(count)").first()
    ]


def get_trade_keys(raw: DataFrame) -> DataFrame:
    """Return the business keys of :func:`clean_trades` for key-only reports, without reading labels or sorting rows."""
    return with_decimal_money(get_valid_keys(raw).distinct())
