"""Trade record definition and explicit schemas for all tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(27, 9)
MONEY_TOTAL = DecimalType(37, 9)
CENTS = DecimalType(30, 2)

# Maps each trade column to its JSON key in the feed, in the feed's field order.
WIRE_KEYS = {
    "customer_id": "id_cliente",
    "customer_name": "cliente",
    "gender": "genero",
    "product_id": "id_producto",
    "product": "producto",
    "price": "precio",
    "quantity": "cantidad",
    "amount": "monto",
    "payment_method": "forma_pago",
    "event_time": "fecreg",
}
TRADE_COLUMNS = tuple(WIRE_KEYS)

# Rows with the same business key are duplicates. Deduplication uses the attributes, in this order, as tie-breakers.
BUSINESS_KEY = ("customer_id", "product_id", "event_time", "amount")
ATTRIBUTES = (
    "customer_name",
    "gender",
    "product",
    "price",
    "quantity",
    "payment_method",
)


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by nullable ``columns``."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RAW = schema(
    customer_id=STRING,
    customer_name=STRING,
    gender=STRING,
    product_id=STRING,
    product=STRING,
    price=DOUBLE,
    quantity=LONG,
    amount=DOUBLE,
    payment_method=STRING,
    event_time=TIMESTAMP,
)
LANDED = schema(RAW, landed_at=TIMESTAMP)
RAW_TEXT = schema(**dict.fromkeys(TRADE_COLUMNS, STRING))
CLEAN = schema(
    customer_id=LONG,
    customer_name=STRING,
    gender=STRING,
    product_id=LONG,
    product=STRING,
    price=MONEY,
    quantity=LONG,
    amount=MONEY,
    payment_method=STRING,
    event_time=TIMESTAMP,
)
ENRICHED = schema(
    CLEAN,
    event_date=DATE,
    hour=LONG,
    weekday=STRING,
    day_part=STRING,
    sector=STRING,
    computed_amount=CENTS,
)
CURATED = schema(
    ENRICHED, amount_consistent=BOOLEAN, origin=STRING, loaded_at=TIMESTAMP
)
LIVE = schema(ENRICHED, minute=TIMESTAMP)
MERGED = schema(CLEAN, change=STRING, merge_id=STRING)

PAYLOADS = schema(payload_id=LONG, received_at=TIMESTAMP, body=STRING)
MESSAGES = schema(
    payload_id=LONG,
    record_index=LONG,
    payload=STRING,
    fingerprint=STRING,
    ingested_at=TIMESTAMP,
    source=STRING,
)
REJECTS = schema(payload_id=LONG, record_index=LONG, reason=STRING, record=STRING)
REQUESTS = schema(
    payload_id=LONG,
    status=LONG,
    received=LONG,
    published=LONG,
    discarded=LONG,
    response=STRING,
)
QUEUE_MESSAGES = schema(
    message_id=LONG,
    payload=STRING,
    fingerprint=STRING,
    ingested_at=TIMESTAMP,
    source=STRING,
)
DEAD_LETTERS = schema(
    message_id=LONG, payload=STRING, failed_fields=STRING, failed_at=TIMESTAMP
)
LATE_MESSAGES = schema(
    message_id=LONG,
    customer_id=STRING,
    product_id=STRING,
    event_time=TIMESTAMP,
    ingested_at=TIMESTAMP,
    lag_seconds=LONG,
)
REPLAYED = schema(RAW, payload=STRING, failures=LONG, failed_fields=STRING)

INSTRUMENTS = schema(product=STRING, sector=STRING)
CUSTOMERS = schema(
    customer_id=LONG,
    version=LONG,
    customer_name=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
RUN_LOG = schema(
    job_id=STRING,
    process=STRING,
    status=STRING,
    source_rows=LONG,
    target_rows=LONG,
    dup_rows=LONG,
    message=STRING,
    run_at=TIMESTAMP,
)

PRODUCT_MART = schema(
    product=STRING,
    sector=STRING,
    n_events=LONG,
    units=LONG,
    total_amount=MONEY_TOTAL,
    avg_price=CENTS,
    min_price=MONEY,
    max_price=MONEY,
    price_range=CENTS,
    price_cv=DOUBLE,
)
PAYMENT_MART = schema(
    payment_method=STRING, n_events=LONG, total_amount=MONEY_TOTAL, avg_ticket=CENTS
)
MINUTE_MART = schema(
    minute=TIMESTAMP,
    product=STRING,
    n_events=LONG,
    total_amount=MONEY_TOTAL,
    avg_price=CENTS,
)
DAILY_SUMS = schema(
    event_date=DATE,
    product=STRING,
    payment_method=STRING,
    n_events=LONG,
    total_amount=MONEY_TOTAL,
    units=LONG,
    price_sum=MONEY_TOTAL,
    min_price=MONEY,
    max_price=MONEY,
    price_variance=DOUBLE,
)
