"""Shared DuckDB expressions and CTEs used to build the ``*_SQL`` statements.

They reimplement the rules independently of :mod:`gavel.functions`. Timestamps are timezone-naive UTC.
"""

TRADE_COLUMNS = "customer_id, customer_name, gender, product_id, product, price, quantity, amount, payment_method, event_time"
KEY_COLUMNS = "customer_id, product_id, event_time, amount"
SURVIVOR_ORDER = "customer_name, gender, product, price, quantity, payment_method"
TOTALS = "count(*) AS n_events, sum(amount)::DOUBLE AS total_amount"
MONEY_AS_DOUBLES = "price::DOUBLE AS price, amount::DOUBLE AS amount"
KEY_OUTPUT_COLUMNS = "customer_id, product_id, event_time, amount::DOUBLE AS amount"
TRADE_OUTPUT_COLUMNS = f"* REPLACE ({MONEY_AS_DOUBLES})"
REQUIRED_KEYS = """['id_cliente', 'cliente', 'genero', 'id_producto', 'producto', 'precio', 'cantidad', 'monto',
    'forma_pago', 'fecreg']"""
IS_VALID = """customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    AND price > 0 AND quantity > 0 AND amount > 0 AND gender IN ('H', 'M')"""

_SPACE = r"\s\pZ\x0b\x85"
_WORD_BREAK = _SPACE + r"!-&(-/:-@\[-`{-~"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIME = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"


def utc(timestamp_expr: str) -> str:
    """Convert a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')"


def title(text: str) -> str:
    """Trim a string and convert it to title case."""
    words = f"regexp_extract_all({trim(text)}, '[^{_WORD_BREAK}]*[{_WORD_BREAK}]?')"
    return (
        f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], '')"
    )


def integer(text: str) -> str:
    """Cast a string to a 64-bit integer, or null if invalid."""
    return _convert_if_matches(text, r"[+-]?\d+", "try_cast({} AS BIGINT)")


def decimal(text: str) -> str:
    """Cast a string to the decimal type used for monetary values, or null if invalid."""
    return _convert_if_matches(text, _NUMBER, "try_cast({} AS DECIMAL(27, 9))")


def double(text: str) -> str:
    """Cast a string to a double, or null if invalid."""
    return _convert_if_matches(
        text, f"{_NUMBER}|(?i)[+-]?(nan|inf|infinity)", "try_cast({} AS DOUBLE)"
    )


def timestamp(text: str) -> str:
    """Cast a string to a timestamp, or null if invalid."""
    tz_aware_cast = utc("try_cast({0} AS TIMESTAMPTZ)")
    return _convert_if_matches(
        text,
        _TIME,
        f"if(regexp_matches({{0}}, ':.*[Z+-]'), {tz_aware_cast}, try_cast({{0}} AS TIMESTAMP))",
    )


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Compute a ratio as a double, rounded half up to two decimal places using integer arithmetic."""
    scaled_num, scaled_denom = (
        f"(({value})::DECIMAL(38, 9) * 1000000000)::HUGEINT"
        for value in (numerator, denominator)
    )
    return f"((200 * {scaled_num} + {scaled_denom}) // (2 * nullif({scaled_denom}, 0)))::DOUBLE / 100"


def _convert_if_matches(text: str, pattern: str, cast_template: str) -> str:
    return f"CASE WHEN regexp_full_match({trim(text)}, '{pattern}') THEN {cast_template.format(trim(text))} END"


def cleaning_ctes(raw_table: str, event_time: str = utc("event_time")) -> str:
    """Build the ``typed``, ``normal``, ``valid`` and ``clean`` CTEs over ``raw_table``."""
    return f"""
    typed AS (
        SELECT * REPLACE (
            {integer("customer_id")} AS customer_id, {integer("product_id")} AS product_id,
            {decimal("price::VARCHAR")} AS price, {integer("quantity::VARCHAR")} AS quantity,
            {decimal("amount::VARCHAR")} AS amount, {event_time} AS event_time)
        FROM {raw_table}),
    normal AS (SELECT * REPLACE ({NORMALIZED_TEXT}) FROM typed),
    valid AS (SELECT * FROM normal WHERE {IS_VALID}),
    clean AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {SURVIVOR_ORDER}) = 1)"""


def parse_json_object(json: str) -> str:
    """Parse a JSON object, keeping the last value for duplicate keys; any other input yields null."""
    return f"""CASE WHEN json_valid({json}) AND try(json_type({json})) = 'OBJECT' THEN (
        SELECT coalesce(json_group_object(key, value), '{{}}')
        FROM (SELECT key, arg_max(value, id) AS value
            FROM json_each(try(json({json}))) WHERE key IS NOT NULL GROUP BY key)
    ) END"""


def decoding_ctes(
    messages_table: str,
    quantity: str = "doc ->> 'cantidad'",
    event_time: str = "doc ->> 'fecreg'",
) -> str:
    """Build the ``decoded`` and ``landed`` CTEs over the ``payload`` column of ``messages_table``."""
    return f"""
    docs AS (SELECT *, {parse_json_object("payload")} AS doc FROM {messages_table}),
    converted AS (
        SELECT *, doc ->> 'id_cliente' AS customer_id, doc ->> 'cliente' AS customer_name, doc ->> 'genero' AS gender,
            doc ->> 'id_producto' AS product_id, doc ->> 'producto' AS product, {double("doc ->> 'precio'")} AS price,
            {integer(quantity)} AS quantity, {double("doc ->> 'monto'")} AS amount,
            doc ->> 'forma_pago' AS payment_method, {timestamp(event_time)} AS event_time
        FROM docs),
    decoded AS (
        SELECT *, if(doc IS NULL, 'payload', nullif(concat_ws(',',
            if(json_type(doc, 'id_cliente') IN ('OBJECT', 'ARRAY'), 'customer_id', NULL),
            if(json_type(doc, 'cliente') IN ('OBJECT', 'ARRAY'), 'customer_name', NULL),
            if(json_type(doc, 'genero') IN ('OBJECT', 'ARRAY'), 'gender', NULL),
            if(json_type(doc, 'id_producto') IN ('OBJECT', 'ARRAY'), 'product_id', NULL),
            if(json_type(doc, 'producto') IN ('OBJECT', 'ARRAY'), 'product', NULL),
            if((doc ->> 'precio') IS NOT NULL AND price IS NULL, 'price', NULL),
            if((doc ->> 'cantidad') IS NOT NULL AND quantity IS NULL, 'quantity', NULL),
            if((doc ->> 'monto') IS NOT NULL AND amount IS NULL, 'amount', NULL),
            if(json_type(doc, 'forma_pago') IN ('OBJECT', 'ARRAY'), 'payment_method', NULL),
            if((doc ->> 'fecreg') IS NOT NULL AND event_time IS NULL, 'event_time', NULL)), '')) AS failed_fields
        FROM converted),
    landed AS (SELECT * FROM decoded WHERE failed_fields IS NULL)"""


NORMALIZED_PAYMENT = f"""CASE
    WHEN upper({trim("payment_method")}) IN ('CREDITO', 'CRÉDITO') THEN 'Credito'
    WHEN upper({trim("payment_method")}) IN ('DEBITO', 'DÉBITO') THEN 'Debito'
    ELSE {title("payment_method")} END AS payment_method"""

NORMALIZED_TEXT = f"""{title("customer_name")} AS customer_name, upper({trim("gender")}) AS gender,
    {title("product")} AS product, {NORMALIZED_PAYMENT}"""

# The ``live``, ``curated`` and ``product_mart`` CTEs, built on ``clean``.
ENRICHMENT = f"""
    live AS (
        SELECT {TRADE_COLUMNS}, event_time::DATE AS event_date, hour(event_time) AS hour, dayname(event_time) AS weekday,
            CASE WHEN hour < 6 THEN 'Madrugada' WHEN hour < 12 THEN 'Manana' WHEN hour < 18 THEN 'Tarde' ELSE 'Noche'
                END AS day_part,
            coalesce((SELECT min(sector) FROM instruments WHERE upper(instruments.product) = upper(clean.product)),
                'Sin clasificar') AS sector,
            round(price * quantity, 2) AS computed_amount, date_trunc('minute', event_time) AS minute
        FROM clean),
    curated AS (
        SELECT * EXCLUDE (minute), abs(amount - computed_amount) <= 0.5 AS amount_consistent, 'REALTIME' AS origin
        FROM live),
    product_mart AS (
        SELECT product, sector, count(*) AS n_events, sum(quantity)::BIGINT AS units,
            sum(amount)::DOUBLE AS total_amount,
            {rounded_ratio("sum(price)", "count(*)")} AS avg_price, min(price)::DOUBLE AS min_price,
            max(price)::DOUBLE AS max_price, round(max(price) - min(price), 2)::DOUBLE AS price_range,
            round(stddev_samp(price) / avg(price), 4) AS price_cv
        FROM live GROUP BY product, sector)"""

WITH_TRADES = f"WITH {cleaning_ctes('raw_trades')}, {ENRICHMENT}"
WITH_TEXT_TRADES = (
    f"WITH {cleaning_ctes('raw_trades_text', timestamp('event_time'))}, {ENRICHMENT}"
)
WITH_DELIVERIES = f"WITH {decoding_ctes('queue_messages')}"

# Union the raw trades with those ingested from the queue; ``before`` holds the clean trades prior to that ingestion.
WITH_BEFORE_AND_AFTER = f"""{WITH_DELIVERIES},
    everything AS (
        SELECT * REPLACE ({utc("event_time")} AS event_time), false AS is_new FROM raw_trades
        UNION ALL SELECT {TRADE_COLUMNS}, true FROM landed),
    {cleaning_ctes("everything")},
    before AS (
        FROM valid WHERE NOT is_new
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {SURVIVOR_ORDER}) = 1)"""

WITH_INTEGRATED = f"""{WITH_TRADES},
    history AS (
        SELECT * REPLACE ({utc("event_time")} AS event_time) FROM batch_trades
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {SURVIVOR_ORDER}) = 1),
    integrated AS (
        FROM (SELECT *, 'BATCH' AS origin FROM history UNION ALL SELECT *, 'REALTIME' FROM clean)
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY origin) = 1)"""

_MEASURE = f"if(json_type(doc, name) = 'BOOLEAN', ((doc ->> name) = 'true')::DOUBLE, {double('doc ->> name')})"

WITH_RECORDS = f"""WITH
    bodies AS (SELECT *, CASE WHEN json_valid(body) THEN json(body) END AS value FROM webhook_payloads),
    accepted AS (
        SELECT *, if(json_type(value) = 'ARRAY', json_extract(value, '$[*]'), [value]) AS items
        FROM bodies
        WHERE value::VARCHAR NOT IN ('{{}}', '[]', 'null', 'false', '""')
            AND try_cast(value::VARCHAR AS DOUBLE) IS DISTINCT FROM 0),
    records AS (
        SELECT payload_id, received_at, generate_subscripts(items, 1) - 1 AS record_index, unnest(items) AS record
        FROM accepted),
    examined AS (
        SELECT *, [{_MEASURE} FOR name IN ['precio', 'cantidad', 'monto']] AS measures,
            [name FOR name IN {REQUIRED_KEYS} IF NOT list_contains(json_keys(doc), name)] AS missing
        FROM (SELECT *, {parse_json_object("record")} AS doc FROM records)),
    checked AS (
        SELECT payload_id, received_at, record_index, record, CASE
            WHEN doc IS NULL THEN 'el registro no es un objeto JSON'
            WHEN len(missing) > 0 THEN 'faltan campos: ' || array_to_string(missing, ', ')
            WHEN list_count(measures) < 3 THEN 'precio/cantidad/monto no son numericos'
            WHEN list_min(measures) <= 0 THEN 'precio/cantidad/monto deben ser mayores a 0' END AS reason
        FROM examined),
    published AS (SELECT payload_id, received_at, record_index, record AS payload FROM checked WHERE reason IS NULL)"""

QUALITY_ROW = f"""
    SELECT *, raw_rows - clean_rows AS discarded_rows,
        {rounded_ratio("100 * discarded_rows", "raw_rows")} AS discard_pct
    FROM (SELECT (SELECT count(*) FROM raw_trades) AS raw_rows, count(*) AS clean_rows FROM clean)"""
