"""From request bodies to messages: split into records, validate each, and fingerprint the valid ones."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, posexplode_outer

from gavel.functions import casts, clock
from gavel.functions.canonical_json import parse, write
from gavel.functions.sql import literal, map_lookup, build_select_list_no_pushdown
from gavel.schemas import WIRE_KEYS

DEFAULT_SOURCE = "auction_feed"

# What senders are told: the four reasons to reject a record, and the two responses to a request.
REASON_NOT_AN_OBJECT = "el registro no es un objeto JSON"
REASON_MISSING_KEYS = "faltan campos: "
REASON_NOT_NUMERIC = "precio/cantidad/monto no son numericos"
REASON_NOT_POSITIVE = "precio/cantidad/monto deben ser mayores a 0"
REJECTED_RESPONSE = "Solicitud sin JSON valido"
ACCEPTED_RESPONSE = "OK publicados=%d descartados=%d"
REJECTED_STATUS = 400
ACCEPTED_STATUS = 200

_MEASURE_KEYS = [WIRE_KEYS[name] for name in ("price", "quantity", "amount")]
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _parse_records(body: Column) -> Column:
    """The records of a request body; null if the body is broken, or empty, zero or false.

    Each is a list of its canonical JSON, the required keys that it lacks, and its three measures as text. No built-in
    function writes canonical JSON, so this one step of the feed runs in Python, in Arrow batches, and validating needs
    no second parse.
    """
    required = tuple(WIRE_KEYS.values())
    measures = _MEASURE_KEYS

    def split(bodies: pa.Array) -> pa.Array:
        spellings = {
            str: str,
            int: str,
            float: str,
            bool: lambda truth: str(int(truth)),
        }

        def described(record) -> list[bytes]:
            texts = [write(record)]
            if isinstance(record, dict):
                texts.append(", ".join([key for key in required if key not in record]))
                texts += [
                    spellings.get(type(value), write)(value)
                    for value in map(record.get, measures)
                ]
            return [text.encode("utf-8", "backslashreplace") for text in texts]

        def records_of(text: str | None) -> list[list[bytes]] | None:
            try:
                value = parse(text or "")
            except ValueError:
                return None
            return (
                list(map(described, value if isinstance(value, list) else [value]))
                if value
                else None
            )

        return pa.array(
            map(records_of, bodies.to_pylist()), pa.list_(pa.list_(pa.string()))
        )

    return arrow_udf(split, "array<array<string>>")(body)


def _explode_records(payloads: DataFrame) -> DataFrame:
    request = [name for name in payloads.columns if name != "body"]
    records = payloads.select(
        *request,
        posexplode_outer(_parse_records(col("body"))).alias("position", "parsed"),
    )
    return records.selectExpr(
        *request,
        "bigint(position) AS record_index",
        "get(parsed, 0) AS record",
        "parsed",
    )


def split_bodies(payloads: DataFrame) -> DataFrame:
    """Replace each ``body`` by its records, one level deep. A refused body leaves one row with a null ``record``."""
    return _explode_records(payloads).drop("parsed")


def request_statuses(payloads: DataFrame) -> DataFrame:
    """The status of each request, which depends on its body as a whole and on none of its records."""
    first_records = split_bodies(payloads).filter("zeroifnull(record_index) = 0")
    return first_records.selectExpr("payload_id", _status("record IS NOT NULL"))


def _status(is_accepted: str) -> str:
    return f"bigint(if({is_accepted}, {ACCEPTED_STATUS}, {REJECTED_STATUS})) AS status"


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per record of each accepted body, with its position and its JSON type."""
    json_type = (
        f"coalesce({map_lookup('left(record, 1)', _JSON_TYPE_BY_FIRST_CHAR)}, 'number')"
    )
    records = split_bodies(payloads).filter("record IS NOT NULL")
    return records.selectExpr(
        "payload_id", "record_index", f"{json_type} AS json_type", "record"
    )


def validate_records(payloads: DataFrame) -> DataFrame:
    """:func:`split_bodies` with the ``reason`` to reject each record, the first that applies, or else null.

    A key that holds null is present. Booleans count as 1 and 0, and NaN is not below anything, so it passes.
    """
    measures = [
        f"{casts.to_double(f'get(parsed, {place})')} AS {key}"
        for place, key in enumerate(_MEASURE_KEYS, 2)
    ]
    reason = f"""CASE
        WHEN record IS NULL THEN NULL
        WHEN NOT startswith(record, '{{') THEN {literal(REASON_NOT_AN_OBJECT)}
        WHEN get(parsed, 1) != '' THEN concat({literal(REASON_MISSING_KEYS)}, get(parsed, 1))
        WHEN {" OR ".join(f"{key} IS NULL" for key in _MEASURE_KEYS)} THEN {literal(REASON_NOT_NUMERIC)}
        WHEN least({", ".join(_MEASURE_KEYS)}) <= 0 THEN {literal(REASON_NOT_POSITIVE)}
    END"""
    records = _explode_records(payloads)
    return records.selectExpr("*", *measures).selectExpr(
        build_select_list_no_pushdown(records.columns[:-1], {"reason": reason})
    )


def messages(
    checked: DataFrame, source: str = DEFAULT_SOURCE, as_of: datetime | None = None
) -> DataFrame:
    """One message per valid record, with the SHA-256 of its canonical JSON, the time of publishing and the source."""
    return checked.filter("record IS NOT NULL AND reason IS NULL").selectExpr(
        "payload_id",
        "record_index",
        "record AS payload",
        "sha2(record, 256) AS fingerprint",
        f"{clock.timestamp_literal(as_of)} AS ingested_at",
        f"{literal(source)} AS source",
    )


def rejects(checked: DataFrame) -> DataFrame:
    """The invalid records, each with its reason."""
    return checked.filter("reason IS NOT NULL").select(
        "payload_id", "record_index", "reason", "record"
    )


def request_summaries(checked: DataFrame) -> DataFrame:
    """One row per request: 400 for a refused body, and else 200 and its counts, even if no record was valid."""
    counts = checked.groupBy("payload_id").agg(
        count("record").alias("records"), count("reason").alias("bad")
    )
    response = f"format_string({literal(ACCEPTED_RESPONSE)}, records - bad, bad)"
    return counts.selectExpr(
        "payload_id",
        _status("records > 0"),
        "if(records > 0, records, NULL) AS received",
        "if(records > 0, records - bad, NULL) AS published",
        "if(records > 0, bad, NULL) AS discarded",
        f"if(records > 0, {response}, {literal(REJECTED_RESPONSE)}) AS response",
    )


def fingerprint_counts(published: DataFrame) -> DataFrame:
    """One row per distinct record: how often it was sent, and in which request first."""
    grouped = published.groupBy("fingerprint", "payload")
    return grouped.agg(
        count("*").alias("copies"), F.min("payload_id").alias("first_payload_id")
    )
