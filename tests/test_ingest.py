"""Test splitting, validating and fingerprinting request bodies. All bodies, including malformed ones, are synthetic."""

import hashlib
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gavel import schemas
from gavel.operators import ingest
from gavel.queries import ingest as queries
from gavel.queries import ingest_steps as steps
from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import (
    MALFORMED_JSON,
    EDGE_CASE_TOKENS,
    OVERSIZED_FIELDS,
    utc_time,
    make_df,
    make_record,
    requests,
    make_trade_json,
)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def validate_bodies(spark, *bodies):
    return ingest.validate_records(make_df(spark, requests(*bodies), schemas.PAYLOADS))


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def expected_records(data_dir):
    rows = pq.read_table(f"{data_dir}/webhook_payloads.parquet").to_pylist()
    return [
        (row["payload_id"], *indexed_record)
        for row in rows
        for indexed_record in enumerate(plain.parse_records(row["body"]) or [])
    ]


def canonical_json(value):
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


def expected_messages(data_dir):
    valid_records = [
        (*record_key, canonical_json(value))
        for *record_key, value in expected_records(data_dir)
        if not plain.reject_reason(value)
    ]
    return [
        (*row, hashlib.sha256(row[-1].encode()).hexdigest()) for row in valid_records
    ]


def test_payload_records_match_reference(spark, data_dir):
    records = expected_records(data_dir)
    expected = [
        (*record_key, JSON_TYPES.get(type(value), "null"), canonical_json(value))
        for *record_key, value in records
    ]
    assert_same_rows(queries.payload_records(spark, data_dir), expected)


def test_rejected_body_yields_one_row_with_null_record(spark, data_dir):
    records = [
        (*record_key, canonical_json(value))
        for *record_key, value in expected_records(data_dir)
    ]
    payload_ids = pq.read_table(f"{data_dir}/webhook_payloads.parquet")[
        "payload_id"
    ].to_pylist()
    rejected_rows = [
        (payload_id, None, None)
        for payload_id in set(payload_ids) - {row[0] for row in records}
    ]
    assert_same_rows(
        steps.explode_payload(spark, data_dir).drop("received_at"),
        records + rejected_rows,
    )


def test_rejected_records_match_reference(spark, data_dir):
    validation_results = [
        (*record_key, plain.reject_reason(value), canonical_json(value))
        for *record_key, value in expected_records(data_dir)
    ]
    assert_same_rows(
        queries.ingest_rejects(spark, data_dir),
        [row for row in validation_results if row[2]],
    )


@pytest.mark.parametrize("publish", [steps.publish_envelope, queries.webhook_ingest])
def test_published_messages_match_reference(spark, data_dir, publish):
    published_df = publish(spark, data_dir).filter(
        "ingested_at IS NOT NULL AND source = 'auction_feed'"
    )
    assert_same_rows(
        published_df.drop("ingested_at", "source"), expected_messages(data_dir)
    )


def test_canonical_json_and_fingerprint_steps_match_reference(spark, data_dir):
    messages = expected_messages(data_dir)
    assert_same_rows(
        steps.canonical_json(spark, data_dir), [row[:3] for row in messages]
    )
    assert_same_rows(
        steps.record_fingerprint(spark, data_dir),
        [(*row[:2], row[3]) for row in messages],
    )


def test_fingerprint_counts(spark, data_dir):
    messages = expected_messages(data_dir)
    first_payload_ids = {
        payload: payload_id
        for payload_id, _, payload, _ in sorted(messages, reverse=True)
    }
    counts = Counter((digest, payload) for _, _, payload, digest in messages)
    expected = [
        (digest, payload, count, first_payload_ids[payload])
        for (digest, payload), count in counts.items()
    ]
    assert_same_rows(queries.record_fingerprints(spark, data_dir), expected)


def test_validates_edge_case_values_in_every_field(spark):
    bodies = [
        make_trade_json(**{key: token})
        for key in [*schemas.WIRE_KEYS.values(), "extra"]
        for token in EDGE_CASE_TOKENS
    ]
    expected = [
        (payload_id, plain.reject_reason(json.loads(body)))
        for payload_id, body in enumerate(bodies)
    ]
    assert_same_rows(
        validate_bodies(spark, *bodies).select("payload_id", "reason"), expected
    )


def test_reject_reason_is_first_failed_rule(spark):
    batch = [
        make_record("monto", "genero", precio="abc"),
        make_record("fecreg", FECREG="2024-01-01"),
        make_record(precio="abc", monto=0),
        make_record(precio=True, cantidad=False),
        make_record(precio="nan", monto=-1),
        make_record(precio="nan", cliente=None, cantidad=2.5),
        "{}",
    ]
    assert collect_rows(
        validate_bodies(spark, json.dumps(batch))
        .orderBy("record_index")
        .select("reason")
    ) == [
        ("faltan campos: genero, monto",),
        ("faltan campos: fecreg",),
        ("precio/cantidad/monto no son numericos",),
        ("precio/cantidad/monto deben ser mayores a 0",),
        ("precio/cantidad/monto deben ser mayores a 0",),
        (None,),
        ("el registro no es un objeto JSON",),
    ]


def test_oversized_fields_do_not_reject_any_record_in_batch(spark):
    deeply_nested = '[{"a": ' * 20_000 + "7" * 5000 + "}]" * 20_000
    assert collect_rows(
        validate_bodies(spark, f"[{deeply_nested}]").select("record")
    ) == [(deeply_nested,)]
    records = [
        make_trade_json(**fields)
        for fields in [*OVERSIZED_FIELDS, {"cliente": deeply_nested}]
    ]
    summaries_df = ingest.request_summaries(
        validate_bodies(
            spark, *(f"[{record}, {make_trade_json()}]" for record in records)
        )
    )
    assert collect_rows(summaries_df.select("status", "published", "discarded")) == [
        (200, 2, 0)
    ] * len(records)


def test_request_summaries(spark):
    rejected_bodies = [
        None,
        *MALFORMED_JSON,
        "{}",
        "[]",
        "null",
        "0",
        "0.0",
        "false",
        '""',
        "[" * 100_000,
    ]
    accepted_bodies = [
        "7",
        json.dumps([make_record(), 3, "{}", None, [make_record()], make_record()]),
    ]
    assert_same_rows(
        ingest.request_summaries(
            validate_bodies(spark, *accepted_bodies, *rejected_bodies)
        ),
        [
            (0, 200, 1, 0, 1, "OK publicados=0 descartados=1"),
            (1, 200, 6, 2, 4, "OK publicados=2 descartados=4"),
            *(
                (index + 2, 400, None, None, None, "Solicitud sin JSON valido")
                for index in range(len(rejected_bodies))
            ),
        ],
    )


def test_serializes_records_as_canonical_json(spark):
    body = (
        r'{"z":{"b":1E1,"a":[0.00001,15e15,10]},"Z":0,"Z":"\u00f1\/\u000a\u001f\ud800"}'
    )
    expected = r'{"Z": "ñ/\n\u001f\ud800", "z": {"a": [1e-05, 1.5e+16, 10], "b": 10.0}}'
    assert collect_rows(validate_bodies(spark, body).select("record")) == [(expected,)]


def test_fingerprints_depend_on_content_not_formatting(spark):
    equivalent_bodies = [
        json.dumps(make_record()),
        json.dumps(dict(reversed(make_record().items())), indent=2, ensure_ascii=False),
    ]
    distinct_bodies = [
        json.dumps(make_record(**overrides))
        for overrides in ({"canal": "sala"}, {"monto": 201.0}, {"monto": "201"})
    ]
    published_df = ingest.messages(
        validate_bodies(spark, *equivalent_bodies, *distinct_bodies),
        "desk",
        utc_time("12:00:00"),
    )
    assert set(collect_rows(published_df.select("source", "ingested_at"))) == {
        ("desk", utc_time("12:00:00"))
    }
    counts_df = ingest.fingerprint_counts(published_df).select(
        "first_payload_id", "copies"
    )
    assert_same_rows(counts_df, [(0, 2), (2, 1), (3, 1), (4, 1)])
