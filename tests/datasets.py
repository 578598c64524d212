"""Factories for test rows and datasets. All names, trades and corrupted texts are synthetic."""

import hashlib
import json
import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from gavel import schemas
from gavel.sources.dataset import SCHEMAS

NAN, INF = float("nan"), float("inf")


def utc_time(text: str) -> datetime:
    """Parse ``text`` as a UTC timestamp, defaulting the date to Monday 2024-01-01."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def make_raw_trade(**overrides) -> dict:
    """Build a valid raw trade row with optional field overrides."""
    values = (
        "1",
        "Ana Pérez",
        "M",
        "1",
        "Nvidia",
        100.5,
        2,
        201.0,
        "Credito",
        utc_time("10:00:00"),
    )
    return dict(zip(schemas.TRADE_COLUMNS, values)) | overrides


def make_clean_trade(**overrides) -> dict:
    """Build a cleaned trade row with optional field overrides."""
    return make_raw_trade(customer_id=1, product_id=1) | overrides


def as_text(row: dict) -> dict:
    """Convert non-null values to strings to match the all-string landing schema."""
    return {name: None if value is None else str(value) for name, value in row.items()}


def make_record(*omit_keys: str, **overrides) -> dict:
    """Build a valid trade in wire format, dropping ``omit_keys`` and applying ``overrides``."""
    values = (
        "1",
        "Ana Pérez",
        "M",
        "1",
        "Nvidia",
        100.5,
        2,
        201,
        "Crédito",
        "2024-01-01 10:00:00",
    )
    return {
        key: value
        for key, value in zip(schemas.WIRE_KEYS.values(), values)
        if key not in omit_keys
    } | overrides


def make_trade_json(**tokens: str) -> str:
    """Serialize a valid trade to JSON, inserting ``tokens`` verbatim as the values of their keys."""
    members = [
        f'"{key}": {tokens.pop(key, json.dumps(value))}'
        for key, value in make_record().items()
    ]
    return (
        "{"
        + ", ".join(members + [f'"{key}": {token}' for key, token in tokens.items()])
        + "}"
    )


def message(
    message_id: int,
    payload: str,
    ingested_at: datetime = utc_time("10:00:01"),
    source: str = "feed",
) -> dict:
    """Build a queue message row with a SHA-256 fingerprint of its payload."""
    fingerprint = hashlib.sha256(payload.encode()).hexdigest()
    return dict(
        message_id=message_id,
        payload=payload,
        fingerprint=fingerprint,
        ingested_at=ingested_at,
        source=source,
    )


def requests(*bodies: str | None, first_id: int = 0) -> list[dict]:
    """Build one webhook request row per body, with consecutive ids."""
    indexed = enumerate(bodies, first_id)
    return [
        dict(payload_id=payload_id, received_at=utc_time("10:00:01"), body=body)
        for payload_id, body in indexed
    ]


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with ``schema``, treating timestamps as UTC and coercing numbers in decimal columns."""
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    coerced_rows = [
        {
            col: (
                Decimal(str(value))
                if col in decimal_cols and value is not None
                else value
            )
            for col, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(coerced_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.RAW
) -> DataFrame:
    """Build a DataFrame from ``rows``."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    table_dir: Path, rows: list[dict], schema: StructType = schemas.RAW
) -> None:
    """Write ``rows`` to a new Parquet file in ``table_dir`` without using Spark."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet and return the directory. Tables missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


EDGE_CASE_TOKENS = [
    *(
        "null",
        "true",
        "false",
        '"true"',
        "0",
        "-1",
        "7",
        "2.0",
        "2.5",
        "1e2",
        "1.5E-7",
        "12345678.5",
    ),
    *(
        "99999999999999999999",
        "NaN",
        "Infinity",
        "-Infinity",
        '"nan"',
        '"-NaN"',
        '" +Inf "',
        '"\\"NaN\\""',
    ),
    *(
        '""',
        '" "',
        '"\\u00a03\\t"',
        '"007"',
        '"2.00"',
        '".5"',
        '"5."',
        '"1d"',
        '"1_000"',
        '"1,5"',
        '"abc"',
    ),
    *(
        "[]",
        "[1]",
        '["a", {"b": "c:1"}]',
        "{}",
        '{"valor": 10.50, "a": [NaN]}',
        '"{}"',
        '"[1] x"',
        '"=1"',
    ),
    *(
        '"2024-01-01"',
        '" 2024-01-01T07:00:00.5-03:00 "',
        '"31/01/2024 10:00:00"',
        '"30/02/2024 10:00:00"',
        '"ayer"',
    ),
    *(
        '"a\\"b\\\\c\\n\\u0001\\u007f"',
        '"\\ud83d\\ude42 \\u00f1"',
        '"k\\": 1.50, \\"x"',
    ),
]
MALFORMED_JSON = [
    *(
        "",
        "  ",
        "oops",
        "{",
        "{'precio': 1}",
        '{"precio": 01}',
        '{"precio": tru}',
        '{"cliente": "a\\qb", "x": 1}',
    ),
    *(
        '{"cliente": "a\tb"}',
        "{precio: 1}",
        "{} {}",
        "{}, {}",
        '{}], "seal": 1}',
        '{"a": 1} x',
        "﻿{}",
    ),
]
# Fields that exceed the default size or nesting limits of JSON parsers.
OVERSIZED_FIELDS = [
    *({"extra": token} for token in ("7" * 1001, "7" * 4301, "[" * 1001 + "]" * 1001)),
    {"k" * 50_001: "1"},
]
NON_TRADE_JSON = [
    "{}",
    "[]",
    "null",
    "0",
    "-0.0",
    "false",
    '""',
    "7",
    "true",
    '"{}"',
    "NaN",
    "[{}]",
    "[[]]",
    " [null] ",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables with many ties, duplicates, nulls and extreme values.

    A third of the raw rows are duplicates of a single trade.
    """
    rng = random.Random(seed)

    def pick(typical_values, edge_cases, edge_case_rate=0.06):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def random_time() -> datetime:
        day = datetime(2025, 3, 16) + timedelta(
            days=rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 9])
        )
        seconds = rng.choice(
            [
                0,
                1,
                59,
                359,
                360,
                1800,
                3600,
                5401,
                21599,
                43200,
                64800,
                84600,
                86340,
                86399,
            ]
        )
        return day + timedelta(seconds=seconds, microseconds=pick([0], [1, 999999]))

    def make_raw_row() -> dict:
        customer = rng.choice([1, 1, 1, *range(1, 14)])
        asset = rng.randint(1, 6)
        price = pick(
            [10.0, 10.005, 10.01, 10.5, 10.500000001, 9.5],
            [None, NAN, INF, 0.0, -1.0, 1e-12, 5e-10, 1e9],
        )
        quantity = pick([1, 2, 3], [None, 0, -1, 10**6])
        names = [
            f"Cliente {customer}",
            f" cliente {customer}　",
            f"Cliente {customer - customer % 4 // 2}",
        ]
        products = ["Nvidia", "ÁBACO  sur", "acme", "Io"][asset % 4 :][:2]
        return dict(
            customer_id=pick(
                [str(customer)],
                [
                    None,
                    "",
                    "01",
                    "+2",
                    "\xa03\t",
                    "4.0",
                    "x",
                    str(-(2**63)),
                    str(2**63),
                ],
            ),
            customer_name=pick(
                names,
                [
                    None,
                    "",
                    " ",
                    "ÑULA-ÉLMOR D'ORV",
                    "a\nb(c)_d",
                    "\U0001f642 z",
                    "Ａ z",
                ],
            ),
            gender=pick(["H", "M"], [None, "", " h", "m\t", "X"]),
            product_id=pick([str(asset)], [None, "s/d", "007", "8", str(2**63 - 1)]),
            product=pick(products, [None, "", "Nvida", "Abaco Sur", "o"], 0.2),
            price=7.0 if asset == 6 else price,
            quantity=quantity,
            amount=pick(
                [10.0, 10.5, 10.51, 20.01, 0.1 + 0.2, 0.3],
                [None, NAN, -0.0, 0.0, 1e30, 1e12],
            ),
            payment_method=pick(
                ["Crédito", "DEBITO ", "efectivo"],
                [None, "", "Crédito", "vale-canje"],
                0.2,
            ),
            event_time=pick(
                [random_time()],
                [
                    None,
                    datetime(2000, 1, 1),
                    datetime(1969, 12, 31, 23, 59, 59, 500000),
                ],
                0.03,
            ),
        )

    def make_text_row() -> dict:
        row = as_text(make_raw_row())
        times = [
            "2025-03-16",
            " 2025-03-16T21:00:00-03:00",
            "2025-03-17T00:00:00.5Z",
            "2025",
            "10:00:00",
            "2025-02-30",
        ]
        times += ["2025-3-1", "2025-03-16 10:00", "2025-03-16 24:00:00"]
        prices = ["12,50", "$3", "1.5e0", " .5", "5.", "1d", "1.0000000005", "1e18", ""]
        row["event_time"] = pick([row["event_time"]], times, 0.2)
        row["price"] = pick([row["price"]], prices, 0.2)
        return row | {
            "quantity": pick([row["quantity"]], ["2.0", " +2 ", "1e1", "\x012"])
        }

    def make_history_row() -> dict:
        row = make_clean_trade(
            customer_id=rng.randint(1, 3),
            product_id=rng.randint(1, 6),
            event_time=random_time(),
            price=10.0,
        )
        row |= dict(
            customer_name="Cliente 1",
            quantity=rng.choice([-1, 1, 2]),
            amount=rng.choice([0, 10.0, 10.5]),
        )
        return {name: pick([value], [None], 0.1) for name, value in row.items()}

    def make_payload() -> str:
        row = (
            make_raw_row()
            if rng.random() < 0.6
            else rng.choice(raw_rows) | {"customer_name": rng.choice(["Aa", "Zz"])}
        )
        tokens = {
            schemas.WIRE_KEYS[name]: json.dumps(value, default=str)
            for name, value in row.items()
        }
        if rng.random() < 0.3:
            tokens[rng.choice(["precio", "cantidad", "monto", "fecreg", "extra"])] = (
                rng.choice(non_exponent_tokens)
            )
        trade_json = make_trade_json(**tokens)
        return pick(
            [trade_json],
            [
                json.dumps(make_record("monto", "genero")),
                '{"monto": 0, ' + trade_json[1:],
            ],
        )

    def make_run_log_row(job_id: int, run_at: datetime) -> dict:
        process = pick(["etl_limpia"], ["other"], 0.2)
        status = pick(["OK"], ["ERROR"], 0.3)
        return dict(
            job_id=str(job_id),
            process=process,
            status=status,
            message=f"run {job_id}",
            run_at=run_at,
        )

    def make_body() -> str | None:
        batch = (
            "["
            + ",".join(
                pick([make_payload()], NON_TRADE_JSON) for _ in range(rng.randint(1, 5))
            )
            + "]"
        )
        return pick(
            [make_payload(), batch, make_trade_json()],
            [None, *MALFORMED_JSON, *NON_TRADE_JSON],
            0.15,
        )

    duplicate_time = datetime(2025, 3, 18, 23, 59, 59)
    non_exponent_tokens = [
        token for token in EDGE_CASE_TOKENS if token not in ("1e2", "1.5E-7")
    ]
    raw_rows = [make_raw_row() for _ in range(1400)] + [
        make_raw_trade(event_time=duplicate_time)
    ] * 700
    rng.shuffle(raw_rows)
    messages = [
        message(
            i,
            pick([make_payload()], [*MALFORMED_JSON, *NON_TRADE_JSON]),
            random_time(),
            rng.choice(["feed", "Feed", "desk"]),
        )
        for i in range(400)
    ]
    sectors = {
        "NVIDIA": "Chips",
        "Nvidia": "Chips / AI",
        "Ábaco  Sur": "Óptica",
        "Io": "Robotica",
        "Ío": "Logistica",
    }
    return {
        "raw_trades": raw_rows,
        "raw_trades_text": [make_text_row() for _ in range(500)],
        "batch_trades": [make_history_row() for _ in range(300)] * 2
        + [make_clean_trade(event_time=duplicate_time)],
        "webhook_payloads": [
            dict(payload_id=i, received_at=random_time(), body=make_body())
            for i in range(300)
        ],
        "queue_messages": messages + rng.choices(messages, k=60) + messages[:1] * 200,
        "dead_letters": [
            dict(payload=row["payload"], failed_at=random_time())
            for row in rng.choices(messages, k=300)
        ],
        "instruments": [
            dict(product=product, sector=sector) for product, sector in sectors.items()
        ],
        "run_log": [
            make_run_log_row(job_id, run_at)
            for job_id, run_at in enumerate(random_time() for _ in range(60))
            if run_at < datetime(2025, 3, 25, 1)
        ],
        "landed_trades": [row | {"landed_at": random_time()} for row in raw_rows],
    }


def make_boundary_value_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables of valid trades with boundary values for ids, money, quantities, timestamps and names."""
    rng = random.Random(seed)
    ids = [-(2**63), 0, 2**63 - 1]
    times = [
        datetime(1, 1, 2),
        datetime(1582, 10, 10),
        datetime(9999, 12, 30, 23, 59, 59, 999999),
    ]
    times += [datetime(2025, 3, day) for day in range(16, 25)]

    def make_clean_row() -> dict:
        return make_clean_trade(
            customer_id=rng.choice(ids),
            product_id=rng.choice(ids),
            customer_name=rng.choice(["ßa İΣ", "\x00", "-" * 20_000]),
            product=rng.choice(["ǆ", "%s `'\\", "x" * 20_000]),
            price=rng.choice([1e-9, 9.99e17]),
            quantity=rng.choice([1, 10**10 - 1, 2**63 - 1]),
            amount=rng.choice([1e-9, 9.99e17 - 1e15 * rng.randrange(99)]),
            event_time=rng.choice(times),
        )

    clean_rows = [make_clean_row() for _ in range(900)]
    raw_rows = [
        row | {name: str(row[name]) for name in ("customer_id", "product_id")}
        for row in clean_rows
    ]
    payloads = [
        json.dumps(dict(zip(schemas.WIRE_KEYS.values(), row.values())), default=str)
        for row in raw_rows[:100]
    ]
    return {
        "raw_trades": raw_rows[50:],
        "raw_trades_text": [as_text(row) for row in raw_rows[:100]],
        "batch_trades": clean_rows[:100],
        "webhook_payloads": requests(*payloads),
        "queue_messages": [
            message(i, payload, rng.choice(times)) for i, payload in enumerate(payloads)
        ],
        "dead_letters": [
            dict(payload=payload, failed_at=rng.choice(times)) for payload in payloads
        ],
        "instruments": [dict(product="x" * 19_999, sector="")],
        "run_log": [
            dict(
                job_id=str(year),
                process="etl_limpia",
                status="OK",
                run_at=datetime(year, 1, 1),
            )
            for year in (1970, 2030)
        ],
        "landed_trades": [row | {"landed_at": rng.choice(times)} for row in raw_rows],
    }
