"""Small synthetic test tables covering nulls, ties, boundary values and hot keys."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at
from tillflow.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_CITIES = ["Orléa", "Orléa", " ORLEA ", "Brume", "", None, 'Two\n"lines"', "～", "🌍"]
_CATEGORIES = ["Maps", "Maps", "Kites", "maps", "", None, "Unknown"]
_METHODS = ["Card", "Card", "Voucher", "card ", None]
_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e18,
    1e9,
    0.0,
    -0.125,
    1.005,
    1000.0,
    1000.001,
]
_QUANTITIES = [1, 1, 2, 5, 0, -1, 2**31 - 1, None]
_BASE_TIMESTAMPS = [
    "2024-01-01",
    "2024-01-31 23:45",
    "2024-03-10 02:30",
    "2024-03-10 05:15",
]
_MALFORMED_MESSAGES = [
    None,
    b"",
    b"{}",
    b"null",
    b"plain text",
    b'{"transaction_id": "cut", "amount": 1.5,',
    b'[{"transaction_id": "listed"}]',
    b'{"transaction_id": "first"} {"transaction_id": "second"}',
    b'{"transaction_id": "\xff\xfe"}',
    b'{"transaction_id": "quoted", "amount": "12.5", "quantity": 2.5, "timestamp": "10:00:00"}',
    b'{"transaction_id": 7, "amount": true, "timestamp": "2024-02-30T10:00:00"}',
    b'{"transaction_id": "zoned", "amount": 12, "timestamp": "2024-01-01 10:00:00-03:30"}',
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(field_name, _ARROW_TYPES[type_name]) for field_name, type_name in fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            directory / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(directory)


def wire(transaction: dict) -> bytes:
    return json.dumps(
        transaction, default=lambda t: t.replace(tzinfo=None).isoformat()
    ).encode()


def write_edge_case_tables(directory: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    archive = [_random_transaction(rng) for _ in range(700)]
    duplicate = _random_transaction(rng) | {
        "user_id": "USER_0",
        "amount": 20.0,
        "timestamp": _random_timestamp(rng),
    }
    archive += [duplicate] * 350 + [{}] * 3
    rng.shuffle(archive)
    published = rng.sample(archive, 250) + [
        _random_transaction(rng) for _ in range(150)
    ]
    return write_tables(
        directory,
        tx_archive=archive,
        tx_messages=_generate_messages(
            rng, [*map(wire, published), *_MALFORMED_MESSAGES]
        ),
        tx_exports=_generate_exports(rng),
        site_events=_generate_events(rng),
        product_catalog=[
            {
                "product_id": product_id,
                "title": "Thing",
                "category": rng.choice(_CATEGORIES),
                "available": rng.choice([True, True, True, False, None]),
            }
            for product_id in range(-2, 40)
        ],
        shopper_segments=[
            {
                "user_id": f"USER_{rng.randrange(12)}",
                "segment": rng.choice(["basic", "premium", None]),
                "valid_from": _random_timestamp(rng),
            }
            for _ in range(150)
        ],
        fraud_reviews=[
            {
                "review_id": review_id,
                "transaction_id": f"id-{rng.randrange(700)}",
                "is_fraud": rng.choice([True, None, *[False] * 10]),
                "reviewed_at": _random_timestamp(rng),
            }
            for review_id in range(80)
        ],
        alert_rules=[
            {
                "rule_id": rule_id,
                "city": rng.choice([None, "Brume", ""]),
                "category": rng.choice([None, "Maps"]),
                "payment_method": rng.choice([None, "Card"]),
                "threshold": rng.choice([-math.inf, 20.0, 1000.0, math.nan]),
                "active_from": rng.choice([None, at(_BASE_TIMESTAMPS[1])]),
                "active_to": rng.choice([None, at(_BASE_TIMESTAMPS[2])]),
            }
            for rule_id in range(25)
        ],
        known_labels=[
            {"field_name": field, "known_label": label}
            for field, labels in {
                "city": ["Orléa", "Orlea", "Brume", "Brume"],
                "category": ["Maps", "Kites", "Unknown", "Brume"],
                "payment_method": ["Card", "Voucher"],
            }.items()
            for label in labels
        ],
    )


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _random_timestamp(rng: random.Random):
    """Sample a timestamp from a coarse grid so ties and exact 1, 5 and 30 minute gaps are common."""
    offset = timedelta(
        days=rng.choice([0, 0, 0, 7, 14, 21, 28, 30, 35, -20_000]),
        minutes=rng.choice([0, 1, 5, 10, 30, 60, 65]),
        microseconds=rng.choice([0, 0, 0, 1, -1, 120_000]),
    )
    return at(rng.choice(_BASE_TIMESTAMPS)) + offset


def _random_user_id(rng: random.Random):
    return rng.choice(["USER_0"] * 6 + [None, ""] + [f"USER_{rng.randrange(40)}"] * 10)


def _random_transaction(rng: random.Random) -> dict:
    typical_amount = round(rng.lognormvariate(4, 1), 2)
    return {
        "transaction_id": rng.choice([None, "", *[f"id-{rng.randrange(600)}"] * 15]),
        "user_id": _random_user_id(rng),
        "city": rng.choice(_CITIES),
        "category": rng.choice(_CATEGORIES),
        "amount": rng.choice(_AMOUNTS) if rng.random() < 0.15 else typical_amount,
        "quantity": rng.choice(_QUANTITIES),
        "payment_method": rng.choice(_METHODS),
        "timestamp": _maybe_null(rng, _random_timestamp(rng)),
    }


def _generate_messages(rng: random.Random, payloads: list) -> list[dict]:
    rng.shuffle(payloads)
    offsets, messages = {0: -3, 1: 2**40, 7: 100}, []
    for payload in payloads:
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 12 + [2, 50])
        position = {"topic_partition": partition, "topic_offset": offsets[partition]}
        received_at = max(_random_timestamp(rng), at("2024-01-15"))
        messages.append(position | {"received_at": received_at, "value": payload})
    return messages


def _generate_exports(rng: random.Random) -> list[dict]:
    amounts = ["12.50", " -3 ", "+7.125", "12,50", "5 EUR", "12d", "n/a", "", None]
    quantities = ["1", " 05 ", "-1", "2.5", "2147483648", "two", "", None]
    timestamps = [
        "2023-03-12 02:30:00",
        " 2023-07-01T14:45:27.25 ",
        "0000-00-00 00:00:00",
        "2023-02-29 10:00:00",
        "01/11/2023 15:33",
        None,
    ]
    return [
        {
            "transaction_id": f" old-{rng.randrange(40)}",
            "product_category": rng.choice(_CATEGORIES),
            "amount": rng.choice(amounts),
            "payment_method": rng.choice(_METHODS),
            "city": rng.choice(_CITIES),
            "timestamp": rng.choice(timestamps),
            "quantity": rng.choice(quantities),
        }
        for _ in range(60)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    def make_event(**overrides) -> dict:
        return {
            "event_time": _maybe_null(rng, _random_timestamp(rng)),
            "user_id": rng.choice(["USER_0", "USER_0", "USER_1", "USER_2", "", None]),
            "device_id": rng.choice([0, 0, 0, 1, 2, None]),
            "event_type": rng.choice(
                ["view"] * 5 + ["cart", "checkout"] * 3 + ["VIEW", None]
            ),
            "product_id": _maybe_null(rng, rng.choice([0, rng.randrange(-2, 45)])),
            "channel": rng.choice(["direct", "email", None]),
        } | overrides

    events = [make_event() for _ in range(700)]
    for edge in range(60):
        events += [
            make_event(user_id=f"USER_{30 + edge + endpoint}", device_id=100 + edge)
            for endpoint in (0, 1)
        ]
    events += [
        make_event(user_id=f"ALONE_{n // 2}", device_id=200 + n % 5) for n in range(4)
    ]
    for crawler in range(6):
        session_fields = {
            "device_id": 300 + crawler,
            "user_id": None,
            "event_time": _random_timestamp(rng),
        }
        product_ids = rng.sample(range(60), rng.choice([15, 30, 50]))
        events += [
            make_event(event_type="view", product_id=product_id, **session_fields)
            for product_id in product_ids
        ]
    rng.shuffle(events)
    events = [event | {"event_id": event_id} for event_id, event in enumerate(events)]
    return events + rng.sample(events, 50) + [events[0]] * 400
