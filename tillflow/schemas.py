"""Explicit table schemas, used by readers instead of schema inference."""

TRANSACTION_TYPES = {
    "transaction_id": "string",
    "user_id": "string",
    "city": "string",
    "category": "string",
    "amount": "double",
    "quantity": "int",
    "payment_method": "string",
    "timestamp": "timestamp",
}
TRANSACTION_FIELDS = tuple(TRANSACTION_TYPES)
LABEL_FIELDS = ("city", "category", "payment_method")
POSITION_FIELDS = ("topic_partition", "topic_offset")


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


TRANSACTION_SCHEMA = _to_ddl(TRANSACTION_TYPES)
WIRE_TRANSACTION_SCHEMA = _to_ddl(TRANSACTION_TYPES | {"timestamp": "string"})
MESSAGE_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, received_at timestamp, value binary"
)

TABLE_SCHEMAS = {
    "tx_archive": TRANSACTION_SCHEMA,
    "tx_messages": MESSAGE_SCHEMA,
    "tx_exports": (
        "transaction_id string, product_category string, amount string, payment_method string, "
        "city string, timestamp string, quantity string"
    ),
    "site_events": (
        "event_id bigint, event_time timestamp, user_id string, device_id bigint, "
        "event_type string, product_id bigint, channel string"
    ),
    "product_catalog": "product_id bigint, title string, category string, available boolean",
    "shopper_segments": "user_id string, segment string, valid_from timestamp",
    "fraud_reviews": (
        "review_id bigint, transaction_id string, is_fraud boolean, reviewed_at timestamp"
    ),
    "alert_rules": (
        "rule_id bigint, city string, category string, payment_method string, threshold double, "
        "active_from timestamp, active_to timestamp"
    ),
    "known_labels": "field_name string, known_label string",
}
