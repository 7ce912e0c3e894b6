"""Small examples with hand-calculated results that also document the metric definitions."""

import pytest

from tests.support import assert_rows_equal, at, make_df
from tillflow.operators import customers, dashboard, delivery, funnel, report, trends
from tillflow.schemas import TRANSACTION_FIELDS

SALES = [
    ("aaaaaaaa-1", "U0", "Brume", "Books", 10.00, 1, "Card", at("2024-01-01 10:00:05")),
    (
        "bbbbbbbb-2",
        "U0",
        "Brume",
        "Books",
        10.25,
        2,
        "Card",
        at("2024-01-01 10:00:59.999999"),
    ),
    ("cccccccc-3", "U1", "Orléa", "Toys", 500.0, 5, "Cash", at("2024-01-01 10:01")),
    ("dddddddd-4", "U2", "Orléa", "Kites", 500.0, 1, "Cash", at("2024-01-01 11:00")),
    (None, "U3", "Aube", "Toys", 20.0, 3, "Card", at("2024-01-01 11:00:30")),
    ("ff", "U3", None, None, 30.0, 1, "Bill", None),
    (
        "gggggggg-7",
        "U4",
        "Vesse",
        "Maps",
        None,
        None,
        "Coin",
        at("2024-01-01 11:02:00.12"),
    ),
    (None,) * 8,
]


@pytest.fixture
def sales(spark):
    return make_df(
        spark, "tx_archive", [dict(zip(TRANSACTION_FIELDS, row)) for row in SALES]
    )


def test_report_includes_all_rows(sales):
    assert_rows_equal(report.compute_distinct_counts(sales), [(6, 5, 5)])
    assert report.compute_revenue_by_category(sales).collect() == [
        (1, "Toys", 520.0, 2, 260.0, 8),
        (2, "Kites", 500.0, 1, 500.0, 1),
        (3, None, 30.0, 2, 30.0, 1),
        (4, "Books", 20.25, 2, 10.13, 3),
        (5, "Maps", None, 1, None, None),
    ]


def test_dashboard_excludes_null_labels(sales):
    assert_rows_equal(
        dashboard.dashboard_stats(sales), [(8, 5, 4, 4, 1070.25, 178.38, 13)]
    )
    assert dashboard.build_category_panel(sales).collect() == [
        (1, "Toys", 520.0, 1),
        (2, "Kites", 500.0, 1),
        (3, "Books", 20.25, 2),
        (4, "Maps", 0.0, 1),
    ]


def test_ties_are_broken_lexicographically(sales):
    assert_rows_equal(
        report.top_users(sales, k=2), [(1, "U1", 1, 500.0), (2, "U2", 1, 500.0)]
    )
    assert report.top_transactions(sales, k=1).first()["transaction_id"] == "cccccccc-3"
    assert (
        report.compute_city_summary(sales)
        .filter("city = 'Orléa'")
        .first()["top_category"]
        == "Kites"
    )


def test_window_revenue_with_custom_duration_and_grouping(sales):
    hourly_revenue = trends.compute_window_revenue(
        sales, "1 hour", by=["payment_method"]
    )
    assert_rows_equal(
        hourly_revenue.filter("payment_method = 'Card'").drop(
            "window_end", "payment_method"
        ),
        [
            (at("2024-01-01 10:00"), 20.25, 10.125, 2),
            (at("2024-01-01 11:00"), 20.0, 20.0, 0),
        ],
    )


def test_segment_applies_from_inclusive_start_until_cleared(spark, sales):
    entries = [("05", "premium"), ("05", "basic"), ("05", None), ("30", None)]
    segment_log = [
        {
            "user_id": "U0",
            "valid_from": at(f"2024-01-01 10:00:{second}"),
            "segment": segment,
        }
        for second, segment in entries
    ]
    enriched_sales = customers.with_segment(
        sales, make_df(spark, "shopper_segments", segment_log)
    )
    assert enriched_sales.count() == len(SALES)
    assert_rows_equal(
        enriched_sales.select("transaction_id", "segment").dropna(),
        [("aaaaaaaa-1", "basic")],
    )


def test_funnel_counts_only_ordered_steps_within_one_session(spark):
    journeys = {
        "paid": [("09:00", "view"), ("09:30", "cart"), ("10:00", "checkout")],
        "too slow": [("09:00", "view"), ("09:30", "cart"), ("09:59:59", "checkout")],
        "cart first": [("09:58", "cart"), ("09:59", "view"), ("10:00", "checkout")],
        "paused": [("08:59:59", "view"), ("09:30", "cart"), ("10:00", "checkout")],
    }
    events = [
        {
            "event_id": device_id * 10 + step,
            "device_id": device_id,
            "user_id": "U",
            "channel": channel,
        }
        | {"event_time": at(f"2024-01-01 {time}"), "event_type": event_type}
        for device_id, (channel, journey) in enumerate(journeys.items())
        for step, (time, event_type) in enumerate(journey)
    ]
    purchase = make_df(
        spark, "tx_archive", [{"user_id": "U", "timestamp": at("2024-01-01 10:30")}]
    )
    assert_rows_equal(
        funnel.conversion_funnel(make_df(spark, "site_events", events * 2), purchase),
        [
            ("paid", 1, 1, 1, 1, 1, 1.0),
            ("too slow", 1, 1, 1, 1, 0, 0.0),
            ("cart first", 1, 1, 0, 0, 0, 0.0),
            ("paused", 2, 1, 0, 0, 0, 0.0),
        ],
    )


def test_offset_gaps_at_word_boundaries_and_max_offset(spark):
    max_offset = 2**63 - 1
    offsets_by_partition = {
        0: [-65, -64, -1, 0, 62, 63, 65, 127, 128, 192],
        1: [5],
        2: [max_offset - 2, max_offset],
    }
    messages = [
        {
            "topic_partition": partition,
            "topic_offset": offset,
            "received_at": at("2024-01-01"),
        }
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    gaps = delivery.find_offset_gaps(make_df(spark, "tx_messages", messages))
    expected = [
        (-63, -2),
        (1, 61),
        (64, 64),
        (66, 126),
        (129, 191),
        (max_offset - 1, max_offset - 1),
    ]
    assert_rows_equal(gaps.select("first_missing", "last_missing"), expected)
