"""Tests for the money, time and display formatting functions and the message codec."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lit, when

from tests.support import assert_rows_equal, at, cents, make_df, settings
from tillflow.functions import display, money, times
from tillflow.operators import codec
from tillflow.schemas import TRANSACTION_FIELDS

few_examples = examples(max_examples=10, deadline=None, derandomize=True, database=None)
amounts = st.one_of(
    st.none(),
    st.floats(),
    st.integers(-(10**9), 10**9).map(lambda thousandths: thousandths / 1000),
)
transactions = st.fixed_dictionaries(
    {},
    optional={
        "transaction_id": st.text(),
        "city": st.text(),
        "amount": st.floats(),
        "quantity": st.integers(-(2**31), 2**31 - 1),
        "timestamp": st.datetimes(
            datetime(2, 1, 1), datetime(9998, 1, 1), timezones=st.just(UTC)
        ),
    },
)

# The malformed messages are synthetic test data.
MESSAGES = {
    b'{"transaction_id":"a","amount":12,"quantity":2,"x":{"city":"no"},"CITY":"no"}': {
        "transaction_id": "a",
        "amount": 12.0,
        "quantity": 2,
    },
    b' {"city":" \\u00e9\\n","user_id":7,"category":{"a":[true]}}\n': {
        "city": " é\n",
        "user_id": "7",
        "category": '{"a":[true]}',
    },
    b'{"amount":"12.5","quantity":2.0,"city":"kept"}': {"city": "kept"},
    b'{"amount":[1],"quantity":2147483648,"city":"kept"}': {"city": "kept"},
    b'{"amount":NaN}': {"amount": math.nan},
    b'{"amount":"-Infinity"}': {"amount": -math.inf},
    b'{"timestamp":"2024-03-10T02:30:00.1234567"}': {
        "timestamp": at("2024-03-10 02:30:00.123456")
    },
    b'{"timestamp":"2024-01-01 10:00:00+01:00"}': {"timestamp": at("2024-01-01 09:00")},
    b'{"timestamp":"2024-01-01T10:00"}': {"timestamp": at("2024-01-01 10:00")},
    b'{"timestamp":"2024-01-01"}': {"timestamp": at("2024-01-01")},
    b'{"timestamp":"2024-02-30T10:00:00"}': {},
    b'{"timestamp":"02/12/2024 21:27"}': {},
    b'{"timestamp":"10:00:00"}': {},
    b'{"timestamp":1704103200}': {},
    b'[{"city":"listed"}]': {},
    b'{"city":"cut","amount":1.5,': {},
    b'{"city":"one"},{"city":"two"}': {},
    b'{"city":"followed"}] by text': {},
    b'{"transaction_id":"a"},{"transaction_id":"b"}] junk': {},
    b'{"transaction_id":"a"},null]': {},
    b'{"amount":"+INF","city":"kept"}': {"city": "kept"},
    b'{"amount":"-INF"}': {},
    b'{"amount":Infinity,"city":"INF"}': {"amount": math.inf, "city": "INF"},
    b"{'city':'single quotes'}": {},
    b'{"city":"\xff"}': {},
    b"": {},
    None: {},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decode_returns_one_row_per_message(strained, ansi):
    with settings(strained, {"spark.sql.ansi.enabled": ansi}):
        df = strained.createDataFrame([(value,) for value in MESSAGES], "value binary")
        expected = [
            (value, *map(fields.get, TRANSACTION_FIELDS))
            for value, fields in MESSAGES.items()
        ]
        assert_rows_equal(codec.decode_transactions(df), expected)


@few_examples
@given(st.lists(transactions, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    original_df = make_df(spark, "tx_archive", rows).coalesce(1)
    decoded_df = codec.decode_transactions(codec.encode_transactions(original_df))
    assert_rows_equal(codec.project_transactions(decoded_df), original_df)


def test_mismatched_types_are_coerced_without_error(spark):
    df = spark.createDataFrame(
        [(7, 12, 2**40)], "user_id int, amount int, quantity bigint"
    )
    coerced_df = codec.project_transactions(codec.coerce_transaction_types(df))
    assert coerced_df.dtypes == make_df(spark, "tx_archive", []).dtypes
    assert_rows_equal(coerced_df, [(None, "7", None, None, 12.0, None, None, None)])


@few_examples
@given(st.lists(amounts, min_size=20, max_size=60))
def test_money_arithmetic_is_exact(spark, values):
    df = spark.createDataFrame(
        [(value,) for value in values], "amount double"
    ).coalesce(2)
    cleaned_df = df.select(
        money.to_cents().alias("cents"), money.round_money().alias("euros")
    )
    valid_cents = [
        amount_cents for value in values if (amount_cents := cents(value)) is not None
    ]
    assert cleaned_df.dropna("all").collect() == [
        (amount_cents, amount_cents / 100) for amount_cents in valid_cents
    ]

    mean_expr = money.rounded_mean_euros(money.sum_cents(), count("cents"))
    [(total_cents, mean_euros)] = cleaned_df.agg(money.sum_cents(), mean_expr).collect()
    assert total_cents == (sum(valid_cents) if valid_cents else None)
    if valid_cents:
        magnitude = math.floor(
            abs(Fraction(sum(valid_cents), len(valid_cents))) + Fraction(1, 2)
        )
        assert mean_euros == pytest.approx(
            math.copysign(magnitude / 100, sum(valid_cents)), rel=1e-15
        )


def test_sums_beyond_64_bits_stay_exact(spark):
    df = spark.range(1001).select(
        when(col("id") > 0, 9.9e15).otherwise(0.01).alias("amount")
    )
    assert df.agg(money.sum_cents(money.to_cents())).first()[0] == 99 * 10**19 + 1


def test_time_functions_use_utc_regardless_of_session_time_zone(strained):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2024-03-01 00:00:00",
        "2024-03-10 02:30:00.120000",
    ]
    df = make_df(
        strained, "tx_archive", [{"timestamp": at(text)} for text in timestamps] + [{}]
    )
    date_parts_df = df.select(
        display.format_event_time(),
        times.utc_day(),
        times.utc_month(),
        times.utc_hour(),
    )
    assert date_parts_df.collect() == [
        (timestamps[0], date(1969, 12, 31), date(1969, 12, 1), 23),
        (timestamps[1], date(2024, 3, 1), date(2024, 3, 1), 0),
        (timestamps[2], date(2024, 3, 10), date(2024, 3, 1), 2),
        (None, None, None, None),
    ]


def test_display_formatting(spark):
    cases = {
        "ff...": display.abbreviate_id(lit("ff")),
        "01234567...": display.abbreviate_id(lit("0123456789")),
        "28,444.39€": display.format_amount(lit(28444.385)),
        "-0.13€": display.format_amount(lit(-0.125)),
        "12000000.00": display.format_amount(lit(1.2e7), grouped=False, suffix=""),
        "1,234": display.format_count(lit(1234)),
        "02/01/2025 08:00": display.format_report_time(lit(at("2025-01-02 08:00:59"))),
    }
    assert list(spark.range(1).select(*cases.values()).first()) == list(cases)
