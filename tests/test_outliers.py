"""Tests comparing outlier detection with reference results from exact rational arithmetic."""

import math
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from statistics import mean, pvariance, variance

from tests.support import assert_rows_equal, at, cents, make_df, read_records
from tillflow.operators.outliers import amount_anomalies, compute_robust_amount_limits
from tillflow.plans import alerts


def compute_exact_bounds(rows):
    amounts = defaultdict(list)
    for row in rows:
        if row["category"] is not None and cents(row["amount"]) is not None:
            amounts[row["category"]].append(Fraction(cents(row["amount"]), 100))
    limits = []
    for category, inliers in amounts.items():
        count = None
        while count != len(inliers):
            count, avg, var_pop = len(inliers), mean(inliers), pvariance(inliers)
            inliers = [
                amount for amount in inliers if (amount - avg) ** 2 <= 9 * var_pop
            ]
        stddev = math.sqrt(var_pop)
        outlier_count = len(amounts[category]) - count
        limits.append(
            (category, count, outlier_count, float(avg), stddev, avg + 3 * stddev)
        )
    return limits


def test_limits_match_iterative_sigma_clipping(scenario):
    spark, folder = scenario
    expected = compute_exact_bounds(read_records(folder, "tx_archive"))
    assert_rows_equal(alerts.robust_amount_limits(spark, folder), expected)


def test_limits_with_boundary_and_extreme_values(any_spark):
    cases = {
        "exactly three deviations": [0.1] * 9 + [0.7],
        "just over three": [0.1] * 10 + [0.7],
        "all equal and huge": [9.9e15] * 200,
        "one huge among many": [n / 10 for n in range(100)] + [9.9e15, -9.9e15],
        "many huge": [9e15 + 2 * n for n in range(150)],
        "around a digit boundary": [1e7 + n / 100 for n in range(-20, 20)],
    }
    rows = [
        {"category": name, "amount": amount}
        for name, amounts in cases.items()
        for amount in amounts
    ]
    assert_rows_equal(
        compute_robust_amount_limits(make_df(any_spark, "tx_archive", rows)),
        compute_exact_bounds(rows),
    )


def test_anomalies_with_boundary_and_extreme_values(any_spark):
    start = at("2024-01-01")
    window = timedelta(days=30)
    microsecond = timedelta(microseconds=1)
    baseline_amounts = [10.0 + n for n in range(10)]
    histories = {
        "oldest row just inside": [(start, baseline_amounts), (start + window, [99.0])],
        "oldest row just outside": [
            (start - microsecond, baseline_amounts),
            (start + window, [99.0]),
        ],
        "same instant": [(start, [*baseline_amounts, 99.0])],
        "all equal": [(start, [0.1] * 12), (start + window / 2, [99.0])],
        "all equal and huge": [(start, [9e15] * 200), (start + window / 2, [9.9e15])],
        "exactly three": [
            (start, [9.0] * 5 + [11.0] * 5 + [10.0]),
            (start + window, [13.0, 13.01]),
        ],
        "after a huge amount has left": [
            (start, [9.9e15]),
            (start + window, baseline_amounts),
            (start + window * 1.5, [99.0, 99.0, 15.0, math.nan]),
        ],
    }
    rows = [
        {"user_id": user, "timestamp": timestamp, "amount": amount}
        for user, history in histories.items()
        for timestamp, amounts in history
        for amount in amounts
    ]
    valid_rows = [row for row in rows if cents(row["amount"]) is not None]
    expected = []
    for user, timestamp, amount in (row.values() for row in valid_rows):
        window_amounts = [
            Fraction(cents(other["amount"]), 100)
            for other in valid_rows
            if other["user_id"] == user
            and timestamp - window <= other["timestamp"] < timestamp
        ]
        if len(window_amounts) >= 10 and (var_samp := variance(window_amounts)):
            deviation = Fraction(cents(amount), 100) - mean(window_amounts)
            if deviation > 0 and deviation**2 > 9 * var_samp:
                stats = (
                    len(window_amounts),
                    float(mean(window_amounts)),
                    deviation / math.sqrt(var_samp),
                )
                expected.append((None, user, timestamp, amount, *stats))
    assert len(expected) == 4
    assert_rows_equal(
        amount_anomalies(make_df(any_spark, "tx_archive", rows)), expected
    )
