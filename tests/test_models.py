"""Tests for the ML queries: output shape on any input, holdout accuracy and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    at,
    cents,
    data_dir,
    connect_duckdb,
    make_df,
    read_records,
    collect_sorted_rows,
)
from tillflow.models import anomaly, forecast, fraud, segments, value
from tillflow.plans import learned, streams
from tillflow.plans.sql import build_expected_sql
from tillflow.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def read_fraud_labels(folder):
    labels = defaultdict(bool)
    for review in read_records(folder, "fraud_reviews"):
        if review["is_fraud"] is not None:
            labels[review["transaction_id"]] |= review["is_fraud"]
    return dict(labels)


def assert_auc(labels, scores, thresholds: dict[int, float]):
    """Assert that ROC AUC meets ``thresholds``, a map of minority class size to minimum AUC."""
    has_label = labels.notna()
    is_positive = labels[has_label].astype(bool)
    ranks = scores[has_label].rank()
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    for min_class_size, min_auc in thresholds.items():
        if min(n_positive, n_negative) >= min_class_size:
            assert (
                ranks[is_positive].mean() - (n_positive + 1) / 2
            ) / n_negative >= min_auc


def read_rows_and_latest_date(folder, *required_columns):
    rows = read_records(folder, "tx_archive")
    rows = [
        row
        for row in rows
        if None not in map(row.get, ("timestamp", *required_columns))
    ]
    return rows, max(row["timestamp"] for row in rows).date()


def test_fraud_scores(spark, folder):
    scored = learned.fraud_scores(spark, folder).toPandas()
    rows, latest_date = read_rows_and_latest_date(folder)
    ages = defaultdict(list)
    for row in rows:
        ages[row["transaction_id"]].append((latest_date - row["timestamp"].date()).days)
    ids = {row["transaction_id"] for row in read_records(folder, "tx_archive")} - {None}
    labels = read_fraud_labels(folder)
    expected = [
        (tx_id, labels.get(tx_id), max(ages[tx_id], default=60) < 60) for tx_id in ids
    ]
    assert_rows_equal(
        scored[["transaction_id", "is_fraud", "held_out"]].values.tolist(), expected
    )
    assert scored["score"].between(0, 1).all()
    held_out = scored[scored["held_out"]]
    assert_auc(held_out["is_fraud"], held_out["score"], {25: 0.7, 250: 0.85})


def test_holdout_labels_do_not_affect_fraud_scores(spark, sample_dir):
    archive, reviews = (
        read_table(spark, sample_dir, n) for n in ("tx_archive", "fraud_reviews")
    )
    before = fraud.compute_fraud_scores(archive, reviews)
    train_reviews = reviews.join(
        before.where("held_out"), "transaction_id", "left_anti"
    )
    after = fraud.compute_fraud_scores(archive, train_reviews)
    old_scores, new_scores = (
        dict(df.select("transaction_id", "score").collect()) for df in (before, after)
    )
    assert new_scores == pytest.approx(old_scores, abs=1e-9)


@pytest.mark.parametrize("verdict", [True, False, None])
def test_fraud_scores_with_single_class_or_null_labels(spark, verdict):
    timestamps = [at("2024-01-01"), at("2024-06-01"), None]
    archive = [
        {"transaction_id": str(n), "timestamp": timestamp}
        for n, timestamp in enumerate(timestamps)
    ]
    reviews = make_df(
        spark, "fraud_reviews", [{"transaction_id": "0", "is_fraud": verdict}]
    )
    scored = fraud.compute_fraud_scores(
        make_df(spark, "tx_archive", archive), reviews
    ).collect()
    assert len(scored) == 3 and all(0 <= row["score"] <= 1 for row in scored)


def test_streaming_fraud_scores(spark, folder):
    scored = streams.stream_fraud_scoring(spark, folder).toPandas()
    decoded = connect_duckdb(folder).sql(build_expected_sql("decode_transactions"))
    expected = decoded.filter("transaction_id IS NOT NULL").select(
        ", ".join(scored.columns[:3])
    )
    assert_rows_equal(scored.drop(columns="score").values.tolist(), expected.fetchall())
    assert scored["score"].between(0, 1).all()
    assert_auc(
        scored["transaction_id"].map(read_fraud_labels(folder)),
        scored["score"],
        {100: 0.8},
    )


def test_anomaly_scores(spark, folder):
    scored = learned.anomaly_scores(spark, folder).toPandas()
    ids = {row["transaction_id"] for row in read_records(folder, "tx_archive")} - {None}
    labels = read_fraud_labels(folder)
    expected = [(tx_id, labels.get(tx_id)) for tx_id in ids]
    assert_rows_equal(scored[["transaction_id", "is_fraud"]].values.tolist(), expected)
    assert np.isfinite(scored["score"]).all()
    assert_auc(scored["is_fraud"], scored["score"], {100: 0.7})


def test_scores_increase_monotonically_with_amount(spark, sample_dir):
    archive, reviews = (
        read_table(spark, sample_dir, n) for n in ("tx_archive", "fraud_reviews")
    )
    amounts = [300.0, 3000.0, 9999.0, 10_001.0, 1e6, 1e12]
    rows = [
        {"transaction_id": f"probe {n}", "amount": amount}
        for n, amount in enumerate(amounts)
    ]
    with_probes = archive.union(make_df(spark, "tx_archive", rows))
    for scored in (
        anomaly.compute_anomaly_scores(with_probes),
        fraud.compute_fraud_scores(with_probes, reviews),
    ):
        probes = scored.where("transaction_id LIKE 'probe %'").orderBy("transaction_id")
        scores = [row["score"] for row in probes.collect()]
        assert scores == sorted(set(scores))


def test_customer_segments(spark, folder):
    buyers = learned.customer_segments(spark, folder).toPandas()
    expected_rfm = (
        connect_duckdb(folder)
        .sql(build_expected_sql("rfm_scores"))
        .select(", ".join(buyers.columns[:4]))
    )
    assert_rows_equal(
        buyers.drop(columns="segment").values.tolist(), expected_rfm.fetchall()
    )
    assert set(buyers["segment"]) == set(range(5))

    features = np.log1p(buyers[["recency_days", "frequency", "monetary"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers["segment"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    squared_errors = squared_distances[buyers.index, buyers["segment"]]
    assert squared_errors.sum() <= 0.35 * (features**2).to_numpy().sum()
    assert (squared_errors <= squared_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize("amounts", [[5.0], [5.0, 5.0], [5.0, 5.0, 90.0]])
def test_segmentation_with_fewer_buyers_than_clusters(spark, amounts):
    rows = [
        {"user_id": str(n), "amount": amount, "timestamp": at("2024-01-01")}
        for n, amount in enumerate(amounts)
    ]
    actual = segments.segment_customers(make_df(spark, "tx_archive", rows)).select(
        "segment"
    )
    assert_rows_equal(actual, [(int(amount > 5),) for amount in amounts])


def test_predicted_customer_value(spark, folder):
    predictions = value.predicted_customer_value(
        read_table(spark, folder, "tx_archive")
    )
    buyers = predictions.toPandas().set_index("user_id")
    rows, latest_date = read_rows_and_latest_date(folder, "user_id")
    spend_cents, train_users = Counter(), set()
    for row in rows:
        in_test_period = (latest_date - row["timestamp"].date()).days < 90
        spend_cents[row["user_id"]] += in_test_period * (cents(row["amount"]) or 0)
        train_users |= set() if in_test_period else {row["user_id"]}
    assert buyers["actual_spend"].to_dict() == {
        user: total / 100 for user, total in spend_cents.items()
    }
    evaluated = buyers.dropna()
    assert set(evaluated.index) == train_users
    assert (
        pd.concat([evaluated["backtest_spend"], buyers["future_spend"]])
        .between(0, 1e18)
        .all()
    )

    spearman = evaluated["actual_spend"].rank().corr(evaluated["backtest_spend"].rank())
    totals = evaluated["backtest_spend"].sum(), evaluated["actual_spend"].sum()
    assert value.evaluate_value_predictions(predictions) == pytest.approx(
        (len(evaluated), spearman, *totals)
    )
    assert len(evaluated) < 500 or spearman >= 0.6
    assert len(evaluated) < 5000 or totals[0] == pytest.approx(totals[1], rel=0.25)


def test_customer_value_scales_with_prices(spark):
    archive = read_table(spark, data_dir("sf0.1"), "tx_archive")
    scaled_archive = archive.withColumn("amount", col("amount") * 100)
    backtest = value.evaluate_value_predictions(
        value.predicted_customer_value(scaled_archive)
    )
    assert backtest.predicted_total == pytest.approx(backtest.actual_total, rel=0.25)
    assert backtest.spearman >= 0.6


def test_sales_forecast(spark, folder):
    forecasts = forecast.sales_forecast(read_table(spark, folder, "tx_archive"))
    rows, latest_date = read_rows_and_latest_date(folder, "category")
    revenue = Counter()
    for row in rows:
        day_offset = (row["timestamp"].date() - latest_date).days
        revenue[row["category"], day_offset] += cents(row["amount"]) or 0
    expected = [
        (
            category,
            latest_date + timedelta(day_offset),
            revenue[category, day_offset] / 100 if day_offset <= 0 else None,
        )
        for category in {
            category for category, day_offset in revenue if day_offset < -13
        }
        for day_offset in range(-13, 15)
    ]
    assert_rows_equal(forecasts.select("category", "day", "actual"), expected)

    error = naive_error = 0
    for category, day, predicted, actual, _ in forecasts.collect():
        assert 0 <= predicted < math.inf
        if actual is not None:
            error += abs(predicted - actual)
            naive_error += abs(
                revenue[category, -14 - (latest_date - day).days % 7] / 100 - actual
            )
    assert forecast.evaluate_forecast(forecasts) == pytest.approx((error, naive_error))
    backtest_rows = sum(
        (latest_date - row["timestamp"].date()).days < 14 for row in rows
    )
    assert backtest_rows < 500 or error <= naive_error


@pytest.mark.parametrize(
    "predict, first_test_day, backtest",
    [
        (forecast.sales_forecast, "2024-12-18", "IF(actual IS NULL, NULL, forecast)"),
        (value.predicted_customer_value, "2024-10-03", "backtest_spend"),
    ],
)
def test_backtests_do_not_leak_test_period_data(
    spark, sample_dir, predict, first_test_day, backtest
):
    archive = read_table(spark, sample_dir, "tx_archive")
    held_out = archive.where(col("timestamp") >= at(first_test_day))
    inflated = archive.union(held_out.withColumn("amount", col("amount") * 3))
    assert_rows_equal(
        predict(inflated).selectExpr(backtest), predict(archive).selectExpr(backtest)
    )


def test_product_recommendations(spark, folder):
    fields = ("user_id", "product_id", "event_time")
    site_events = read_records(folder, "site_events")
    catalog = read_records(folder, "product_catalog")
    events = (row for row in site_events if row["event_type"] in ("view", "cart"))
    interactions = [
        values for row in events if None not in (values := tuple(map(row.get, fields)))
    ]
    latest_date = max(event_time for _, _, event_time in interactions).date()
    train_products = defaultdict(set)
    test_products = defaultdict(set)
    for user, product, event_time in interactions:
        (
            test_products
            if (latest_date - event_time.date()).days < 28
            else train_products
        )[user].add(product)
    available = {row["product_id"] for row in catalog if row["available"]}
    visitor_counts = Counter(
        product for products in train_products.values() for product in products
    )
    by_popularity = sorted(
        available, key=lambda product: (-visitor_counts[product], product)
    )

    recommendations = learned.product_recommendations(spark, folder)
    recs_by_user = defaultdict(list)
    for user, rank, product, score in sorted(recommendations.collect()):
        assert rank == len(recs_by_user[user]) + 1 and math.isfinite(score)
        recs_by_user[user].append((-score, product))
    assert recs_by_user.keys() <= train_products.keys()
    n_evaluated = hits = baseline_hits = 0
    for user, seen in train_products.items():
        candidates = available - seen
        recommended = {product for _, product in recs_by_user[user]}
        assert (
            recs_by_user[user] == sorted(recs_by_user[user])
            and recommended <= candidates
        )
        assert len(recommended) == len(recs_by_user[user]) == min(10, len(candidates))
        if relevant := test_products[user] & candidates:
            baseline = [product for product in by_popularity if product not in seen][
                :10
            ]
            n_evaluated += 1
            hits += bool(relevant & recommended)
            baseline_hits += bool(relevant & set(baseline))
    assert n_evaluated < 100 or hits > baseline_hits


@pytest.mark.parametrize(
    "plan", [learned.product_recommendations, learned.anomaly_scores]
)
def test_splitting_hot_keys_preserves_results(spark, request, plan):
    folder = data_dir("sf0.001")
    expected = collect_sorted_rows(plan(spark, folder))
    assert_rows_equal(plan(request.getfixturevalue("strained"), folder), expected)
