"""Tests that skew handling balances partitions and preserves results, plus physical plan checks."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, settings
from tillflow.distributed.joins import fits_broadcast, skew_aware_lookup_join
from tillflow.distributed.running import (
    greatest,
    least,
    total,
    with_preceding_aggregates,
)
from tillflow.plans.catalog import discover_plans
from tillflow.session import BROADCAST_BYTES_KEY
from tillflow.workspace import materialize

PLANS = discover_plans()
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_fraction(df):
    sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


def get_explain_output(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("ties", [False, True])
def test_running_aggregates_match_brute_force(any_spark, keys, ties):
    rng = random.Random(0)
    tied_positions = rng.choices([0] * 30 + [*range(-30, 30)], k=900)
    positions = tied_positions if ties else rng.sample(range(5000), 900)
    values = [None, *range(-9, 9)]
    skewed_keys = ["hot"] * 40 + ["warm"] * 20 + [str(n) for n in range(40)]
    rows = [
        (rng.choice(skewed_keys), position, rng.choice(values))
        for position in positions
    ]
    expected = []
    for key, position, value in rows:
        preceding = [
            v
            for k, p, v in rows
            if (k == key or not keys) and p < position and v is not None
        ]
        agg_values = (
            aggregate(preceding) if preceding else None for aggregate in (sum, max, min)
        )
        expected.append((key, position, value, *agg_values))
    df = materialize(
        any_spark.createDataFrame(rows, "key string, place bigint, value bigint")
    )
    aggregates = {
        "sum": total("value"),
        "max": greatest("value"),
        "min": least("value"),
    }
    assert_rows_equal(
        with_preceding_aggregates(df, keys, ["place"], aggregates, ties), expected
    )


@pytest.mark.parametrize("place", ["id", "IF(id % 4 = 0, id, 7)"])
def test_hot_key_is_split_across_partitions_even_with_ties(strained, place):
    range_df = strained.range(40_000, numPartitions=32)
    df = materialize(range_df.selectExpr("'hot' AS key", f"{place} AS place"))
    with settings(strained, NO_COALESCE_CONF):
        counts_df = with_preceding_aggregates(
            df, ["key"], ["place"], {"n": total(lit(1))}, ties=True
        )
        assert max_partition_fraction(counts_df) < 0.33


def test_plan_size_is_bounded_with_many_shuffle_partitions(strained, capsys):
    df = materialize(
        strained.range(3000).selectExpr("id % 2 AS key", "id div 2 AS place")
    )
    with settings(strained, {"spark.sql.shuffle.partitions": "4000"}):
        counts_df = with_preceding_aggregates(
            df, ["key"], ["place"], {"n": total(lit(1))}, ties=True
        )
        assert len(get_explain_output(counts_df, capsys)) < 100_000
        assert counts_df.filter("n = place").count() == 2998


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(any_spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    df = any_spark.range(3000).selectExpr("id", key_expr)
    lookup_df = any_spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS entry")
    assert_rows_equal(
        skew_aware_lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how),
    )


def test_lookup_join_distributes_hot_and_null_keys(strained):
    key_expr = "CASE WHEN id % 10 < 4 THEN 8 WHEN id % 10 < 6 THEN id END AS key"
    df = strained.range(40_000, numPartitions=8).selectExpr(key_expr)
    lookup_df = strained.range(40_000).selectExpr("id AS key", "id")
    with settings(strained, NO_COALESCE_CONF):
        assert (
            max_partition_fraction(
                skew_aware_lookup_join(df, lookup_df, ["key"], "left")
            )
            < 0.2
        )


@pytest.mark.parametrize("length, fits", [(10, True), (1000, False)])
def test_broadcast_threshold_is_measured_in_bytes(spark, length, fits):
    df = spark.range(10).selectExpr(f"array(struct(repeat('x', {length}))) AS nested")
    with settings(spark, {BROADCAST_BYTES_KEY: "10000"}):
        assert fits_broadcast(df) == fits


@pytest.mark.parametrize(
    "name", ["amount_anomalies", "revenue_concentration", "conversion_funnel"]
)
def test_results_are_unchanged_after_shuffle_output_loss(strained, odd_dir, name):
    result_df = PLANS[name](strained, odd_dir)
    before = result_df.collect()
    spark_env = strained.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert before
    assert_rows_equal(result_df.collect(), before)


@pytest.mark.parametrize(
    "name", ["top_users", "top_transactions", "recent_transactions"]
)
def test_top_n_queries_avoid_global_sort(spark, sample_dir, capsys, name):
    plan = get_explain_output(PLANS[name](spark, sample_dir), capsys)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    spend_plan = get_explain_output(PLANS["user_spend"](spark, sample_dir), capsys)
    assert "ReadSchema: struct<user_id:string,amount:double>" in spend_plan
    for name in ("high_ticket_count", "custom_alerts"):
        assert "GreaterThan(amount," in get_explain_output(
            PLANS[name](spark, sample_dir), capsys
        )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, capsys):
    plan = get_explain_output(
        PLANS["reconcile_topic_archive"](spark, sample_dir), capsys
    )
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_stats",
        "custom_alerts",
        "basket_by_segment",
        "sales_cube",
        "sales_trend",
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(strained, sample_dir, capsys, name):
    plan = get_explain_output(PLANS[name](strained, sample_dir), capsys)
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "Python"))
