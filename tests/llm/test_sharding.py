"""Tests for resharding: min-cost flows, row integrity and reuse of existing files."""

import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_rows
from tests.support import assert_rows_equal, read_records
from tillflow.llm import plans
from tillflow.llm.sharding import Layout, reshard
from tillflow.llm.transport import solve_min_cost_flow


def write_test_layout(spark, directory, *rows_per_file):
    """Write one Parquet file per row count and return the layout. Every row has size 10."""
    directory.mkdir()
    for file_index, num_rows in enumerate(rows_per_file):
        ids = np.arange(num_rows) + 10_000 * file_index
        table = pa.table({"doc_id": ids, "text": ["same text"] * num_rows})
        pq.write_table(table, directory / f"{file_index}.parquet")
    return Layout.of_table(spark, str(directory))


def get_shard_assignments(spark, layout):
    slots_by_shard = defaultdict(list)
    rows = layout.read(spark).collect()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {row.doc_id: row.shard for row in rows}


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_is_feasible_and_optimal(seed):
    rng = np.random.default_rng(seed)
    sources, sinks = rng.integers(0, 4, (2, 7))
    costs = rng.integers(0, 20, (4, 4))
    supplies, demands = (np.bincount(nodes, minlength=4) for nodes in (sources, sinks))
    flows = solve_min_cost_flow(supplies, demands, costs)
    assert flows.min() >= 0
    assert (flows.sum(axis=1) == supplies).all() and (
        flows.sum(axis=0) == demands
    ).all()
    assert (flows * costs).sum() == costs[sources, list(permutations(sinks))].sum(
        axis=1
    ).min()


def test_balanced_shards_plan(spark, corpus_dir):
    result = plans.balanced_shards(spark, corpus_dir).collect()
    rows = read_records(corpus_dir, "documents")
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in rows}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in result], expected)
    mean_shard_size = sum(row.size for row in result) / 8
    max_row_size = max(row.size for row in result)
    for shard in range(8):
        shard_rows = [row for row in result if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_row_size
        )


def test_reshard_moves_only_surplus_rows_and_reuses_unchanged_files(
    any_spark, tmp_path
):
    old = write_test_layout(
        any_spark, tmp_path / "old 100% é", 100, 60, 190, 50, 20, 80
    )
    new = reshard(any_spark, old, [1, 1, 1, 2], str(tmp_path / "new 100% é"))
    before = get_shard_assignments(any_spark, old)
    after = get_shard_assignments(any_spark, new)
    assert Counter(after.values()) == {0: 100, 1: 100, 2: 100, 3: 200}
    assert (
        sum(after[doc_id] != shard for doc_id, shard in before.items()) == 90 + 20 + 80
    )
    assert [file.shard for file in old.files if file in new.files] == [0, 1, 3]

    saved = Layout.load(any_spark, str(tmp_path / "new 100% é"))
    assert (
        saved == new == reshard(any_spark, saved, [1, 1, 1, 2], str(tmp_path / "same"))
    )
    assert not (tmp_path / "same/data").exists()
    scaled_out = get_shard_assignments(
        any_spark, reshard(any_spark, saved, [1] * 5, str(tmp_path / "grown"))
    )
    assert Counter(
        (after[doc_id], scaled_out[doc_id])
        for doc_id in after
        if after[doc_id] != scaled_out[doc_id]
    ) == {(3, 4): 100}


def test_reshard_with_custom_costs_and_coarse_blocks(spark, tmp_path):
    old = write_test_layout(spark, tmp_path / "old", 2000, 1000)
    new = reshard(
        spark, old, [1, 1, 1], str(tmp_path / "new"), lambda a, b: (a - b) ** 2, 30
    )
    before = get_shard_assignments(spark, old)
    after = get_shard_assignments(spark, new)
    assert {(shard, after[doc_id]) for doc_id, shard in before.items()} == {
        (0, 0),
        (0, 1),
        (1, 2),
    }
    assert all(
        abs(num_rows - 1000) <= 1000 / 30
        for num_rows in Counter(after.values()).values()
    )


def test_reshard_preserves_edge_case_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "old"))
    old = Layout.of_table(spark, str(tmp_path / "old"))
    resharded_df = reshard(spark, old, [1] * 20, str(tmp_path / "new")).read(spark)
    assert_rows_equal(
        resharded_df.drop("shard", "slot"), odd_docs.drop("shard", "slot")
    )
    assert resharded_df.select("shard", "slot").distinct().count() == len(
        make_edge_case_rows()
    )


def test_reshard_handles_empty_table_and_rejects_invalid_capacities(
    spark, no_docs, tmp_path
):
    no_docs.write.parquet(str(tmp_path / "old"))
    old = Layout.of_table(spark, str(tmp_path / "old"))
    resharded_df = reshard(spark, old, [1, 1], str(tmp_path / "new")).read(spark)
    assert resharded_df.collect() == [] and resharded_df.columns == [
        *no_docs.columns,
        "shard",
        "slot",
    ]
    for capacities in ([], [0], [2, -1]):
        with pytest.raises(ValueError):
            reshard(spark, old, capacities, str(tmp_path / "never"))
