"""Resharding with minimal data movement.

A layout lists the Parquet files in each shard. A minimum-cost flow from the old shard sizes to the
new capacities determines how many bytes move between shards. Data moves in blocks of consecutive
rows, and only files that lose a block are rewritten. Rows are never shuffled.

A row's size is the UTF-8 byte length of its text plus one, so null and empty texts have size 1.
Rows are identified by file position: ids are ignored and duplicates are treated like any other row.
Planning holds one entry per file, as Spark does for any table, and a bounded number of blocks.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillflow.distributed.joins import broadcast_if_small
from tillflow.llm.arrays import counts_to_bounds
from tillflow.llm.corpus import unpack_rows, unique_column_name
from tillflow.llm.transport import solve_min_cost_flow

CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_FILE_SCHEMA = pa.schema(
    {"shard": pa.int32(), "uri": pa.string(), "rows": pa.int64(), "size": pa.int64()}
)


class ShardFile(NamedTuple):
    """A Parquet file with at least one row."""

    shard: int
    uri: str
    rows: int
    size: int


class _ShardAssignment(NamedTuple):
    """A file's target shards. The range for ``shards[i]`` starts at byte offset ``cuts[i - 1]``."""

    shards: list[int]
    cuts: np.ndarray


@dataclass(frozen=True)
class Layout:
    """The schema and files of a sharded table, with files ordered by shard and slot."""

    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Layout":
        """Build a layout from a plain Parquet table, with one shard per file in path order."""
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        files = _collect_file_stats(df, lit(0))
        return cls(df.schema, [file._replace(shard=n) for n, file in enumerate(files)])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Layout":
        """Load the layout that :func:`reshard` saved under ``path``."""
        manifest = spark.read.parquet(f"{path}/manifest")
        files = sorted(ShardFile(*row) for row in manifest.drop("columns").collect())
        return cls(manifest.schema["columns"].dataType, files)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a contiguous zero-based index per shard."""
        row_counts, first_slots = Counter(), []
        for file in self.files:
            first_slots.append(row_counts[file.shard])
            row_counts[file.shard] += file.rows
        rows = _scan(
            spark, self.schema, self.files, first_slot=pa.array(first_slots, pa.int64())
        )
        slot = col("first_slot") + col("index")
        return unpack_rows(rows, struct("shard", slot.alias("slot")))


def row_size_bytes(text: Column) -> Column:
    """Return the row size used for balancing: the text's byte length (0 if null) plus one."""
    return zeroifnull(octet_length(text)).cast("long") + 1


def reshard(
    spark: SparkSession,
    old_layout: Layout,
    capacities: Sequence[int],
    output_dir: str,
    cost: CostFunction = np.not_equal,
    blocks_per_shard: int = 2048,
) -> Layout:
    """Rebalance shards in proportion to ``capacities`` and save the layout in ``output_dir``.

    ``cost(old, new)`` returns the integer cost per byte for arrays of shard ids; by default any
    move costs 1. Transfers are rounded to the nearest block boundary. A block is one row or about
    ``1 / blocks_per_shard`` of an average shard. With fewer rows than shards, some stay empty.

    ``output_dir`` must be new. Nothing is deleted, and the new layout still references unchanged
    files from the old one. The manifest is written last, so a failed run commits no new layout.
    """
    if min(capacities, default=0) < 0 or sum(capacities) <= 0:
        raise ValueError("capacities must not be negative, and one must be positive")
    assignments = _assign_files_to_shards(old_layout.files, capacities, cost)
    to_rewrite = {
        file: assignment
        for file, assignment in assignments.items()
        if assignment.shards != [file.shard]
    }
    files = [file for file in old_layout.files if file not in to_rewrite]
    if to_rewrite:
        block_size = sum(file.size for file in old_layout.files) / (
            len(capacities) * blocks_per_shard
        )
        files += _rewrite_files(
            spark, old_layout.schema, to_rewrite, block_size, f"{output_dir}/data"
        )
    new_layout = Layout(old_layout.schema, sorted(files))
    manifest = spark.createDataFrame(_files_to_arrow(new_layout.files)).coalesce(1)
    manifest.withColumn("columns", lit(None).cast(old_layout.schema)).write.parquet(
        f"{output_dir}/manifest"
    )
    return new_layout


def _assign_files_to_shards(
    files: Sequence[ShardFile], capacities: Sequence[int], cost: CostFunction
) -> dict[ShardFile, _ShardAssignment]:
    """Solve the min-cost flow, then map each source's flows to consecutive byte ranges of its files.

    Old shards with identical costs, such as all shards being removed, form a single source node.
    """
    if not files:
        return {}
    shards, file_to_shard = np.unique(
        [file.shard for file in files], return_inverse=True
    )
    costs = cost(shards[:, None], np.arange(len(capacities))).astype(np.int64)
    costs, shard_to_source = np.unique(costs, axis=0, return_inverse=True)
    sources = shard_to_source[file_to_shard]
    supplies = np.zeros(len(costs), np.int64)
    np.add.at(supplies, sources, [file.size for file in files])
    total_bytes = int(supplies.sum())
    total_capacity = sum(capacities)
    demands = np.diff(
        [
            total_bytes * bound // total_capacity
            for bound in counts_to_bounds(capacities).tolist()
        ]
    )
    flows = solve_min_cost_flow(supplies, demands, costs)

    assignments, assigned_bytes = {}, Counter()
    for file, source in zip(files, sources):
        targets = np.flatnonzero(flows[source])
        targets = targets[np.argsort(costs[source, targets], kind="stable")]
        ends = np.cumsum(flows[source, targets]) - assigned_bytes[source]
        first = np.searchsorted(ends, 0, "right")
        last = np.searchsorted(ends, file.size)
        assignments[file] = _ShardAssignment(
            targets[first : last + 1].tolist(), ends[first:last]
        )
        assigned_bytes[source] += file.size
    return assignments


def _rewrite_files(
    spark: SparkSession,
    schema: StructType,
    assignments: dict[ShardFile, _ShardAssignment],
    block_size: float,
    output_dir: str,
) -> list[ShardFile]:
    """Rewrite the given files, partitioned by target shard, and return the new files."""
    split_rows = _find_split_rows(spark, schema, assignments, block_size)
    rows = _scan(
        spark,
        schema,
        list(assignments),
        takers=pa.array(
            [assignment.shards for assignment in assignments.values()],
            pa.list_(pa.int32()),
        ),
        cuts=pa.array(
            [split_rows.get(file, []) for file in assignments], pa.list_(pa.int64())
        ),
    )
    target_shard = get(
        "takers", F.size(F.filter("cuts", lambda split: split <= col("index")))
    )
    partition_col = unique_column_name(rows.select("row.*"), "shard")
    sharded_df = rows.select("row", target_shard.alias(partition_col)).select(
        "row.*", partition_col
    )
    sharded_df.write.partitionBy(partition_col).parquet(output_dir)
    return _collect_file_stats(
        spark.read.schema(sharded_df.schema).parquet(output_dir), col(partition_col)
    )


def _find_split_rows(
    spark: SparkSession,
    schema: StructType,
    assignments: dict[ShardFile, _ShardAssignment],
    block_size: float,
) -> dict[ShardFile, list[int]]:
    """For each file being split, return the index of the first row after each split point."""
    files = [file for file, assignment in assignments.items() if len(assignment.cuts)]
    strides = [max(1, int(file.rows * block_size / file.size)) for file in files]
    rows = _scan(
        spark,
        schema,
        files,
        file=pa.array(np.arange(len(files))),
        step=pa.array(strides, pa.int64()),
    )
    blocks = rows.groupBy("file", expr("index div step").alias("block"))
    sizes = blocks.agg(F.sum(row_size_bytes(col("row.text"))).alias("size")).toArrow()
    sizes = sizes.sort_by([("file", "ascending"), ("block", "ascending")])
    file_bounds = np.searchsorted(sizes["file"].to_numpy(), np.arange(1, len(files)))
    split_rows = {}
    for file, stride, block_sizes in zip(
        files, strides, np.split(sizes["size"].to_numpy(), file_bounds)
    ):
        midpoints = np.cumsum(block_sizes) - block_sizes / 2
        split_rows[file] = (
            np.searchsorted(midpoints, assignments[file].cuts) * stride
        ).tolist()
    return split_rows


def _collect_file_stats(df: DataFrame, shard: Column) -> list[ShardFile]:
    uri = df.metadataColumn("_metadata")["file_path"]
    rows = df.select(shard, uri, row_size_bytes(col("text"))).toDF(
        "shard", "uri", "size"
    )
    file_stats = rows.groupBy("shard", "uri").agg(count("*"), F.sum("size"))
    return sorted(ShardFile(*row) for row in file_stats.collect())


def _scan(
    spark: SparkSession,
    schema: StructType,
    files: Sequence[ShardFile],
    **file_columns: pa.Array,
) -> DataFrame:
    """Read each ``row`` struct with its in-file ``index`` and the file's ``shard`` and ``file_columns``."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.uri)) for file in files]
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    metadata = df.metadataColumn("_metadata")
    rows = df.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("index"),
    )
    manifest = _files_to_arrow(files)
    file_lookup = pa.table(
        {"uri": manifest["uri"], "shard": manifest["shard"]} | file_columns
    )
    joined_df = rows.join(
        broadcast_if_small(spark.createDataFrame(file_lookup)), "uri", "left"
    )
    error_message = concat(lit("The layout has another spelling of "), "uri")
    return joined_df.filter(isnull(assert_true(isnotnull("shard"), error_message)))


def _files_to_arrow(files: Sequence[ShardFile]) -> pa.Table:
    return pa.Table.from_pylist([file._asdict() for file in files], _FILE_SCHEMA)
