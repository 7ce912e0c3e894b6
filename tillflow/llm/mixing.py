"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its shuffled documents once per allowed epoch. A document's virtual finish time
is ``cumulative words in its queue / weight``. Sorting by that time interleaves the sources in their
target proportions, so the mix is the longest prefix within the budget. When a source is exhausted,
its share is redistributed to the others.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    format_string,
    get,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.llm.corpus import document_key, word_count
from tillflow.session import get_parallelism
from tillflow.workspace import spill


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = docs.select("source").distinct().withColumn("size", lit(0))
    indexed_sources = _with_global_position(spill(sources), [_source_key()])
    weights = lit([float(weight) for weight in cycle])
    weight = get(weights, (col("position") % len(cycle)).cast("int"))
    return indexed_sources.select("source", weight.alias("weight"))


def schedule_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per input row and ``epoch``, with its ``position`` and an ``in_mix`` flag.

    ``weights`` maps each ``source`` to a ``weight``. ``budget`` is in words and defaults to the
    corpus word count. The other columns are ``ticket`` (a unique id per input row), ``key``,
    ``source``, ``size`` (word count), ``source_size``, and ``target``, the number of words the
    source would be allocated if documents could be split anywhere.

    Null is treated as a regular source. Documents without words and sources without a positive
    weight are never in the mix. Duplicate rows are queued separately. Ties in finish time are
    broken by source order, so the result depends on ``seed`` but not on the partitioning.
    """
    if epochs < 1:
        raise ValueError("epochs must be at least 1")
    size = word_count(col("text")).alias("size")
    doc_sizes = spill(docs.select(document_key().alias("key"), "source", size))
    queued = _with_global_position(
        doc_sizes, [_source_key(), xxhash64(lit(seed), "key"), col("key")]
    )
    queued = queued.withColumn("queue", _source_key()).withColumnRenamed(
        "position", "ticket"
    )
    source_stats = _compute_source_stats(queued, weights)
    if budget is None:
        [(budget,)] = source_stats.agg(zeroifnull(F.sum("source_size"))).collect()

    weight = col("weight")
    capacity = col("source_size") * epochs
    target = least(
        capacity.cast("double"),
        weight * _find_cutoff_time(source_stats, capacity, budget),
    )
    cumulative_words = (
        col("epoch") * col("source_size") + col("through") - col("queue_start")
    )
    doc_epochs = (
        skew_aware_lookup_join(
            queued, source_stats.withColumn("target", target), ["queue"]
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn(
            "finish", coalesce(try_divide(cumulative_words, weight), lit(math.inf))
        )
        .select(
            "ticket",
            "key",
            "source",
            "size",
            "source_size",
            "target",
            "epoch",
            "finish",
        )
    )
    schedule = _with_global_position(
        doc_epochs, [col("finish"), col("ticket"), col("epoch")]
    )
    in_mix = (col("through") <= budget) & (col("size") > 0) & (col("finish") < math.inf)
    return schedule.withColumn("in_mix", in_mix).drop("through")


def count_sampled_words(schedule: DataFrame) -> DataFrame:
    """Count each input row's ``copies`` in the mix and its total sampled words (``taken``)."""
    grouped = schedule.groupBy(
        "ticket", "key", "source", "size", "source_size", "target"
    )
    counts = grouped.agg(count_if("in_mix").alias("copies"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return counts.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def build_mixed_corpus(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the sampled rows of ``docs``, including repeats, partitioned and sorted by position.

    Rows with the same id, text and source are deduplicated to an arbitrary one before the join.
    """
    sampled = schedule.filter("in_mix").select(_entry(col("key")), "position")
    [(max_position,)] = sampled.agg(zeroifnull(F.max("position"))).collect()
    unique_docs = docs.select(
        _entry(document_key()), struct("*").alias("row")
    ).dropDuplicates(["entry"])
    n_partitions = get_parallelism(docs.sparkSession)
    partition_id = floor(col("position") / (max_position // n_partitions + 1)).cast(
        "int"
    )
    mixed = sampled.join(unique_docs.hint("merge"), "entry").repartitionById(
        n_partitions, partition_id
    )
    return mixed.sortWithinPartitions("position").select("row.*")


def _entry(key: Column) -> Column:
    """Build a string join key from the document key and source.

    Joining on a struct would add a cast and shuffle the rows again.
    """
    parts = key["text_hash"], key["doc_id"], _source_key()
    return format_string("%s/%s/%s", *parts).alias("entry")


def _source_key() -> Column:
    """Return a non-null source key that sorts the null source last."""
    return coalesce(concat(lit("+"), "source"), lit("-"))


def _compute_source_stats(queued: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each source's size, starting word offset and weight. Duplicate weights are summed."""
    sizes = queued.groupBy("queue").agg(
        F.sum("size").alias("source_size"),
        F.min(col("through") - col("size")).alias("queue_start"),
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_key().alias("queue")).agg(
        F.sum("weight").alias("weight")
    )
    weight = zeroifnull("weight").cast("double")
    return spill(
        sizes.join(source_weights, "queue", "left").withColumn("weight", weight)
    )


def _find_cutoff_time(source_stats: DataFrame, capacity: Column, budget: int) -> float:
    """Find the virtual time at which the budget is reached or all sources are exhausted.

    Each iteration redistributes the shortfall of exhausted sources among the remaining ones.
    """
    cutoff = 0.0
    while True:
        is_active = capacity > col("weight") * cutoff
        [(exhausted_words, active_weight)] = source_stats.agg(
            F.sum(when(~is_active, capacity)), F.sum(when(is_active, col("weight")))
        ).collect()
        next_cutoff = (
            (budget - (exhausted_words or 0)) / active_weight
            if active_weight
            else cutoff
        )
        if next_cutoff <= cutoff:
            return cutoff
        cutoff = next_cutoff


def _with_global_position(df: DataFrame, sort_keys: Sequence[Column]) -> DataFrame:
    """Range-sort rows and add a zero-based ``position`` and cumulative ``size`` (``through``).

    Running totals are computed per partition and materialised, which keeps the range boundaries
    stable even if an executor is lost. Only one pair of totals per partition is collected.
    """
    spark = df.sparkSession
    sorted_rows = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    placeholder = lit(0).cast("long")
    sorted_rows = sorted_rows.withColumns(
        {"position": placeholder, "through": placeholder}
    )
    indexed_rows = sorted_rows.mapInArrow(_add_running_totals, sorted_rows.schema)
    indexed_rows = spill(indexed_rows.withColumn("range", spark_partition_id()))
    totals = indexed_rows.groupBy("range").agg(count("*"), F.sum("size")).collect()
    prev_totals = np.zeros(
        (2, max((row["range"] for row in totals), default=0) + 2), np.int64
    )
    for partition_id, *partition_totals in totals:
        prev_totals[:, partition_id + 1] = partition_totals
    offsets = spark.createDataFrame(
        pa.table(
            [np.arange(prev_totals.shape[1]), *prev_totals.cumsum(axis=1)],
            ["range", "rows", "words"],
        )
    )
    global_columns = {
        "position": col("position") + col("rows"),
        "through": col("through") + col("words"),
    }
    joined = indexed_rows.join(broadcast(offsets), "range")
    return joined.withColumns(global_columns).drop(*offsets.columns)


def _add_running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill the last two columns with the partition-local row index and inclusive running size."""
    row_offset = word_offset = 0
    for batch in batches:
        sizes = batch["size"].to_numpy().astype(np.int64)
        running_totals = row_offset + np.arange(len(sizes)), word_offset + np.cumsum(
            sizes
        )
        yield pa.record_batch(
            [*batch.columns[:-2], *running_totals], schema=batch.schema
        )
        row_offset = row_offset + len(sizes)
        word_offset = word_offset + sizes.sum()
