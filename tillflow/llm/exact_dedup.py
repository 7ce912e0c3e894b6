"""Skew-resistant exact deduplication, for corpora where one text may be a large share of the rows.

Duplicates are aggregated in three stages: within each Arrow batch, within each (digest, salt)
partition, and across the salts of a digest. The digest only co-locates candidates; every stage
compares full texts. Only hot digests are salted, so nearly all text is shuffled once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    first,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.distributed.joins import broadcast_if_small
from tillflow.llm.arrays import counts_to_bounds
from tillflow.llm.corpus import (
    KEY_TYPE,
    limit_arrow_batch_size,
    filter_kept_rows,
    to_keyed_texts,
    seniority,
    collapse_whitespace,
)
from tillflow.session import get_parallelism
from tillflow.workspace import spill

Digest = Callable[[Column], Column]

_HOT_DIGESTS_PER_TASK = 4
_SAMPLES_PER_HOT_DIGEST = 20


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest."""
    return sha2(content, 256)


def find_exact_duplicates(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Return ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

    Texts are compared after collapsing whitespace, and null is treated as empty. Exactly one row
    per group is marked ``kept``, even if that row is repeated: the one with the smallest id, nulls
    last. Hash collisions do not affect the groups, so any ``digest`` function is safe to use.
    """
    limit_arrow_batch_size(docs.sparkSession)
    normalized = to_keyed_texts(docs).select(
        "key", collapse_whitespace(col("text")).alias("content")
    )
    batch_groups = normalized.mapInArrow(
        _combine_batches, f"content string, members array<{KEY_TYPE}>"
    )
    batch_groups = batch_groups.withColumn("digest", digest(col("content")))
    merged = spill(
        _merge_salted_groups(batch_groups, _sample_hot_digests(docs, digest))
    )
    totals = broadcast_if_small(spill(_combine_salt_winners(merged)))
    groups = merged.join(totals, ["digest", "salt", "variant"], "left").select(
        "digest",
        coalesce("total_winner", "winner")["key"].alias("winner"),
        coalesce("total_size", "size").alias("group_size"),
        (col("leads") & coalesce("salt_leads", lit(True))).alias("leads"),
        posexplode(col("members")["key"]).alias("place", "key"),
    )
    return groups.select(
        "key",
        "key.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("leads") & (col("place") == 0)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group keys by content within each batch, so member lists are bounded by the batch size."""
    for batch in batches:
        encoded = batch["content"].dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        members = batch["key"].take(np.argsort(group_ids))
        member_lists = pa.ListArray.from_arrays(
            counts_to_bounds(np.bincount(group_ids)), members
        )
        yield pa.record_batch(
            [encoded.dictionary, member_lists], names=["content", "members"]
        )


def _sample_hot_digests(docs: DataFrame, digest: Digest) -> DataFrame:
    """Return the top repeated digests in a sample, with the number of ``salts`` for each.

    Sampling affects only load balancing. The salt count is capped at the task count, which bounds
    the number of rows per text in the final aggregation.
    """
    num_tasks = get_parallelism(docs.sparkSession)
    max_digests = _HOT_DIGESTS_PER_TASK * num_tasks
    fraction = min(1.0, max_digests * _SAMPLES_PER_HOT_DIGEST / max(docs.count(), 1))
    sample = docs.select("text").sample(fraction, seed=0)
    counts = sample.groupBy(
        digest(collapse_whitespace(col("text"))).alias("digest")
    ).count()
    hot_digests = (
        counts.filter(col("count") > 1)
        .orderBy(desc("count"), "digest")
        .limit(max_digests)
    )
    return spill(
        hot_digests.select("digest", least("count", lit(num_tasks)).alias("salts"))
    )


def _merge_salted_groups(batch_groups: DataFrame, hot_digests: DataFrame) -> DataFrame:
    """Add the ``winner`` and ``size`` per (digest, salt, content) to each batch-level group.

    ``variant`` numbers the distinct contents within a (digest, salt) partition. ``content`` is set
    to null except on winning rows that still need to be aggregated across salts.
    """
    first_member = col("members")[0]
    salted = (
        batch_groups.join(broadcast(hot_digests), "digest", "left")
        .withColumn("members", sort_array(transform("members", seniority)))
        .withColumn("salt", zeroifnull(pmod(xxhash64(first_member), col("salts"))))
    )
    variant = dense_rank().over(Window.partitionBy("digest", "salt").orderBy("content"))
    content_window = Window.partitionBy("digest", "salt", "content").orderBy(
        first_member
    )
    full_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = salted.withColumn("variant", variant).withColumns(
        {
            "leads": row_number().over(content_window) == 1,
            "winner": first(first_member).over(full_window),
            "size": F.sum(size("members")).over(full_window),
        }
    )
    needs_final_merge = col("leads") & isnotnull("salts")
    return merged.withColumn("content", when(needs_final_merge, col("content"))).drop(
        "salts"
    )


def _combine_salt_winners(merged: DataFrame) -> DataFrame:
    """Compute the overall winner and group size across salts, with one row per text and salt."""
    content_window = Window.partitionBy("digest", "content").orderBy("winner", "salt")
    full_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return merged.filter(isnotnull("content")).select(
        "digest",
        "salt",
        "variant",
        (row_number().over(content_window) == 1).alias("salt_leads"),
        first("winner").over(full_window).alias("total_winner"),
        F.sum("size").over(full_window).alias("total_size"),
    )
