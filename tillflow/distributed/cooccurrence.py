"""Exact top-k item co-occurrence counts for baskets of any size.

Only small baskets are exploded into pairs, with a bounded number per input row. Large baskets, such
as those from crawlers, are counted in tiles (pairs of blocks) that keep only each item's top
candidates, so their full set of pairs is never shuffled. Three observations prune most of that work:

* Items in the same set of large baskets are interchangeable there. They form an equivalence class
  (the ``kind`` column), and only the smallest few item IDs in a class can win a tie.
* Among candidates that share only one large basket, only its smallest few IDs can reach the top k.
* Two classes that share several large baskets share one that is not the first class's largest. That
  largest basket therefore never has to be scanned.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.distributed.ranking import top_k_per_group
from tillflow.functions.in_task import count_overlaps
from tillflow.session import get_parallelism
from tillflow.workspace import materialize

_SMALL_BASKET_SIZE = 1024
_SIGNATURE_LENGTH = 256
_BLOCK_HOLDINGS = 1_000_000


def top_cooccurring_items(
    items: DataFrame, k: int, pairs_per_row: int = 32
) -> DataFrame:
    """Return the ``k`` ``other`` items that share the most baskets with each ``item``.

    Ties go to the smallest ID. ``items`` must be materialized and have distinct ``(basket, item)``
    rows. The small-basket limit is chosen to generate at most ``pairs_per_row`` pairs per input row.
    """
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    size_limit = _find_small_basket_limit(basket_sizes, pairs_per_row)
    if size_limit is None:
        pair_counts = _count_pairs(items)
    else:
        large_baskets = materialize(
            basket_sizes.where(col("size") > size_limit).select("basket")
        )
        large_baskets = large_baskets.withColumn(
            "number", monotonically_increasing_id()
        )
        large_basket_items = materialize(
            skew_aware_lookup_join(items, large_baskets, ["basket"]).select(
                "number", "item"
            )
        )
        small_basket_items = skew_aware_lookup_join(
            items, large_baskets, ["basket"], "left_anti"
        )
        pair_counts = _add_large_baskets(
            materialize(_count_pairs(small_basket_items)), large_basket_items, k
        )
    return top_k_per_group(pair_counts, ["item"], k, desc("shared"), "other")


def _find_small_basket_limit(basket_sizes: DataFrame, pairs_per_row: int) -> int | None:
    """Return the largest basket size within the pair budget and size cap, or None if all fit."""
    size_bucket = least("size", lit(_SMALL_BASKET_SIZE + 1))
    row_counts_by_size = sorted(
        basket_sizes.groupBy(size_bucket).agg(F.sum("size")).collect()
    )
    pair_budget = pairs_per_row * sum(row_count for _, row_count in row_counts_by_size)
    for size, row_count in row_counts_by_size:
        pair_budget -= row_count * (size - 1)
        if pair_budget < 0 or size > _SMALL_BASKET_SIZE:
            return size - 1
    return None


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count the small baskets shared by each pair of items."""
    # The collect_list aggregation sorts by key, which is much faster with a numeric prefix.
    return (
        items.groupBy(xxhash64("basket"), "basket")
        .agg(collect_list("item").alias("items"))
        .select(explode("items").alias("item"), "items")
        .select("item", explode("items").alias("other"))
        .where(col("item") != col("other"))
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
    )


def _add_large_baskets(
    pair_counts: DataFrame, large_basket_items: DataFrame, k: int
) -> DataFrame:
    """Add large-basket counts to ``pair_counts``, plus the top pairs found only in large baskets."""
    item_classes = materialize(_assign_equivalence_classes(large_basket_items))
    representatives = item_classes.where(col("item") == col("kind"))
    basket_classes = materialize(
        skew_aware_lookup_join(large_basket_items, representatives, ["item"]).select(
            "number", "kind"
        )
    )
    pairs_with_item_class = skew_aware_lookup_join(pair_counts, item_classes, ["item"])
    pairs_with_classes = materialize(
        skew_aware_lookup_join(
            pairs_with_item_class,
            item_classes.toDF("other", "other_kind"),
            ["other"],
            costly=True,
        )
    )
    overlaps = materialize(
        _count_large_basket_overlaps(
            basket_classes, pairs_with_classes.select("kind", "other_kind"), k
        )
    )

    # Keep k + 1 candidates throughout, because self-pairs are filtered out at the end.
    smallest_items = top_k_per_group(item_classes, ["kind"], k + 1, "item")
    candidates_by_class = smallest_items.groupBy(col("kind").alias("other_kind")).agg(
        collect_list("item").alias("others")
    )
    top_classes = top_k_per_group(
        overlaps, ["kind"], k + 1, desc("overlap"), "other_kind"
    )
    candidates = skew_aware_lookup_join(
        top_classes, materialize(candidates_by_class), ["other_kind"], costly=True
    ).withColumn("other", explode("others"))
    top_candidates = (
        top_k_per_group(candidates, ["kind"], k + 1, desc("overlap"), "other")
        .groupBy("kind")
        .agg(collect_list(struct("other", "overlap")).alias("best"))
    )
    large_basket_pairs = skew_aware_lookup_join(
        item_classes, materialize(top_candidates), ["kind"]
    ).select("item", inline("best"))
    combined_counts = skew_aware_lookup_join(
        pairs_with_classes, overlaps, ["kind", "other_kind"]
    ).select("item", "other", col("shared") + col("overlap"))
    return (
        pair_counts.union(combined_counts)
        .union(large_basket_pairs.where(col("item") != col("other")))
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )


def _assign_equivalence_classes(large_basket_items: DataFrame) -> DataFrame:
    """Map each ``item`` to its class ID (``kind``): the smallest item with the same large baskets.

    An item whose basket list reaches the signature length limit gets a singleton class.
    """
    capped_baskets = top_k_per_group(
        large_basket_items, ["item"], _SIGNATURE_LENGTH, "number"
    )
    basket_ids = sort_array(collect_list("number"))
    singleton_key = when(count("*") == _SIGNATURE_LENGTH, col("item"))
    signature = struct(basket_ids.alias("numbers"), singleton_key.alias("apart")).alias(
        "signature"
    )
    item_signatures = materialize(capped_baskets.groupBy("item").agg(signature))
    class_ids = materialize(
        item_signatures.groupBy("signature").agg(F.min("item").alias("kind"))
    )
    return skew_aware_lookup_join(item_signatures, class_ids, ["signature"]).select(
        "item", "kind"
    )


def _count_large_basket_overlaps(
    basket_classes: DataFrame, requested_pairs: DataFrame, k: int
) -> DataFrame:
    """Count shared large baskets for ``requested_pairs`` and all top-k candidate class pairs.

    Classes are hash-partitioned into blocks of bounded size. Each tile compares two blocks and
    receives the basket slices for both, but only for baskets that have classes in both blocks.
    """
    num_blocks = (
        max(
            isqrt(get_parallelism(basket_classes.sparkSession)),
            basket_classes.count() // _BLOCK_HOLDINGS,
        )
        + 1
    )

    def block_id(class_col: str) -> Column:
        return pmod(xxhash64(class_col), lit(num_blocks))

    def assign_tile(row_block: str, column_block: str) -> Column:
        on_left = lit(row_block == "block").alias("on_left")
        return struct(
            col(row_block).alias("row"), col(column_block).alias("column"), on_left
        )

    block_assignments = basket_classes.withColumn("block", block_id("kind"))
    blocks_by_basket = materialize(
        block_assignments.groupBy("number").agg(collect_set("block").alias("blocks"))
    )
    basket_slices = materialize(
        block_assignments.groupBy("number", "block").agg(
            collect_list("kind").alias("kinds")
        )
    )
    tiled_slices = (
        skew_aware_lookup_join(basket_slices, blocks_by_basket, ["number"])
        .withColumn("facing", explode("blocks"))
        .select(
            "*",
            inline(
                array(assign_tile("block", "facing"), assign_tile("facing", "block"))
            ),
        )
        .drop("block", "blocks", "facing")
    )
    tile_keys = {"row": block_id("kind"), "column": block_id("other_kind")}
    tiled_pairs = requested_pairs.distinct().withColumns(tile_keys)
    num_partitions = get_parallelism(basket_classes.sparkSession)
    grouped_slices, grouped_pairs = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (tiled_slices, tiled_pairs)
    )
    return grouped_slices.cogroup(grouped_pairs).applyInPandas(
        lambda slices_pdf, pairs_pdf: count_overlaps(slices_pdf, pairs_pdf, k + 1),
        "kind long, other_kind long, overlap long",
    )
