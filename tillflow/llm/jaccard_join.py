"""Exact Jaccard self-join on word shingles with a pigeonhole filter (Deng, Li, Wen and Feng, 2015).

Each size band partitions the shingle universe into segments. If two sets differ in at most ``H``
shingles, and one of them allocates ``H + 1`` units across its segments, at most two each, then in
some segment they differ by fewer shingles than the units allocated to it. One unit therefore
requires an identical subset, and two require a subset within one deletion.

1. Deduplicate identical sets, and prune any set with ``H + 1`` subsets that no other set shares.
2. Build an inverted index of the remaining sets' subsets and one-deletion neighbourhoods. Each set
   allocates its units to the shortest posting lists, which avoids matching on boilerplate.
3. Group posting lists that share a pivot (their most central set) into a *cell*. Each text is
   shuffled once per cell instead of once per candidate pair.
4. Verify cells exactly, in tiles of bounded size. When computing groups, each tile returns a
   spanning forest, and sets that are already connected are not compared again.

Words are compared after ASCII lowercasing. A text with too few words becomes a single shingle. A
null or blank text has no shingles and matches nothing.
"""

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.distributed.graph import connected_components
from tillflow.distributed.joins import broadcast_if_small
from tillflow.llm.corpus import (
    KEY_TYPE,
    Fields,
    filter_kept_rows,
    to_keyed_texts,
    map_texts,
    seniority,
)
from tillflow.llm.shingles import (
    ShingleSets,
    SimilarityConfig,
    find_exact_jaccard_pairs,
    label_connected_components,
)
from tillflow.workspace import spill

# Shorter texts count as this size, which bounds a tile's row count as well as its bytes.
_MIN_TEXT_BYTES = 4096


class JaccardJoin:
    """A similarity self-join that builds candidates eagerly and verifies pairs or groups on demand.

    Each tile holds two blocks of about ``block_bytes`` of text. Block size does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_bytes: int = 2**21,
    ):
        self._similarity = similarity
        self._block_bytes = block_bytes
        texts = to_keyed_texts(docs)
        claims_type = "array<struct<claim: long, needed: long>>"
        schema = f"key {KEY_TYPE}, digest binary, n_shingles long, claims {claims_type}"
        self._members = spill(self._map_sets(texts, _summarize_sets, schema))
        sets = self._members.filter("n_shingles > 0").groupBy("digest", "claims")
        sets = sets.agg(F.min(seniority(col("key"))).alias("first"))
        self._sets = spill(sets.withColumn("vertex", monotonically_increasing_id()))
        candidates = texts.join(
            broadcast_if_small(spill(self._unsettled(texts))), "key"
        )
        self._suspects = spill(
            candidates.select("vertex", "text").dropDuplicates(["vertex"])
        )
        self._cells = spill(_cells(spill(_allocate_segments(self._index()))))

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id`` for each input row.

        ``set_id`` is the smallest id among documents with the same shingle set.
        """
        return self._led_by(self._sets).select(
            "key.doc_id", "n_shingles", col("leader.doc_id").alias("set_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``set_id``, ``other_id`` and ``jaccard``.

        Within each pair, ``set_id`` sorts first.
        """
        representatives = self._sets.select("vertex", "first")
        keyed_edges = spill(self._links.join(representatives.toDF("a", "one"), "a"))
        return keyed_edges.join(representatives.toDF("b", "other"), "b").select(
            least("one", "other")["key"]["doc_id"].alias("set_id"),
            greatest("one", "other")["key"]["doc_id"].alias("other_id"),
            "jaccard",
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other similar rows, for each input row.

        Exact duplicates and repeated rows are counted without being expanded into pairs.
        """
        sets = spill(self._sets.join(self._members.groupBy("digest").count(), "digest"))
        edges = self._links.select("a", "b")
        symmetric_edges = edges.union(edges.select("b", "a")).toDF("vertex", "other")
        weighted_edges = symmetric_edges.join(
            sets.select(col("vertex").alias("other"), "count"), "other"
        )
        neighbour_counts = weighted_edges.groupBy("vertex").agg(
            F.sum("count").alias("others")
        )
        total = (col("count") - 1 + zeroifnull("others")).alias("total")
        totals = spill(
            sets.join(neighbour_counts, "vertex", "left").select("digest", total)
        )
        members = self._members.join(totals, "digest", "left")
        return members.select("key.doc_id", zeroifnull("total").alias("n_links"))

    def groups(self) -> DataFrame:
        """Return ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

        ``component_id`` is the smallest id in the connected component, nulls last, and that
        document is marked ``kept``. Repeated rows get identical results.
        """
        labelled = spill(
            self._sets.select("vertex", "first").join(self._components(), "vertex")
        )
        min_keys = spill(
            labelled.groupBy("component").agg(F.min("first").alias("least"))
        )
        connected = labelled.drop("first").join(min_keys, "component")
        sets = self._sets.join(connected, "vertex", "left")
        representatives = spill(
            sets.select("digest", coalesce("least", "first").alias("first"))
        )
        return self._led_by(representatives).select(
            "key",
            "key.doc_id",
            "n_shingles",
            col("leader.doc_id").alias("component_id"),
            (col("key") == col("leader")).alias("kept"),
        )

    @cached_property
    def _links(self) -> DataFrame:
        """All edges of the similarity graph, verified on first access and cached."""
        tiles = self._tiles(self._cells, (col("probes"), lit(True))).select(
            "tile", "vertex"
        )
        return spill(
            self._verify(
                tiles, _find_similar_pairs, "a long, b long, jaccard double"
            ).distinct()
        )

    def _led_by(self, sets: DataFrame) -> DataFrame:
        members = self._members.join(sets.select("digest", "first"), "digest", "left")
        return members.withColumn("leader", coalesce("first.key", "key"))

    def _map_sets(
        self,
        texts: DataFrame,
        step: Callable[[pa.RecordBatch, ShingleSets], Fields],
        schema: str,
    ) -> DataFrame:
        build_sets = partial(ShingleSets, similarity=self._similarity)
        return map_texts(
            texts, lambda rows: step(rows, build_sets(rows["text"])), schema
        )

    def _unsettled(self, texts: DataFrame) -> DataFrame:
        """Return candidate sets: those with too few unique subsets in some band to be pruned."""
        schema = "signature long, claim long"
        subsets = self._map_sets(texts.select("text"), _claimed_subsets, schema)
        claim_ranges = subsets.groupBy("signature").agg(
            F.min("claim").alias("claim"), F.max("claim").alias("last")
        )
        unique_counts = (
            claim_ranges.filter(col("claim") == col("last")).groupBy("claim").count()
        )
        claims = self._sets.select("first.key", "vertex", inline("claims"))
        candidates = claims.join(unique_counts, "claim", "left").filter(
            zeroifnull("count") < col("needed")
        )
        return candidates.select("key", "vertex").distinct()

    def _index(self) -> DataFrame:
        """Index the candidates' subsets (marked ``whole``) and deletions that match any subset."""
        entry_schema = "vertex long, band int, segment int, signature long"
        subsets = spill(
            self._map_sets(
                self._suspects,
                _subset_signatures,
                f"{entry_schema}, needed int, bytes int",
            )
        )
        signatures = spill(subsets.select("signature").distinct())
        deletions = self._map_sets(self._suspects, _deletion_signatures, entry_schema)
        matched = spill(deletions.join(signatures, "signature", "left_semi"))
        entries = subsets.unionByName(matched, allowMissingColumns=True)
        return entries.withColumn("whole", isnotnull("needed"))

    def _components(self) -> DataFrame:
        """Compute the connected components of the similarity graph in up to two passes.

        The first pass compares each block of a cell with itself and the pivot. Most cells fit in
        one block and need nothing more. For large cells it uses only the probing members, which
        usually connects most of them. The second pass compares members that are still disconnected.
        """
        is_pivot = col("vertex") == col("cell")
        is_probe = col("probes")
        cell_sizes = self._cells.groupBy("cell").agg(
            self._blocks(~is_pivot).alias("blocks")
        )
        large_cells = spill(cell_sizes.filter(col("blocks") > 1))
        first_pass = self._cells.join(large_cells, "cell", "left")
        first_pass = first_pass.filter(isnull("blocks") | is_probe | is_pivot)
        singletons = spill(first_pass.withColumn("component", col("vertex")))
        components = self._connect(self._tiles(singletons, (is_pivot, ~is_pivot)))
        if large_cells.isEmpty():
            return components

        # Cells with connected pivots overlap heavily, so merge them under their component id.
        cell_mapping = spill(
            _with_component(large_cells, "cell", components).withColumnRenamed(
                "component", "main"
            )
        )
        members = self._cells.join(cell_mapping, "cell").groupBy(
            "main", "vertex", "bytes"
        )
        members = members.agg(F.max("probes").alias("probes")).withColumnRenamed(
            "main", "cell"
        )
        members = spill(_with_component(members, "vertex", components))
        is_disconnected = col("component") != col("cell")
        comparisons = (is_disconnected & is_probe, lit(True)), (
            is_disconnected & ~is_probe,
            ~is_disconnected & is_probe,
        )
        merged = self._connect(self._tiles(members, *comparisons))
        initial_labels = components.union(
            members.select("vertex", "component")
        ).distinct()
        return _with_component(
            spill(initial_labels.toDF("vertex", "part")), "part", merged
        ).drop("part")

    def _blocks(self, predicate: Column) -> Column:
        effective_bytes = when(predicate, greatest("bytes", lit(_MIN_TEXT_BYTES)))
        return least(
            ceil(F.sum(effective_bytes) / self._block_bytes), count_if(predicate)
        )

    def _tiles(
        self, members: DataFrame, *comparisons: tuple[Column, Column]
    ) -> DataFrame:
        """Assign members to tiles so that every left-right pair within a cell shares a tile.

        Each comparison is a pair of predicates that select its left and right members.
        """
        roles = [
            when(
                predicate,
                struct(lit(index).alias("meeting"), lit(on_left).alias("on_left")),
            )
            for index, predicates in enumerate(comparisons)
            for predicate, on_left in zip(predicates, (True, False))
        ]
        assignments = members.select("*", inline(array_compact(array(roles))))
        on_left = col("on_left")
        grids = assignments.groupBy("cell", "meeting").agg(
            self._blocks(on_left).alias("rows"), self._blocks(~on_left).alias("columns")
        )
        grids = spill(grids.filter((col("rows") > 0) & (col("columns") > 0)))

        def explode_block_ids(count_col: str, is_own_side: Column) -> Column:
            own_block = array(pmod(xxhash64("vertex"), col(count_col)))
            all_blocks = sequence(lit(0), col(count_col) - 1)
            return explode(when(is_own_side, own_block).otherwise(all_blocks))

        replicated = (
            assignments.join(grids, ["cell", "meeting"])
            .withColumn("row", explode_block_ids("rows", on_left))
            .withColumn("column", explode_block_ids("columns", ~on_left))
        )
        return replicated.withColumn(
            "tile", concat_ws("/", "cell", "meeting", "row", "column")
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        """Merge the members' current components using the edges found within each tile."""
        assignments = tiles.select("tile", "vertex", "component")
        edges = self._verify(assignments, _build_spanning_forest, "a long, b long")
        return connected_components(edges.distinct())

    def _verify(
        self,
        tiles: DataFrame,
        find_edges: Callable[[SimilarityConfig, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        verify = partial(find_edges, self._similarity)
        texts_by_tile = tiles.join(self._suspects, "vertex").groupBy("tile")
        return texts_by_tile.applyInArrow(
            lambda tile: verify(_deduplicate_sets(tile)), schema
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per near-duplicate group: the one with the lowest id, even if repeated."""
    return filter_kept_rows(docs, JaccardJoin(docs, similarity).groups())


def _with_component(rows: DataFrame, vertex: str, components: DataFrame) -> DataFrame:
    """Add ``component`` for the given vertex column. Isolated vertices use their own id."""
    joined = rows.join(components.toDF(vertex, "component"), vertex, "left")
    return joined.withColumn("component", coalesce("component", vertex))


def _allocate_segments(entries: DataFrame) -> DataFrame:
    """Allocate each set's ``units`` to its cheapest segments and return their shared index entries.

    The cost of a segment's first unit is the length of its exact-match posting list, and the cost
    of the second is the total length of all lists in its neighbourhood. Every set allocates in the
    same cost order. Given two similar sets, the one with the lower cost cutoff therefore finds the
    other in a segment that both selected, so all other segments can be pruned.
    """
    posting_counts = entries.groupBy("signature").agg(
        count_if("whole").alias("equal"), count("*").alias("near")
    )
    with_counts = entries.join(
        spill(posting_counts.filter(col("near") > 1)), "signature", "left"
    )
    is_full_subset = col("whole")
    exact_count, near_count = (coalesce(name, lit(1)) for name in ("equal", "near"))
    first_unit_cost = F.sum(when(is_full_subset, exact_count))
    second_unit_cost = F.sum(when(is_full_subset, near_count).otherwise(exact_count))
    segments = with_counts.repartition("vertex", "band").groupBy(
        "vertex", "band", "segment"
    )
    segments = segments.agg(
        array(first_unit_cost, second_unit_cost).alias("costs"),
        collect_list(when(near_count > 1, struct("signature", "whole"))).alias(
            "shared"
        ),
        F.max("needed").alias("needed"),
        F.max("bytes").alias("bytes"),
    )
    unit_costs = segments.select("*", posexplode("costs").alias("extra", "cost"))
    cost_window = Window.partitionBy("vertex", "band").orderBy(
        "cost", "segment", "extra"
    )
    full_window = cost_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    centrality = avg(log(col("costs")[0])).over(full_window)
    ranked = unit_costs.withColumns(
        {"rank": row_number().over(cost_window), "centrality": centrality}
    )
    return ranked.filter(col("rank") <= col("needed")).select(
        "vertex",
        "bytes",
        "centrality",
        (col("extra") + 1).alias("units"),
        inline("shared"),
    )


def _cells(chosen: DataFrame) -> DataFrame:
    """Group posting lists by pivot, returning one row per ``cell`` and ``vertex``.

    At least one member of every candidate pair has ``probes`` set.
    """
    is_full_subset = col("whole")
    allows_deletion = col("units") == 2
    subset_vertex = when(is_full_subset, col("vertex"))
    posting_lists = chosen.groupBy("signature").agg(
        F.max(struct("centrality", "vertex"))["vertex"].alias("cell"),
        bool_or(is_full_subset & allows_deletion).alias("with_deletions"),
        (F.min(subset_vertex) < F.max(subset_vertex)).alias("equal"),
        (
            bool_or(is_full_subset)
            & bool_or(~is_full_subset)
            & bool_or(allows_deletion)
        ).alias("near"),
    )
    matched_lists = spill(posting_lists.filter(col("equal") | col("near")))
    is_member = (
        is_full_subset
        | allows_deletion
        | col("with_deletions")
        | (col("vertex") == col("cell"))
    )
    members = chosen.join(matched_lists, "signature").filter(is_member)
    return members.groupBy("cell", "vertex", "bytes").agg(
        F.max("whole").alias("probes")
    )


def _summarize_sets(rows: pa.RecordBatch, sets: ShingleSets) -> Fields:
    digests = sets.digests()
    claims = sets.claim_ids(digests).view(np.int64), sets.needed
    claims = pa.StructArray.from_arrays(claims, ["claim", "needed"])
    return (
        rows["key"],
        digests,
        sets.sizes,
        pa.ListArray.from_arrays(sets.claim_bounds, claims),
    )


def _claimed_subsets(_: pa.RecordBatch, sets: ShingleSets) -> Fields:
    return sets.subsets(), sets.claim_ids(sets.digests())[sets.segment_claim]


def _subset_signatures(rows: pa.RecordBatch, sets: ShingleSets) -> Fields:
    claim_indices = sets.segment_claim
    text_bytes = pc.binary_length(rows["text"]).take(sets.claim_set[claim_indices])
    return (
        *_segment_keys(rows, sets, slice(None)),
        sets.subsets(),
        sets.needed[claim_indices],
        text_bytes,
    )


def _deletion_signatures(rows: pa.RecordBatch, sets: ShingleSets) -> Fields:
    segments, signatures = sets.deletions()
    return *_segment_keys(rows, sets, segments), signatures


def _segment_keys(
    rows: pa.RecordBatch, sets: ShingleSets, segments: np.ndarray | slice
) -> Fields:
    claim_indices = sets.segment_claim[segments]
    vertices = rows["vertex"].take(sets.claim_set[claim_indices])
    return vertices, sets.band[claim_indices], sets.segment_number[segments]


def _deduplicate_sets(tile: pa.Table) -> pa.Table:
    return tile.take(np.unique(tile["vertex"].to_numpy(), return_index=True)[1])


def _find_similar_pairs(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    a, b, jaccard = find_exact_jaccard_pairs(tile["text"].combine_chunks(), similarity)
    return pa.table(
        {"a": tile["vertex"].take(a), "b": tile["vertex"].take(b), "jaccard": jaccard}
    )


def _build_spanning_forest(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a spanning forest over the components connected by the tile's edges."""
    a, b, _ = find_exact_jaccard_pairs(tile["text"].combine_chunks(), similarity)
    component_ids, inverse = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = component_ids[
        label_connected_components(inverse[a], inverse[b], len(component_ids))
    ]
    return pa.table(
        {"a": roots[roots < component_ids], "b": component_ids[roots < component_ids]}
    )
