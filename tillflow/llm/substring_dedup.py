"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each window of ``width`` words is an edge from the node of its first ``width - 1`` words to the node
of its last, so a document is a walk. A *junction* is a node visited by multiple documents where
walks branch, merge, start or end. A path between two junctions does not branch, so all its edges
occur in the same documents and one row can represent it (Minkin, Pham and Medvedev, 2017).

1. Group nodes into bundles by minimiser. A bundle that every document traverses identically has
   no junction, which prunes most of the graph at a cost of about one row per 16 words.
2. Group the nodes of the remaining bundles to find the junctions.
3. Join the junctions to the walks to split the walks into compacted paths.
4. Join each path to its source (its earliest occurrence) and compare the SHA-256 of the words at
   both positions, so a 64-bit hash collision can never remove unique text.

All grouping uses min and max aggregates, so a passage in every document costs one row per task.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    isnotnull,
    lag,
    lead,
    sort_array,
    struct,
    when,
)

from tillflow.distributed.joins import broadcast_if_small
from tillflow.llm.arrays import (
    counts_to_bounds,
    chain,
    coverage_mask,
    splitmix64,
    group_indices,
    concat_ranges,
    sliding_reduce,
    sum_by_group,
)
from tillflow.llm.corpus import (
    KEY_TYPE,
    Fields,
    to_keyed_rows,
    to_keyed_texts,
    map_texts,
    make_text_udf,
    unpack_rows,
)
from tillflow.llm.texts import TextBatch, build_binary_column, flatten_lists
from tillflow.workspace import spill

_NODE_VISIT_SCHEMA = f"key {KEY_TYPE}, place int, node long, turn long"
_PATH_SCHEMA = f"key {KEY_TYPE}, start int, end int, first_node long, second_node long, digest binary"


def find_repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Find spans of at least ``width`` words that also occur in a document with a smaller id.

    Returns ``key``, ``doc_id``, the zero-based word range ``[start, end)``, and the ``source_id``
    and ``source_start`` of the earlier occurrence. Spans overlap where repeats do, and their union
    is exactly the repeated windows. Duplicate input rows produce duplicate spans.
    """
    if width < 2:
        raise ValueError("width must be at least 2")

    def map_walks(
        texts: DataFrame, extract: Callable[[_GraphWalks], Fields], schema: str
    ) -> DataFrame:
        return spill(
            map_texts(texts, lambda batch: extract(_GraphWalks(batch, width)), schema)
        )

    texts = to_keyed_texts(docs.filter(isnotnull("doc_id")))
    candidates = spill(
        texts.join(
            _find_branch_positions(
                map_walks(texts, _GraphWalks.bundle_visits, _NODE_VISIT_SCHEMA)
            ),
            "key",
        )
    )
    junctions = _find_branch_positions(
        map_walks(candidates, _GraphWalks.node_visits, _NODE_VISIT_SCHEMA)
    )
    paths = map_walks(
        candidates.drop("places").join(junctions, "key"),
        _GraphWalks.paths,
        _PATH_SCHEMA,
    )

    first_edge_keys = ["first_node", "second_node"]
    sources = paths.groupBy(first_edge_keys).agg(
        F.min(struct("key.doc_id", "start", "digest")).alias("source"),
        F.max("key.doc_id").alias("latest"),
    )
    repeated_sources = spill(sources.filter(col("source.doc_id") < col("latest")))
    later_paths = paths.join(repeated_sources, first_edge_keys).filter(
        col("key.doc_id") > col("source.doc_id")
    )
    return later_paths.filter(col("digest") == col("source.digest")).select(
        "key",
        "key.doc_id",
        "start",
        "end",
        col("source.doc_id").alias("source_id"),
        col("source.start").alias("source_start"),
    )


def remove_repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a smaller id.

    Adds ``n_words`` and ``n_removed``. Windows are matched against the original input using exact
    word comparison. Words are removed with their trailing whitespace; other text and nulls are
    preserved. Repeats within a document or between rows with the same id are kept. Rows with a
    null id are neither modified nor used as a source.
    """
    span_window = Window.partitionBy("key").orderBy("start")
    merges_with_previous = col("start") <= lag("end").over(span_window)
    merges_with_next = lead("start").over(span_window) <= col("end")
    endpoints = find_repeated_spans(docs, width).select(
        "key",
        when(merges_with_previous, None).otherwise(col("start")).alias("start"),
        when(merges_with_next, None).otherwise(col("end")).alias("end"),
    )
    cuts = sort_array(concat(collect_list("start"), collect_list("end")))
    merged_spans = spill(endpoints.groupBy("key").agg(cuts.alias("cuts")))
    remove_spans_udf = make_text_udf(
        _remove_word_spans, "text string, n_words long, n_removed long"
    )
    rows = to_keyed_rows(docs).join(broadcast_if_small(merged_spans), "key", "left")
    return unpack_rows(rows, remove_spans_udf("row.text", "cuts"))


def _find_branch_positions(visits: DataFrame) -> DataFrame:
    """Return each document's positions (``places``) at branching nodes shared across documents."""
    nodes = visits.groupBy("node").agg(
        (F.min("key.doc_id") < F.max("key.doc_id")).alias("repeated"),
        (F.min("turn") < F.max("turn")).alias("branching"),
    )
    junctions = spill(nodes.filter(col("repeated") & col("branching")).select("node"))
    junction_visits = visits.join(broadcast_if_small(junctions), "node", "left_semi")
    positions = sort_array(collect_set("place")).alias("places")
    return broadcast_if_small(spill(junction_visits.groupBy("key").agg(positions)))


class _GraphWalks:
    """De Bruijn graph walks for a batch of documents.

    Each step has a node and a *turn*, which is a hash of its predecessor and successor.
    """

    def __init__(self, batch: pa.RecordBatch, width: int):
        self._batch, self._node_words = batch, width - 1
        self._texts = TextBatch(batch["text"])
        self._nodes, self._first_words, self._bounds = self._texts.windows(
            self._node_words
        )
        self._walk = group_indices(self._bounds)
        self._place = concat_ranges(0, np.diff(self._bounds))
        # Use the hashed doc id as a sentinel at both ends, so shared endpoints always branch.
        sentinels = splitmix64(batch["key"].field("doc_id").to_numpy())[self._walk]
        predecessors = np.where(self._place == 0, sentinels, np.roll(self._nodes, 1))
        successors = np.where(
            np.roll(self._place, -1) == 0, sentinels, np.roll(self._nodes, -1)
        )
        self._turns = chain(predecessors, successors)

    def bundle_visits(self) -> Fields:
        """Return one row per run of steps sharing a minimiser, with a hash of all their turns."""
        minimisers, bounds = self._bundles()
        turns = chain(self._turns, concat_ranges(0, np.diff(bounds)).view(np.uint64))
        return *self._coordinates(bounds[:-1]), minimisers, sum_by_group(turns, bounds)

    def node_visits(self) -> Fields:
        """Return one row per step of the runs that start at the batch's ``places``."""
        _, bounds = self._bundles()
        starts = self._listed_steps()
        steps = concat_ranges(
            starts, bounds[np.searchsorted(bounds, starts, "right")] - starts
        )
        return *self._coordinates(steps), self._nodes[steps], self._turns[steps]

    def paths(self) -> Fields:
        """Return one row per compacted path between consecutive ``places`` of a document."""
        junction_steps = self._listed_steps()
        same_walk = self._walk[junction_steps[:-1]] == self._walk[junction_steps[1:]]
        first_steps = junction_steps[:-1][same_walk]
        last_steps = junction_steps[1:][same_walk]
        data = self._texts.data.tobytes()
        byte_starts = self._texts.word_starts[self._first_words[first_steps]]
        byte_ends = self._texts.word_ends[
            self._first_words[last_steps] + self._node_words - 1
        ]
        digests = [
            hashlib.sha256(b" ".join(data[start:end].split())).digest()
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
        end_positions = self._place[last_steps] + self._node_words
        first_edge = self._nodes[first_steps], self._nodes[first_steps + 1]
        return (
            *self._coordinates(first_steps),
            end_positions,
            *first_edge,
            pa.array(digests, pa.binary()),
        )

    def _bundles(self) -> tuple[np.ndarray, np.ndarray]:
        ngram_size = max(self._node_words // 3, 1)
        ngram_hashes = sliding_reduce(self._texts.word_hashes, ngram_size)
        minimisers = sliding_reduce(
            ngram_hashes, self._node_words - ngram_size + 1, np.minimum
        )[self._first_words]
        starts = np.flatnonzero(
            (self._place == 0) | (minimisers != np.roll(minimisers, 1))
        )
        return minimisers[starts], np.append(starts, len(minimisers))

    def _listed_steps(self) -> np.ndarray:
        positions, bounds = flatten_lists(self._batch["places"])
        return self._bounds[group_indices(bounds)] + positions.to_numpy()

    def _coordinates(self, steps: np.ndarray) -> Fields:
        return self._batch["key"].take(self._walk[steps]), self._place[steps]


def _remove_word_spans(column: pa.Array, cuts: pa.Array) -> Fields:
    """Remove the word spans given as alternating start and end positions in ``cuts``."""
    texts = TextBatch(column)
    positions, bounds = flatten_lists(cuts)
    text_indices = group_indices(bounds // 2)
    span_starts, span_ends = (
        positions.to_numpy().reshape(-1, 2) + texts.word_bounds[text_indices, None]
    ).T
    next_word_starts = np.append(texts.word_starts, len(texts.data))[span_ends]
    byte_ends = np.minimum(next_word_starts, texts.bounds[text_indices + 1])
    keep_mask = ~coverage_mask(
        texts.word_starts[span_starts], byte_ends, len(texts.data)
    )
    keep_mask[texts.bounds[1:] - 1] = False
    remaining = build_binary_column(
        texts.data[keep_mask], counts_to_bounds(texts.count(keep_mask))
    )
    remaining = pc.if_else(column.is_valid(), remaining.view(pa.large_string()), None)
    return remaining, texts.n_words, sum_by_group(span_ends - span_starts, bounds // 2)
