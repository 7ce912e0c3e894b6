"""Python functions that run on executors, on input that Spark has already reduced."""

import math
import sys
import unicodedata
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_PAIRS_PER_BATCH = 2**20


def fold_labels(labels: pd.Series) -> pd.Series:
    """Trim spaces, strip accents and lowercase labels. Spark has no Unicode decomposition."""

    def normalize_label(label: str) -> str:
        decomposed = unicodedata.normalize("NFD", label.strip(" "))
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).lower()

    return labels.map(normalize_label, na_action="ignore")


def compute_inlier_bounds(
    count: int, total: int, sum_squares: int, num_stddevs: int
) -> tuple[int, int]:
    """Return the exact inclusive integer bounds within ``num_stddevs`` of the mean."""
    scaled_margin = math.isqrt(num_stddevs**2 * (count * sum_squares - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def trim_histogram(histogram: pd.DataFrame, num_stddevs: int) -> pd.DataFrame:
    """Sigma-clip one category's ``(cents, count)`` rows to convergence and return inlier statistics."""
    histogram = histogram.sort_values("cents")
    cents = histogram["cents"].to_numpy()
    bins = list(zip(cents.tolist(), histogram["count"].tolist()))
    prefix_sums = [
        [0, *accumulate(n * value**power for value, n in bins)] for power in range(3)
    ]
    start, stop = 0, len(bins)
    while True:
        count, total, sum_squares = (
            prefix[stop] - prefix[start] for prefix in prefix_sums
        )
        low, high = compute_inlier_bounds(count, total, sum_squares, num_stddevs)
        if low <= bins[start][0] and bins[stop - 1][0] <= high:
            break
        start = max(start, cents.searchsorted(max(low, bins[0][0]), "left"))
        stop = min(stop, cents.searchsorted(min(high, bins[-1][0]), "right"))
    stddev = math.sqrt(count * sum_squares - total**2) / count
    row = (histogram["category"].iloc[0], count, total / count, stddev)
    return pd.DataFrame(
        [row], columns=["category", "kept", "mean_cents", "stddev_cents"]
    )


def count_overlaps(
    basket_slices: pd.DataFrame, requested_pairs: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Count shared baskets in one tile for ``requested_pairs`` and each left class's top ``k``.

    ``basket_slices`` lists each basket's equivalence classes (``kinds``) on either side of the tile.
    Left classes are processed in batches with a bounded number of pairs. A class's largest basket
    is probed for candidates instead of being scanned.
    """
    pair_cols = ["kind", "other_kind"]
    basket_classes = basket_slices.explode("kinds", ignore_index=True).astype(
        {"kinds": np.int64}
    )
    left, right = (
        basket_classes.loc[
            basket_classes["on_left"] == on_left, ["number", "kinds"]
        ].rename(columns={"kinds": name})
        for on_left, name in zip((True, False), pair_cols)
    )
    smallest_classes = right.sort_values("other_kind").groupby("number").head(k)
    basket_sizes = left["number"].map(right["number"].value_counts())
    left = left.assign(size=basket_sizes).sort_values(["kind", "size"])
    left["largest"] = ~left.duplicated("kind", keep="last")
    cumulative_pairs = left.pop("size").where(~left["largest"], k).cumsum()

    results = [requested_pairs[pair_cols].head(0).assign(overlap=0)]
    for _, batch in left.groupby(
        cumulative_pairs.groupby(left["kind"]).transform("max") // _MAX_PAIRS_PER_BATCH
    ):
        is_largest = batch.pop("largest")
        largest_baskets = batch[is_largest]
        candidates = [
            batch[~is_largest].merge(right)[pair_cols].assign(overlap=1, asked=0),
            largest_baskets.merge(smallest_classes)[pair_cols].assign(
                overlap=0, asked=0
            ),
            requested_pairs.loc[
                requested_pairs["kind"].isin(largest_baskets["kind"]), pair_cols
            ].assign(overlap=0, asked=1),
        ]
        pairs = (
            pd.concat(candidates)
            .groupby(pair_cols, as_index=False)
            .sum()
            .merge(largest_baskets)
        )
        pairs["overlap"] += pairs.merge(right.assign(held=1), how="left")[
            "held"
        ].notna()
        pairs = pairs[pairs["overlap"] > 0].sort_values(
            "overlap", ascending=False, kind="stable"
        )
        is_selected = (pairs.groupby("kind").cumcount() < k) | (pairs["asked"] > 0)
        results.append(pairs.loc[is_selected, [*pair_cols, "overlap"]])
    return pd.concat(results)


def finish_search(links: pd.DataFrame) -> pd.DataFrame:
    """Continue a breadth-first search over ``(member, hub)`` from the hubs that have a source."""
    members_by_hub = defaultdict(list)
    hubs_by_member = defaultdict(list)
    for member, hub in zip(links["member"], links["hub"]):
        members_by_hub[hub].append(member)
        hubs_by_member[member].append(hub)
    seed_links = links.dropna(subset="source")
    frontier = sorted(set(zip(seed_links["source"], seed_links["hub"])))
    results, hops = [], 0
    while frontier:
        hops = hops + 1
        current_level = frontier
        frontier = []
        for source, hub in current_level:
            for member in members_by_hub.pop(hub, []):
                if member in hubs_by_member:
                    results.append((member, hops, source))
                    frontier += [
                        (source, next_hub) for next_hub in hubs_by_member.pop(member)
                    ]
    return pd.DataFrame(results, columns=["member", "hops", "source"])
