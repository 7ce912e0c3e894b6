"""Minimum-cost flow from suppliers to consumers, solved by successive shortest paths."""

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, demands: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the supplier-to-consumer flows that minimise total cost, given per-unit ``costs``.

    All values must be integers, and total supply must equal total demand.
    """
    supplies = supplies.copy()
    demands = demands.copy()
    flows = np.zeros(costs.shape, np.int64)
    while demands.any():
        distances, prev_supplier, prev_consumer = _find_shortest_paths(
            supplies, flows, costs
        )
        # Paths in the tree stay shortest as others are augmented, so reuse it for many consumers.
        for consumer in sorted(np.flatnonzero(demands), key=distances.__getitem__):
            path_suppliers = [prev_supplier[consumer]]
            path_consumers = [consumer]
            while prev_consumer[path_suppliers[-1]] >= 0:
                path_consumers.append(prev_consumer[path_suppliers[-1]])
                path_suppliers.append(prev_supplier[path_consumers[-1]])
            reverse_edges = path_suppliers[:-1], path_consumers[1:]
            bottleneck = min(
                supplies[path_suppliers[-1]], demands[consumer], *flows[reverse_edges]
            )
            flows[path_suppliers, path_consumers] += bottleneck
            flows[reverse_edges] -= bottleneck
            supplies[path_suppliers[-1]] -= bottleneck
            demands[consumer] -= bottleneck
    return flows


def _find_shortest_paths(
    supplies: np.ndarray, flows: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual graph from all suppliers with remaining supply.

    Existing flow can be reversed at negated cost. Returns each consumer's distance, each consumer's
    predecessor (a supplier) and each supplier's predecessor (a consumer).
    """
    supplier_dist = np.where(supplies > 0, 0.0, np.inf)
    consumer_dist = np.full(costs.shape[1], np.inf)
    prev_consumer = np.full(len(supplier_dist), -1)
    prev_supplier = np.full(len(consumer_dist), -1)
    while True:
        forward_dist = supplier_dist[:, None] + costs
        improved = forward_dist.min(axis=0) < consumer_dist
        prev_supplier[improved] = forward_dist.argmin(axis=0)[improved]
        consumer_dist = forward_dist.min(axis=0)
        reverse_dist = np.where(flows > 0, consumer_dist - costs, np.inf)
        improved = reverse_dist.min(axis=1) < supplier_dist
        if not improved.any():
            return consumer_dist, prev_supplier, prev_consumer
        prev_consumer[improved] = reverse_dist.argmin(axis=1)[improved]
        supplier_dist[improved] = reverse_dist.min(axis=1)[improved]
