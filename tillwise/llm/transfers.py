"""Plan data transfers from old shards to new shards as a minimum-cost flow problem."""

from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np

type Costs = Callable[[int, np.ndarray], np.ndarray]


def bytes_moved(old: int, new: np.ndarray) -> np.ndarray:
    """Return the per-byte cost from an old shard to each new one: 0 for the same shard, else 1."""
    return (new != old).astype(np.int64)


def plan_min_cost_transfers(
    sizes: dict[int, int], capacities: Sequence[int], costs: Costs = bytes_moved
) -> dict[tuple[int, int], int]:
    """Return the minimum-cost plan as bytes per (old, new) shard pair, including unmoved bytes.

    Costs must be non-negative integers. Uses successive shortest paths: node potentials on full
    shards keep the reduced costs non-negative, so Dijkstra's algorithm can find each path.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("the new shards cannot hold the old ones")
    shards = np.arange(len(capacities))
    free_capacity = np.array(capacities, np.int64)
    potential = np.zeros(len(shards), np.int64)
    flows = [Counter() for _ in shards]
    remaining = dict(sizes)

    def augment(path: list[tuple[int, int | None, int]]) -> None:
        """Push flow along steps of (old shard, current new shard or None, target new shard)."""
        (_, _, sink), (source, _, _) = path[0], path[-1]
        amount = min(
            remaining[source],
            int(free_capacity[sink]),
            *(flows[new][old] for old, new, _ in path[:-1]),
        )
        for old, from_shard, to_shard in path:
            flows[to_shard][old] += amount
            if from_shard is not None:
                flows[from_shard][old] -= amount
        remaining[source] -= amount
        free_capacity[sink] -= amount

    def find_shortest_path(source: int) -> list[tuple[int, int | None, int]]:
        distance = costs(source, shards) + potential
        visited = np.zeros(len(shards), bool)
        via_old = np.full(len(shards), source)
        predecessor = np.full(len(shards), -1)
        while True:
            nearest = ~visited & (distance == distance[~visited].min())
            node = int(np.argmax(nearest * (1 + (free_capacity > 0))))
            if free_capacity[node]:
                break
            visited[node] = True
            for old in +flows[node]:
                adjusted_costs = costs(old, shards) + potential
                new_distance = distance[node] + adjusted_costs - adjusted_costs[node]
                shorter = new_distance < distance
                distance[shorter], via_old[shorter], predecessor[shorter] = (
                    new_distance[shorter],
                    old,
                    node,
                )
        potential[visited] += distance[node] - distance[visited]
        path = []
        while predecessor[node] >= 0:
            path.append((int(via_old[node]), int(predecessor[node]), node))
            node = int(predecessor[node])
        return [*path, (source, None, node)]

    # Zero-cost in-place assignments are shortest paths, so applying them first avoids most searches.
    for old in sizes:
        if 0 <= old < len(shards) and costs(old, shards)[old] == 0:
            augment([(old, None, old)])
    for old in sorted(sizes):
        while remaining[old]:
            augment(find_shortest_path(old))
    return {
        (old, new): amount
        for new, inflows in enumerate(flows)
        for old, amount in (+inflows).items()
    }
