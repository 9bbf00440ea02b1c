"""Minimum-cost binary labelling of graph nodes using a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive terminal capacity connects a node to the source, and a negative one to the sink. Each
    edge is ``(u, v, cost of separating them)``. Flow is augmented along shortest paths until none
    remain (Edmonds and Karp, 1972). The source side is the set of nodes still reachable in the
    residual graph, so ties resolve to the smallest source side.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        queue = [node for node, amount in enumerate(excess) if amount > 0]
        parents: dict[int, int | None] = dict.fromkeys(queue)
        sink_nodes = []
        for node in queue:
            if excess[node] < 0:
                sink_nodes.append(node)
                continue
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    queue.append(neighbour)
        if not sink_nodes:
            return [node in parents for node in range(len(excess))]
        for sink_node in sink_nodes:
            _augment_path(sink_node, parents, excess, residual)


def _augment_path(
    end: int,
    parents: dict[int, int | None],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, start = [], end
    while (parent := parents[start]) is not None:
        path.append((parent, start))
        start = parent
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
