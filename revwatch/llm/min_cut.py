"""Minimum-cost binary labelling of a graph via maximum flow (Greig et al., 1989)."""

from collections.abc import Iterable


def solve_min_cut(
    terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive terminal capacity connects the source to the node, and a negative one connects the
    node to the sink. Each edge is `(u, v, cost)`, where `cost` is the penalty for separating the
    two nodes. Ties go to the cut with the fewest source-side nodes.

    Each node pushes its excess along shortest augmenting paths. If it still has excess when no path
    remains, all nodes reachable from it are on the source side and are skipped by later searches.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    for start in range(len(terminal_capacities)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, queue = {start: start}, [start]
            for current in queue:
                if excess[current] < 0:
                    _augment(start, current, parents, excess, residual)
                    break
                for neighbour, capacity in residual[current].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not on_source_side[neighbour]
                    ):
                        parents[neighbour] = current
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
    return on_source_side


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
    excess[start] -= flow
    excess[end] += flow
