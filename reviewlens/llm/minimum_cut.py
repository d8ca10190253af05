"""Compute the minimum s-t cut of a small graph using maximum flow."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

Edge = tuple[int, int, int]


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[Edge]
) -> list[bool]:
    """Return a mask of the source-side nodes of a minimum cut, with as few as possible on ties.

    A positive terminal capacity is from the source and a negative one is to the sink. Each edge is
    two nodes and a cut cost. Flow is augmented along shortest paths. When a search cannot reach the
    sink, all visited nodes are assigned to the source side and skipped in later searches.
    """
    excess = list(terminal_capacities)
    is_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for a, b, cost in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + cost

    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, visited = {start: start}, [start]
            for node in visited:
                if excess[node] < 0:
                    _augment_path(_path(predecessors, node), excess, residual)
                    break
                for neighbor, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbor not in predecessors
                        and not is_source_side[neighbor]
                    ):
                        predecessors[neighbor] = node
                        visited.append(neighbor)
            else:
                for node in visited:
                    is_source_side[node] = True
    return is_source_side


def _path(predecessors: dict[int, int], end: int) -> list[int]:
    path = [end]
    while predecessors[path[-1]] != path[-1]:
        path.append(predecessors[path[-1]])
    return path[::-1]


def _augment_path(
    path: list[int], excess: list[int], residual: list[dict[int, int]]
) -> None:
    flow = min(
        excess[path[0]], -excess[path[-1]], *(residual[a][b] for a, b in pairwise(path))
    )
    excess[path[0]] -= flow
    excess[path[-1]] += flow
    for a, b in pairwise(path):
        residual[a][b] -= flow
        residual[b][a] += flow
