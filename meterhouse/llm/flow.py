"""Minimum-cost flow solver for networks small enough to fit in a single process."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable
from dataclasses import dataclass, field


@dataclass(eq=False)
class Arc:
    """A directed arc in the residual graph. ``room`` is its residual capacity."""

    head: Hashable
    room: float
    cost: int
    reverse: "Arc" = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        """The current flow on this arc."""
        return self.reverse.room


class MinCostFlowNetwork:
    """Primal-dual solver that augments all shortest paths of equal cost and length per phase."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[Arc]] = defaultdict(list)

    def add(
        self, tail: Hashable, head: Hashable, capacity: float = math.inf, cost: int = 0
    ) -> Arc:
        """Add an arc and return it. Its ``flow`` is available after calling ``solve``."""
        arc = Arc(head, capacity, cost)
        reverse = Arc(tail, 0, -cost)
        arc.reverse, reverse.reverse = reverse, arc
        self._arcs[tail].append(arc)
        self._arcs[head].append(reverse)
        return arc

    def solve(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow from ``source`` to ``sink``."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                tail: [
                    arc
                    for arc in reversed(self._arcs[tail])
                    if arc.room and distances[arc.head] == (cost + arc.cost, hops + 1)
                ]
                for tail, (cost, hops) in distances.items()
            }
            _push_blocking_flow(admissible_arcs, source, sink)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum cost to each reachable node and the fewest hops at that cost."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            tail = queue.popleft()
            for arc in self._arcs[tail]:
                new_distance = (distances[tail][0] + arc.cost, distances[tail][1] + 1)
                if arc.room and new_distance < distances.get(arc.head, (math.inf, 0)):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances


def _push_blocking_flow(
    arcs: dict[Hashable, list[Arc]], source: Hashable, sink: Hashable
) -> None:
    """Augment along the acyclic graph ``arcs`` until every path has a saturated arc."""
    path: list[Arc] = []
    while arcs[source]:
        node = path[-1].head if path else source
        if node == sink:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
                arc.reverse.room += bottleneck
            path.clear()
        elif not arcs[node]:
            arcs[path.pop().reverse.head].pop()
        elif arcs[node][-1].room:
            path.append(arcs[node][-1])
        else:
            arcs[node].pop()
