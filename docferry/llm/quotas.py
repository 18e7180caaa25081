"""Quota allocation for a data mix, computed from totals per source and per membership pattern."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the cost of repeating a pattern increases per epoch.
STEPS_PER_EPOCH = 8


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, cap each source at ``max_epochs`` times its size, and redistribute the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining_words * shares[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def route_words(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[tuple[Pattern, Source], int]:
    """Compute a min-cost max-flow of words from patterns to their sources' quotas, penalising repetition.

    The k-th step of a pattern's capacity costs k per word, and all other edges have zero cost. The successive shortest
    path algorithm therefore reduces to taking the steps in cost order and pushing as much as augmenting paths allow.
    """
    network = _Network(quotas)
    active_patterns = list(sizes)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        active_patterns = [
            pattern
            for pattern in active_patterns
            if network.push(
                pattern,
                _capacity(sizes[pattern], step + 1) - _capacity(sizes[pattern], step),
            )
        ]
    return {
        (pattern, source): flow
        for source, flows in network.inflows.items()
        for pattern, flow in (+flows).items()
    }


def _capacity(size: int, steps: int) -> int:
    return size * steps // STEPS_PER_EPOCH


class _Network:
    """Residual network with forward edges from patterns to their sources and reverse edges along existing flow."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.inflows: dict[Source, Counter[Pattern]] = defaultdict(Counter)
        self._room = Counter(quotas)
        self._blocked: set[Source] = set()

    def push(self, start: Pattern, num_words: int) -> bool:
        """Push up to ``num_words`` of flow from a pattern and return whether all of it was routed."""
        while num_words:
            path = self._path_to_room(start)
            if not path:
                return False
            rerouted = [
                (pattern, source)
                for (_, source), (pattern, _) in zip(path, path[1:], strict=False)
            ]
            sink = path[-1][1]
            flow = min(
                num_words,
                self._room[sink],
                *(self.inflows[source][pattern] for pattern, source in rerouted),
            )
            for pattern, source in path:
                self.inflows[source][pattern] += flow
            for pattern, source in rerouted:
                self.inflows[source][pattern] -= flow
            self._room[sink] -= flow
            num_words -= flow
        return True

    def _path_to_room(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward edges of a shortest path to an unfilled quota. Dead ends are permanent and are cached."""
        visited: set[Source] = set()
        queue: deque[tuple[Pattern, list[tuple[Pattern, Source]]]] = deque(
            [(start, [])]
        )
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if self._room[source] > 0:
                    return [*path, (pattern, source)]
                if source not in visited and source not in self._blocked:
                    visited.add(source)
                    next_path = [*path, (pattern, source)]
                    queue.extend(
                        (next_pattern, next_path)
                        for next_pattern in +self.inflows[source]
                    )
        self._blocked |= visited
        return []
