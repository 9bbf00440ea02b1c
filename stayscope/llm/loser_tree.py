"""K-way merge of sorted runs using a loser tree (Knuth, volume 3, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

_EXHAUSTED = object()


def merge_runs(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge sorted ``runs`` into one sorted stream. The merge is stable: ties keep run order.

    Each internal node stores the run that lost its comparison. When the winning run advances, only
    its leaf-to-root path is updated, at a cost of one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        if heads[i] is _EXHAUSTED or heads[j] is _EXHAUSTED:
            return heads[i] is not _EXHAUSTED
        return not heads[j] < heads[i] if i < j else heads[i] < heads[j]

    if not num_runs:
        return
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = winner + num_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
