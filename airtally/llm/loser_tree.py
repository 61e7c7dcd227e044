"""K-way merge of sorted runs with a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")

_EXHAUSTED = object()


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs with log2(k) comparisons per item. The merge is stable: ties go to the earlier run.

    Run r is leaf k + r of a binary tree. Each internal node stores the run that lost the comparison there, so advancing
    the winning run only repeats the comparisons on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    k = len(runs)
    if not k:
        return

    def compare_runs(run_a: int, run_b: int) -> tuple[int, int]:
        earlier, later = (run_a, run_b) if run_a < run_b else (run_b, run_a)
        later_wins = heads[earlier] is _EXHAUSTED or (
            heads[later] is not _EXHAUSTED and heads[later] < heads[earlier]
        )
        return (later, earlier) if later_wins else (earlier, later)

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], _EXHAUSTED), k + winner
        while node := node // 2:
            winner, losers[node] = compare_runs(winner, losers[node])
