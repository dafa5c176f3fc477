"""Build a bin-packing plan from the histogram of piece lengths alone.

Pieces of equal length are interchangeable, as are sequences with identical contents. The plan handles both in bulk, so
its size and cost depend on the capacity rather than the corpus size. The result is the same packing that a sequential
pass over all pieces would produce.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Layout(NamedTuple):
    """A group of ``sequences`` identical sequences with ``gap`` free tokens and (length, count) ``contents`` each."""

    gap: int
    contents: tuple[tuple[int, int], ...]
    sequences: int

    def with_pieces(
        self, length: int, pieces_per_sequence: int, num_sequences: int
    ) -> Layout:
        return Layout(
            self.gap - length * pieces_per_sequence,
            (*self.contents, (length, pieces_per_sequence)),
            num_sequences,
        )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pair up the pieces longer than a third of the capacity, then pack the rest using best-fit decreasing."""
    long_piece_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    layouts = sorted(_pair_long_pieces(long_piece_counts, capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        _best_fit(layouts, length, histogram[length], capacity)
    return layouts


def _pair_long_pieces(remaining: dict[int, int], capacity: int) -> Iterator[Layout]:
    """Greedily pair the longest remaining piece with the longest one that fits in the same sequence.

    A third long piece can never fit, and the result is a maximum matching.
    """
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        num_fitting = bisect_right(
            lengths, capacity - longest, hi=len(lengths) - (remaining[longest] == 1)
        )
        pair = [longest, *lengths[max(num_fitting - 1, 0) : num_fitting]]
        num_sequences = min(remaining[length] // pair.count(length) for length in pair)
        yield Layout(
            capacity - sum(pair), tuple((length, 1) for length in pair), num_sequences
        )
        for length in pair:
            remaining[length] -= num_sequences
            if not remaining[length]:
                lengths.remove(length)


def _best_fit(
    layouts: list[Layout], length: int, num_pieces: int, capacity: int
) -> None:
    """Place each piece in the smallest gap that fits it, updating ``layouts`` in place.

    The chosen gap remains the best fit until it has no room for another piece, so pieces can be placed in bulk.
    """
    while num_pieces:
        best_index = bisect_left(layouts, (length,))
        is_new = best_index == len(layouts)
        layout = Layout(capacity, (), num_pieces) if is_new else layouts.pop(best_index)
        pieces_per_sequence = min(layout.gap // length, num_pieces)
        num_sequences = min(layout.sequences, num_pieces // pieces_per_sequence)
        insort(layouts, layout.with_pieces(length, pieces_per_sequence, num_sequences))
        if num_sequences < layout.sequences and not is_new:
            insort(layouts, layout._replace(sequences=layout.sequences - num_sequences))
        num_pieces -= pieces_per_sequence * num_sequences
