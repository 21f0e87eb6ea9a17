"""Build a bin-packing plan for sequences from a histogram of piece lengths.

The cost depends on the capacity rather than the corpus size: each step applies a combination of
lengths as many times as the counts allow, which nearly exhausts one of those lengths.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

# The piece lengths in one sequence.
Pattern = tuple[int, ...]


def plan_sequences(length_counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern used to pack all pieces in `length_counts`.

    First pair lengths that sum to the capacity, which never makes a packing worse. Then, longest
    piece first, fill the remaining space exactly with one, two or three other pieces. Pieces with
    no exact complement fall back to best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in length_counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    unpacked = _UnpackedPieceIndex(length_counts)
    plan = Counter()
    lengths_desc = sorted(length_counts, reverse=True)

    def apply_pattern(pattern: Pattern) -> None:
        plan[pattern] += unpacked.take(pattern)

    for length in lengths_desc:
        apply_pattern((length,) if length == capacity else (length, capacity - length))
    for length in lengths_desc:
        while unpacked.counts[length] and (
            pattern := _find_exact_fit_pattern(unpacked, length, capacity)
        ):
            apply_pattern(pattern)
    return plan + pack_best_fit_decreasing(unpacked.counts, capacity)


def pack_best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    bins_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if bins_by_gap.get(gap)),
                capacity,
            )
            pattern, n_sequences = (
                bins_by_gap[gap].pop() if gap < capacity else ((), remaining)
            )
            # After taking one piece of this length, a sequence is also the best fit for the next.
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            bins_by_gap[gap - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            if pattern and n_filled < n_sequences:
                bins_by_gap[gap].append((pattern, n_sequences - n_filled))
            remaining -= per_sequence * n_filled
    plan = Counter()
    for bins in bins_by_gap.values():
        for pattern, n_sequences in bins:
            plan[pattern] += n_sequences
    return plan


class _UnpackedPieceIndex:
    """Counts of unpacked pieces, with a hash index from total length to matching combinations.

    Index entries are evaluated lazily. Counts never increase, so an exhausted combination is
    discarded permanently.
    """

    def __init__(self, length_counts: Mapping[int, int]):
        self.counts = Counter(length_counts)
        self._longest = max(length_counts, default=0)
        self._index: dict[tuple[int, int], tuple[Pattern | None, Iterator[Pattern]]] = (
            {}
        )

    def times(self, pattern: Pattern) -> int:
        """Return how many copies of the pattern can be built from the remaining pieces."""
        return min(
            self.counts[length] // needed for length, needed in Counter(pattern).items()
        )

    def take(self, pattern: Pattern) -> int:
        """Consume pieces for as many copies of the pattern as possible and return that count."""
        n_sequences = self.times(pattern)
        for length in pattern:
            self.counts[length] -= n_sequences
        while self._longest and not self.counts[self._longest]:
            self._longest -= 1
        return n_sequences

    def longest_beside(self, pattern: Pattern, max_length: int) -> int | None:
        """Return the largest length up to `max_length` available after reserving `pattern`."""
        reserved = Counter(pattern)
        lengths = range(min(max_length, self._longest), 0, -1)
        return next(
            (length for length in lengths if self.counts[length] > reserved[length]),
            None,
        )

    def combination(self, n_pieces: int, total_length: int) -> Pattern | None:
        """Find `n_pieces` (one to three) available pieces whose lengths sum to `total_length`."""
        if n_pieces == 1:
            return (total_length,) if self.counts.get(total_length) else None
        if (n_pieces, total_length) not in self._index:
            candidates = self._combinations(n_pieces, total_length)
            self._index[n_pieces, total_length] = next(candidates, None), candidates
        current, candidates = self._index[n_pieces, total_length]
        while current and not self.times(current):
            current = next(candidates, None)
        self._index[n_pieces, total_length] = current, candidates
        return current

    def _combinations(self, n_pieces: int, total_length: int) -> Iterator[Pattern]:
        """Yield balanced combinations first, saving short pieces for gaps only they can fill."""
        for longest in range(
            -(-total_length // n_pieces), min(total_length, self._longest + 1)
        ):
            previous = None
            while self.counts.get(longest):
                complement = self.combination(n_pieces - 1, total_length - longest)
                if complement in (None, previous):
                    break
                previous = complement
                yield (longest, *complement)


def _find_exact_fit_pattern(
    unpacked: _UnpackedPieceIndex, length: int, capacity: int
) -> Pattern | None:
    """Find a pattern that starts with `length` and fills `capacity` exactly, or return None.

    If up to three pieces cannot fill the gap, first narrow it with the longest piece that fits.
    """
    pattern = (length,)
    while gap := capacity - sum(pattern):
        for n_pieces in (1, 2, 3):
            complement = unpacked.combination(n_pieces, gap)
            if complement and unpacked.times(pattern + complement):
                return pattern + complement
        filler_length = unpacked.longest_beside(pattern, gap)
        if filler_length is None:
            return None
        pattern += (filler_length,)
    return pattern
