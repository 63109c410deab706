"""Sequence alignment and tandem repeat detection in roughly linear time."""

from collections.abc import Hashable, Iterator, Sequence


def align_symbols(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of matching symbols, greedily advancing to the nearest match."""
    match = _find_next_match(left, right, 0, 0)
    while match:
        yield match
        match = _find_next_match(left, right, match[0] + 1, match[1] + 1)


def find_tandem_repeat_lengths(symbols: Sequence[Hashable]) -> set[int]:
    """Return the periods of tandem repeats whose unit contains some symbol exactly once.

    That symbol recurs one period later, so only gaps between consecutive occurrences are checked.
    """
    periods, last_seen, scanned_until = set(), {}, {}
    for pos, symbol in enumerate(symbols):
        period, last_seen[symbol] = pos - last_seen.get(symbol, pos), pos
        if not period or period in periods or pos < scanned_until.get(period, 0):
            continue
        start = end = pos
        while start > period and symbols[start - 1] == symbols[start - 1 - period]:
            start -= 1
        while end < len(symbols) and symbols[end] == symbols[end - period]:
            end += 1
        scanned_until[period] = end
        if end - start >= period:
            periods.add(period)
    return periods


def _find_next_match(
    left: Sequence, right: Sequence, *starts: int
) -> tuple[int, int] | None:
    seen = {}, {}
    for offset in range(max(len(left) - starts[0], len(right) - starts[1])):
        candidates = []
        for sequence, start, positions in zip((left, right), starts, seen, strict=True):
            if start + offset < len(sequence):
                positions.setdefault(sequence[start + offset], start + offset)
                candidates.append(sequence[start + offset])
        matches = [
            (seen[0][s], seen[1][s])
            for s in candidates
            if s in seen[0] and s in seen[1]
        ]
        if matches:
            return min(matches, key=sum)
    return None
