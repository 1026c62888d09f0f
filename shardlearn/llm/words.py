"""Words and word windows of many texts at once, as 64-bit codes in numpy arrays.

Inside tasks, the operators compare words and word sequences by code: a
polynomial hash of the bytes (or of the words) that is computed for a whole
batch with prefix sums.  Codes are the same in every process.  Two different
words share a code with a chance near 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK = 1 << 17
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(codes: np.ndarray) -> np.ndarray:
    """The codes with every bit depending on every other bit (splitmix64 finaliser)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and non-ASCII characters (for lower-cased text).
ALPHANUMERIC = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE)) | np.uint64(1)


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i up to ``size``; kept for the next call."""
    kept = _powers.get(base)
    if kept is None or len(kept[0]) <= size:
        size = max(size, BLOCK)
        inverse = pow(base, -1, 1 << 64)
        tables = []
        for factor in (base, inverse):
            steps = np.full(size + 1, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        kept = (tables[0], tables[1])
        if size <= 1 << 22:
            _powers[base] = kept
    return kept


def _span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A code for each span [start, end) of ``values``."""
    up, down = _power_tables(base, len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_codes(
    texts: Sequence[str | None], separators: np.ndarray = SPACED, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words in text order, and the number of words of each text.

    ``fold_case`` lower-cases A-Z first.  A null text has no words.
    """
    parts = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    joined = b" ".join(parts) + b" "
    if fold_case:
        joined = joined.lower()
    data = np.frombuffer(joined, dtype=np.uint8)
    codes, begins = [], []
    at = 0
    while at < len(data):
        stop = min(at + BLOCK, len(data))
        if stop < len(data):
            breaks = np.flatnonzero(separators[data[at:stop]])
            if len(breaks):
                stop = at + int(breaks[-1]) + 1
            else:  # one word longer than a block: go on to its end
                while not separators[data[stop - 1]]:
                    stop += 1
        piece = data[at:stop]
        inside = np.concatenate(([False], ~separators[piece], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        codes.append(_span_codes(_BYTE_VALUES[piece], starts, ends, _BYTE_BASE))
        begins.append(starts + at)
        at = stop
    text_starts = np.cumsum([0] + [len(part) + 1 for part in parts])
    counts = np.diff(np.searchsorted(np.concatenate(begins), text_starts))
    return np.concatenate(codes), counts


def window_codes(codes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all windows of ``size`` words that lie in one text, and the text index of each.

    The windows of a text stand in the order of their first word.
    """
    owners = np.repeat(np.arange(len(counts)), counts)
    if len(codes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.flatnonzero(owners[: len(owners) - size + 1] == owners[size - 1 :])
    return _span_codes(codes, starts, starts + size, _WORD_BASE), owners[starts]


def text_blocks(texts: Sequence[str | None], limit: int = 1 << 21) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``limit`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "") + 1
        if size and size + length > limit:
            yield slice(start, i)
            start, size = i, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts))
