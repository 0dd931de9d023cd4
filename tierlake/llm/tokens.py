"""Vectorised hashing of words, shingles and windows over Arrow text columns.

These helpers run inside Arrow tasks.  A batch is worked off in slices of a
few megabytes, so memory follows the slice and the longest single document,
not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The white space that separates words: space and the bytes 0x09 to 0x0D.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

#: Text bytes handled at a time.
SLICE_BYTES = 1 << 20

_U = np.uint64
_RADIX = _U(0x9E3779B97F4A7C15 | 1)
_INVERSE = _U(pow(int(_RADIX), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_powers: list[np.ndarray] = []
#: A second modulus.  Sums modulo a power of two alone can't tell some texts of two letters apart.
_PRIME = _U(4294967291)
_PRIME_RADIX = 2654435761


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: close inputs give unrelated outputs."""
    values = values ^ (values >> _U(33))
    values = values * _U(0xFF51AFD7ED558CCD)
    values = values ^ (values >> _U(33))
    values = values * _U(0xC4CEB9FE1A85EC53)
    return values ^ (values >> _U(33))


def _rest(values: np.ndarray) -> np.ndarray:
    return values - values // _PRIME * _PRIME


def _prime_powers(base: int, size: int) -> np.ndarray:
    power = np.ones(size, np.uint32)
    done = 1
    while done < size:  # the next powers are the known ones times the last
        more = min(done, size - done)
        power[done : done + more] = _rest(power[:more].astype(np.uint64) * _U(pow(base, done, int(_PRIME))))
        done += more
    return power


def _tables(n: int) -> list[np.ndarray]:
    """Powers of the radix and of its inverse for n positions, modulo 2**64 and modulo the prime.

    A table longer than a slice serves one very long text and isn't kept."""
    size = max(n + 1, SLICE_BYTES + 1)
    if _powers and len(_powers[0]) >= size:
        return _powers
    made = []
    for base in (_RADIX, _INVERSE):
        power = np.full(size, base, np.uint64)
        power[0] = 1
        made.append(np.multiply.accumulate(power))
    made += [_prime_powers(base, size) for base in (_PRIME_RADIX, pow(_PRIME_RADIX, -1, int(_PRIME)))]
    if size == SLICE_BYTES + 1:
        _powers[:] = made
    return made


class Spans:
    """Hashes of any spans of a sequence, in constant time each."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        power, self.inverse, prime_power, self.prime_inverse = _tables(n)
        self.sums, self.prime_sums = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.uint64)
        np.cumsum(values * power[:n], out=self.sums[1:])
        np.cumsum(_rest(_rest(values) * prime_power[:n]), out=self.prime_sums[1:])

    def raw(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        rest = _rest(_rest(self.prime_sums[ends] - self.prime_sums[starts]) * self.prime_inverse[starts])
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts] + rest * _RADIX

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` items, ends of texts ignored."""
        n = len(self.sums) - size
        return mix(self.raw(slice(0, n), slice(size, n + size))) if n > 0 else np.zeros(0, np.uint64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows; null text is empty.

    A run holds at most ``limit`` bytes unless a single text is longer."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


class Words:
    """The words of a slice of texts: byte spans, hashes and text limits.

    ``first[i]:first[i + 1]`` are the words of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = np.zeros(len(data) + 1, bool)
        inside[: len(data)] = _IS_WORD[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        # a word also ends where its text ends
        limits = offsets[(offsets < len(data)) & (offsets > 0)]
        joined = limits[inside[limits] & before[limits]]
        change = inside != before
        edges = np.flatnonzero(change)
        if len(joined):
            edges = np.sort(np.concatenate([edges, np.repeat(np.unique(joined), 2)]))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = np.zeros(len(self.starts), np.uint64)
        done = 0
        while done < len(self.starts):  # a slice at a time, as a text may be long
            start = self.starts[done]
            end = max(done + 1, int(np.searchsorted(self.ends, start + SLICE_BYTES, "right")))
            starts, ends = self.starts[done:end] - start, self.ends[done:end] - start
            self.hashes[done:end] = mix(Spans(byte_values(data[start : start + ends[-1]])).raw(starts, ends) + (ends - starts).astype(np.uint64))
            done = end

    def text_of(self) -> np.ndarray:
        """The number of the text each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def whole_windows(first: np.ndarray, size: int, n: int) -> np.ndarray:
    """For each of n window starts whether the window stays within its text."""
    whole = np.zeros(n, bool)
    if n:
        steps = np.zeros(n + 1, np.int64)
        last = np.maximum(first[1:] - size + 1, first[:-1])
        np.add.at(steps, np.minimum(first[:-1], n), 1)
        np.add.at(steps, np.minimum(last, n), -1)
        whole = np.cumsum(steps[:n]) > 0
    return whole


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
