"""Word and byte hashing over whole Arrow batches, for use inside Spark tasks.

A batch of texts is one byte buffer with document offsets. Every function here works
on that buffer with NumPy, so no Python object is made per word. Hashes are polynomial
(over a random 64-bit value for each byte) and mixed at the end, so any substring's hash
comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 128 << 10
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

# The same with A-Z valued as a-z.
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])


def separators(chars: bytes) -> np.ndarray:
    """A table saying for each byte whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(chars, np.uint8)] = False
    return table


SPACED_WORDS = separators(WHITESPACE)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, PIECE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows of about ``size`` bytes; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offs, data = texts.buffers()
    offs = np.frombuffer(offs, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offs, offs[row] + size, "right")) - 1)
        yield row, data[offs[row] : offs[end]], offs[row : end + 1] - offs[row]
        row = end


def prefix_sums(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Sums from which ``substring_hashes`` takes the hash of any stretch of bytes."""
    up, _ = _POWERS.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end); equal bytes have equal hashes wherever they stand."""
    _, down = _POWERS.of(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each document); no word crosses documents."""
    inside = is_word[data]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word with A-Z lower-cased, first word of each document)."""
    starts, ends, first = word_bounds(data, offsets, is_word)
    return substring_hashes(prefix_sums(data, _FOLDED_VALUES), starts, ends), first


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on; too near the end, the value is unused."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)
