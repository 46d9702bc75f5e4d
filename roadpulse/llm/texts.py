"""Byte and word arithmetic on batches of texts, for use inside Arrow tasks.

A batch of texts is one flat byte array plus row offsets.  Words are runs of
anything but ASCII white space (bytes 0x20 and 0x09 to 0x0D).  All hashes are
64 bits wide and depend on nothing but the bytes hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_STEPS = [pow(0xD1342543DE82EF95, i + 1, 1 << 64) for i in range(8)]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the row offsets; NULL counts as empty."""
    whole = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    _, starts, body = whole.buffers()
    offsets = np.frombuffer(starts, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    if not len(whole) or body is None:
        return np.zeros(0, np.uint8), np.zeros(len(whole) + 1, np.int64)
    return np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text, or a single longer row."""
    sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64."""
    table = np.full(n, base, U64)
    table[0] = 1
    return np.multiply.accumulate(table)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``data[start:end]``."""
    total = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * _powers(_BASE, len(data) + 1)[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[starts])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each row."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def in_word(data: np.ndarray) -> np.ndarray:
    """True at each byte that belongs to a word."""
    return ~_WHITE[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the offsets of each row's words in that list."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = in_word(data)
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = solid[heads]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = solid[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every window of ``width`` words inside a row."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, U64)
    for j in range(width):
        out += hashes[j : j + n] * U64(_STEPS[j])
    inside = np.ones(n, bool)
    for back in range(1, width):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(inside)
    return at, mix(out[at])
