"""Vectorised text features of Arrow batches: words, their hashes and word n-grams.

Texts stay UTF-8 bytes in Arrow buffers. A word is a maximal run of bytes that a
256-entry table accepts, so every rule here is stated on bytes; bytes above 0x7F
belong to multi-byte characters. Hashes are 64-bit polynomials over per-byte random
values, finished by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one vectorised pass handles; a longer text gets a pass of its own.
PASS_BYTES = 1 << 18

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next pass of usual size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have)
        if n <= PASS_BYTES + 1:
            _powers[base] = have
    return have[:n]


def byte_table(accept: str | bytes | range, *more) -> np.ndarray:
    """A 256-entry table that accepts the given bytes."""
    table = np.zeros(256, dtype=bool)
    for part in (accept, *more):
        table[list(part.encode() if isinstance(part, str) else part)] = True
    return table


#: Words between white space: space and 0x09 to 0x0D.
PLAIN_WORDS = ~byte_table(b" ", range(0x09, 0x0E))
#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def passes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into passes of (first row, bytes, row offsets); NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PASS_BYTES, side="right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Sums whose differences, brought to one power, hash any stretch of the bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of bytes[start:end], equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray, accept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word of each row (one more at the end)."""
    inside = accept[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    edges = offsets[1:][np.diff(offsets) > 0] - 1
    last[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each position on; the last n - 1 positions have none."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = out * U64(_BASE) + hashes[k : len(hashes) - n + 1 + k]
    return mix(out + U64(n))


def as_binary(arrays: list[np.ndarray]) -> pa.Array:
    """One binary value per array, holding its little-endian bytes."""
    return pa.array([a.tobytes() for a in arrays], type=pa.binary())
