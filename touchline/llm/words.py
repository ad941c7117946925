"""Splitting whole Arrow batches of texts into hashed words.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so
texts are handled as bytes and need not be decoded.  Words are represented
by 64-bit hashes; two different words of a corpus share a hash with a
probability of about (distinct words)^2 / 2^65.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

_BLANK = np.zeros(256, dtype=bool)
_BLANK[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
# Bytes hashed at a time: the work arrays take eight bytes each and should stay in the cache.
_BLOCK = 1 << 19
_SLICE = 4 << 20


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different inputs give different outputs."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sums, down)``: bytes ``[a, b)`` have the hash ``(sums[b] - sums[a]) * down[a]``."""
    size = max(_BLOCK + 1, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    values = data.astype(np.uint64)
    values += np.uint64(1)
    values *= up[:len(data)]
    np.cumsum(values, out=sums[1:])
    return sums, down


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string or binary array: text i is ``data[offsets[i]:offsets[i + 1]]``; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    wide = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slice_edges(texts: pa.Array, size: int = _SLICE) -> Iterator[tuple[int, int]]:
    """First and next row of slices of ``texts`` that hold up to ``size`` bytes each, or one longer text."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, end
        at = end


def in_slices(work: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Apply ``work`` to some megabytes of texts at a time, so that its arrays stay small for any batch size."""

    @functools.wraps(work)
    def sliced(texts: pa.Array) -> pa.Array:
        parts = [work(texts.slice(at, end - at)) for at, end in slice_edges(texts)]
        return pa.concat_arrays(parts) if parts else work(texts)

    return sliced


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the words of text i are ``hashes[bounds[i]:bounds[i + 1]]``.

    ``lower`` folds A-Z first.  Work proceeds in blocks that end between two
    words, so memory does not depend on the length of a text.
    """
    data, offsets = text_bytes(texts)
    size = len(data)
    opens = np.zeros(size + 1, dtype=bool)
    opens[offsets] = True
    hashes, places, at, block = [], [], 0, _BLOCK
    while at < size:
        stop = min(at + block, size)
        part = data[at:stop]
        blank = _BLANK[part]
        first = ~blank
        last = first.copy()
        first[1:] &= blank[:-1] | opens[at + 1:stop]
        last[:-1] &= blank[1:] | opens[at + 1:stop]
        starts = np.flatnonzero(first)
        ends = np.flatnonzero(last) + 1
        if stop < size and len(starts):
            # The last word may go on after this block, so the next block starts with it.
            if starts[-1] == 0:
                block *= 2
                continue
            part, starts, ends, stop = part[:starts[-1]], starts[:-1], ends[:len(starts) - 1], at + int(starts[-1])
        sums, down = prefix_hashes(_LOWER[part] if lower else part)
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + at)
        at, block = stop, _BLOCK
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def windows(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words that lie within one text.

    Returns ``(values, starts, owners)``: the run's hash, the index of its
    first word and the index of its text.
    """
    total = len(hashes) - length + 1
    if total <= 0:
        none = np.empty(0, dtype=np.int64)
        return np.empty(0, dtype=np.uint64), none, none
    values = hashes[:total].copy()
    for k in range(1, length):
        values *= np.uint64(0xD6E8FEB86659FD93)
        values += hashes[k:k + total]
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:total]
    starts = np.flatnonzero(np.arange(total) + length <= bounds[owners + 1])
    return mix(values[starts]), starts, owners[starts]
