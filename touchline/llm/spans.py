"""Hashes of many byte ranges of one buffer at once."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

from touchline.llm.words import mix, prefix_hashes

# Longer ranges are hashed one by one, so that work arrays never depend on the length of a range.
SHORT = 64
_BLOCK = 1 << 19


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[starts[i]:ends[i]]``, for ranges in ascending order of their starts; never 0."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        stop = int(np.searchsorted(starts, origin + _BLOCK))
        first = starts[at:stop] - origin
        last = np.minimum(ends[at:stop] - origin, first + SHORT)
        sums, down = prefix_hashes(data[origin:origin + _BLOCK + SHORT])
        hashes[at:stop] = mix((sums[last] - sums[first]) * down[first])
        at = stop
    for i in np.flatnonzero(ends - starts > SHORT):
        digest = blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8)
        hashes[i] = int.from_bytes(digest.digest(), "little")
    hashes[hashes == 0] = 1
    return hashes
