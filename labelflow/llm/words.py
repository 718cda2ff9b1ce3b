"""Word and shingle hashes for batches of texts, computed with NumPy.

Words are runs of bytes other than space and the control characters 9 to 13, with
A-Z lower-cased.  Each word's hash is a polynomial over its bytes taken from running
sums, so a batch is hashed in a few array passes, whatever the lengths of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
BATCH_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    size = BATCH_BYTES + (1 << 16)
    while size < n:
        size *= 2
    return _powers(size)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums s with s[j] - s[i] = sum of byte * base**position over i <= position < j."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def slices(texts: Sequence[bytes | None], most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``most`` bytes; a longer text is a range of its own."""
    return size_slices([len(t or b"") for t in texts], most)


def size_slices(sizes: Sequence[int], most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    start = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > most:
            yield start, i
            start, total = i, 0
        total += n + 1
    if start < len(sizes):
        yield start, len(sizes)


def sized_words(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and lengths in bytes of all words in order, and the number of words before
    each text (one more entry than texts)."""
    joined = b"\n".join([t or b"" for t in texts]).lower() + b"\n"
    data = np.frombuffer(joined, np.uint8)
    word = ~_IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([False], word)).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    total = running_hash(data)
    hashes = mix((total[end] - total[start]) * powers(len(data) + 1)[1][start])
    firsts = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    return hashes, end - start, np.searchsorted(start, firsts)


def word_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """:func:`sized_words` without the lengths."""
    hashes, _, at = sized_words(texts)
    return hashes, at


def shingle_sets(texts: Sequence[bytes | None], width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``width``-word shingles.  A shorter
    text is one shingle; a text without words has none."""
    words, at = word_hashes(texts)
    factor = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(words) - width + 1
    joined = np.zeros(max(n, 0), np.uint64)
    for j in range(width if n > 0 else 0):
        joined += words[j : j + n] * factor[j]
    joined = mix(joined)
    out = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(joined[a : b - width + 1]))
        elif b > a:
            out.append(mix(np.array([(words[a:b] * factor[: b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
