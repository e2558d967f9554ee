"""Word shingles and MinHash values of texts, computed with numpy.

A word is a run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return), with A-Z
lower-cased.  Bytes of other scripts are taken as they are, so the rule does
not depend on a Unicode version.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
# Texts are hashed in pieces of about this many bytes, cut at white space.
PIECE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(WHITE_SPACE)] = 0
    return values


@lru_cache(maxsize=4)
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the hash multiplier and of its inverse."""
    up, down = np.ones(count, np.uint64), np.ones(count, np.uint64)
    up[1:], down[1:] = np.uint64(_MULTIPLIER), np.uint64(_INVERSE)
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _pieces(data: bytes):
    start = 0
    while len(data) - start > PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(data) and data[end] not in WHITE_SPACE:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a UTF-8 text, in order."""
    found = []
    for piece in _pieces(data):
        codes = np.frombuffer(piece, np.uint8)
        values = _byte_values()[codes]
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = values != 0
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        up, down = powers(1 << max(12, len(codes).bit_length()))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(values * up[: len(codes)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(found)


def shingle_set(data: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_MULTIPLIER) + hashes[k : k + count]
    found = np.sort(mix(total))
    return found[np.append(True, found[1:] != found[:-1])]


@lru_cache(maxsize=4)
def _hash_functions(count: int) -> np.ndarray:
    spread = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_INVERSE))
    return (spread >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def minwise_tokens(shingles: np.ndarray, count: int, block: int = 4096) -> np.ndarray:
    """For each of ``count`` hash functions, the smallest value it gives to a shingle.

    Two sets agree in a token with a probability equal to their Jaccard
    similarity.  An empty set has only zeros.
    """
    if not len(shingles):
        return np.zeros(count, np.uint32)
    factors = _hash_functions(count)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(keys), block):
        np.minimum(least, (keys[at : at + block, None] * factors).min(axis=0), out=least)
    return least
