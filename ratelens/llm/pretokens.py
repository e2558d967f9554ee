"""Splitting texts into words that byte-level BPE encodes independently.

The split pattern of these tokenizers always begins a new match at some
places: at a single space between two characters that are not white space,
around a single line break, and where punctuation follows a letter or digit.
Texts are cut there, so the ids of a text are those of its words in order,
and equal words are encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratelens.llm.shingles import mix, powers

_SPACE, _ALNUM, _SIGN, _WIDE = 1, 2, 3, 4


def _kinds() -> np.ndarray:
    """Kind of each byte: ASCII white space, letter or digit, other sign, or the start of a wide character.

    White space outside ASCII is C2 85, C2 A0, or three bytes E1 9A xx,
    E2 80 xx, E2 81 xx or E3 80 xx; ``_WIDE`` marks their first bytes.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:0x7F] = _SIGN
    kinds[[code for code in range(128) if chr(code).isalnum()]] = _ALNUM
    kinds[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = _SPACE
    kinds[[0xC2, 0xE1, 0xE2, 0xE3]] = _WIDE
    return kinds


_KINDS = _kinds()
_SECOND_OF_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A])
_BYTE_VALUES = mix(np.arange(2001, 2257, dtype=np.uint64))
_STRETCH = 1 << 18


@dataclass(frozen=True)
class Words:
    """Texts as codes into their distinct words, numbered by first occurrence."""

    vocabulary: list[bytes]
    codes: np.ndarray
    words_per_text: np.ndarray


def word_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Offsets where words begin in the concatenated bytes of texts that begin at ``text_starts``.

    Where a neighbour might be white space outside ASCII the text is not cut,
    which only makes a longer word.
    """
    kinds = _KINDS[codes]
    begins = np.zeros(len(codes), bool)
    begins[1:] = (kinds[1:] == _SIGN) & (kinds[:-1] == _ALNUM)
    at = np.flatnonzero((codes == 0x20) | (codes == 0x0A))
    at = at[(at > 0) & (at < len(codes) - 1)]
    last, second = codes[at - 1], codes[at - 2]
    wide = (second == 0xC2) & ((last == 0xA0) | (last == 0x85))
    wide |= (kinds[at - 3] == _WIDE) & _SECOND_OF_SPACE[second]
    after_text = (kinds[at - 1] != _SPACE) & ~wide
    alone = after_text & (kinds[at + 1] != _SPACE) & (kinds[at + 1] != _WIDE)
    line_break = codes[at] == 0x0A
    begins[at[np.where(line_break, after_text, alone)]] = True
    begins[at[line_break & alone] + 1] = True
    begins[text_starts] = True
    return np.flatnonzero(begins)


def split_words(texts: pa.Array) -> Words:
    """The words of an array of texts; null counts as empty."""
    values = [value or b"" for value in texts.cast(pa.binary()).to_pylist()]
    lengths = np.array([len(value) for value in values], np.int64)
    data = b"".join(values)
    del values
    codes = np.frombuffer(data, np.uint8)
    ends = np.cumsum(lengths)
    starts = word_starts(codes, (ends - lengths)[lengths > 0])
    edges = np.append(starts, len(codes))
    hashes, low = np.zeros(len(starts), np.uint64), 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(edges, edges[low] + _STRETCH, "right")) - 1)
        part = codes[edges[low] : edges[high]]
        up, down = powers(1 << max(19, len(part).bit_length()))
        sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[part] * up[: len(part)]))
        places = edges[low : high + 1] - edges[low]
        hashes[low:high] = (sums[places[1:]] - sums[places[:-1]]) * down[places[:-1]]
        low = high
    hashes = mix(hashes + np.diff(edges).astype(np.uint64))
    order = np.argsort(hashes)
    opens = np.diff(hashes[order], prepend=0) != 0
    opens[:1] = True
    first = np.minimum.reduceat(order, np.flatnonzero(opens)) if len(order) else order
    by_place = np.argsort(first)
    rank = np.empty(len(first), np.uint32)
    rank[by_place] = np.arange(len(first), dtype=np.uint32)
    numbers = np.empty(len(order), np.uint32)
    numbers[order] = rank[np.cumsum(opens) - 1]
    vocabulary = [data[edges[k] : edges[k + 1]] for k in first[by_place].tolist()]
    counts = np.diff(np.append(0, np.searchsorted(starts, ends)))
    return Words(vocabulary, numbers, counts)


def in_parts(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with texts of about ``max_bytes`` at most; a longer text is alone in its batch."""
    for batch in batches:
        lengths = np.array(pc.fill_null(pc.binary_length(batch.column("text")), 0))
        totals, start = np.cumsum(lengths), 0
        while start < len(lengths):
            before = totals[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(totals, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def gather(flat: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs that ``codes`` name; run k has ``counts[k]`` values of ``flat``.

    Also returns the number of values each code gave.
    """
    run_starts = np.cumsum(counts) - counts
    sizes = counts[codes]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(run_starts[codes] - (ends - sizes), sizes) + np.arange(total)], sizes


def per_text(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the sizes of each text's words."""
    totals = np.append(0, np.cumsum(sizes))
    ends = np.cumsum(words)
    return totals[ends] - totals[ends - words]


def as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of 32-bit values as little-endian binary strings."""
    offsets = np.append(0, np.cumsum(sizes)) * 4
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values, "<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(pa.binary())
