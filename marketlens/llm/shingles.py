"""Word shingle hashes of whole texts, computed on the UTF-8 bytes of Arrow string columns.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; ``A-Z`` count as ``a-z``.  Every step works on the flat bytes of many texts at
once, so the cost per text is a few array passes whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; bounds the working arrays (about 40 bytes per text byte).
BLOCK_BYTES = 2_000_000

#: An odd multiplier and its inverse modulo 2**64, the base of the rolling word hash.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection, so it adds no collisions)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE_CODES = mix(_LOWER + np.uint64(1))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``block_bytes``: first row, end row, bytes, row offsets in the bytes.

    A null text has no bytes.  A text longer than the block is a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, everything[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``codes[start:end]`` of well-mixed 64-bit codes, equal for equal content anywhere."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, len(codes) + 1)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for every text the position of its first word (one more at the end)."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _SPACE[data]
    # A text's end also ends its word: word starts are found per byte, given the byte before belongs to the same text.
    start = ~gap[1:-1] & gap[:-2]
    inner = offsets[1:-1]
    inner = inner[inner < len(data)]
    start[inner] = ~gap[1:-1][inner]
    end = ~gap[1:-1] & gap[2:]
    before = inner[inner > 0] - 1
    end[before] = ~gap[1:-1][before]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return span_hashes(_BYTE_CODES[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct ``size``-word shingles, ascending, and each text's first position.

    A text of fewer words has one shingle, the whole sequence; a text without words has none.
    """
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(n_shingles)])
    owner = np.repeat(np.arange(len(counts)), n_shingles)
    position = np.arange(at[-1]) - at[owner] + first[owner]
    hashes = np.zeros(len(position), dtype=np.uint64)
    length = np.minimum(counts, size)[owner]
    for k in range(size):
        inside = length > k
        step = words[np.minimum(position + k, max(len(words) - 1, 0))]
        hashes = np.where(inside, mix(hashes * np.uint64(BASE) + step + np.uint64(k + 1)), hashes)
    # Texts follow each other already, so each is sorted in its place, which is much faster than sorting all by text and hash.
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        hashes[start:end].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    owner, hashes = owner[keep], hashes[keep]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))
