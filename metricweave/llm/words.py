"""Words and shingles of whole Arrow text columns, hashed in numpy.

A word is a run of bytes other than the ASCII white space characters
(``[^\\x20\\x09-\\x0D]+``); A-Z count as a-z. Hashes have 64 bits and are the
same in every process, so they can be grouped and joined in Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[65:91] += np.uint64(32)
_CODES[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 1 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and the offsets where its texts begin and end.

    Null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    if not len(column):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends in ``data``, and the index of each text's first word (one more at the end)."""
    apart = np.zeros(len(data) + 1, dtype=bool)
    apart[offsets] = True
    space = _SPACE[data]
    before, after = apart[:-1].copy(), apart[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word: a polynomial of its bytes, modulo 2^64."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # in blocks, as a byte takes 24 bytes here
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK_BYTES, "right")))
        begin, end = starts[first], ends[last - 1]
        own = starts[first:last] - begin
        place = np.arange(end - begin) - np.repeat(own, np.diff(own, append=end - begin))
        powers = np.full(place.max() + 1, _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        hashes[first:last] = np.add.reduceat(_CODES[data[begin:end]] * powers[place], own)
        first = last
    return mixed(hashes)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and the bounds of the texts in them.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    count = np.diff(bounds)
    left = np.repeat(bounds[1:], count) - np.arange(len(words))
    rolled = words.copy()
    for ahead in range(1, size):
        rolled *= _BASE
        rolled[:-ahead] += np.where(left[:-ahead] > ahead, words[ahead:], np.uint64(0))
    whole = left >= size
    short = np.flatnonzero((count > 0) & (count < size))
    whole[bounds[short]] = True
    return mixed(rolled[whole]), np.concatenate([[0], np.cumsum(np.where(count >= size, count - size + 1, count > 0))])
