"""Words of whole Arrow text columns as 64-bit hashes, found with a few numpy passes over the raw UTF-8 bytes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return. Equal words
have equal hashes in every process, so hashes can be counted and joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C13
_ALL_BITS = (1 << 64) - 1
_RNG = np.random.Generator(np.random.PCG64(20240917))
_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _VALUES.copy()
_LOWERED[65:91] = _VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[i for i in range(128) if not chr(i).isalnum() and i not in SPACES]] = 32
_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = values ^ (values >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of several texts: hashes, byte ranges in ``data``, and where each text's words begin and end."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_bytes: np.ndarray

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the texts' n+1 offsets in them; null is the empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def plain(column: pa.Array) -> pa.Array:
    """The texts with ASCII punctuation turned into spaces."""
    data, offsets = text_buffer(column)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_PLAIN[data])])


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return _LOWER_BYTES[data]


def byte_set(members: bytes) -> np.ndarray:
    """A table that tells of each byte whether it is one of ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash for each range of bytes, equal for equal bytes wherever they stand; ranges are in order and don't overlap.

    The bytes are read in blocks, so memory follows the number of ranges and not that of bytes.
    """
    powers, inverse = _power_tables(CHUNK_BYTES + 1)
    before, after = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    back = np.ones(len(starts), np.uint64)
    values = _LOWERED if lower else _VALUES
    sums = np.zeros(CHUNK_BYTES + 1, np.uint64)
    total, scale, unscale = 0, 1, 1
    for at in range(0, len(data) + 1, CHUNK_BYTES):
        part = data[at:at + CHUNK_BYTES]
        np.cumsum(values[part] * powers[:len(part)], out=sums[1:len(part) + 1])
        for places, found in ((starts, before), (ends, after)):
            a, b = np.searchsorted(places, (at, at + CHUNK_BYTES))
            found[a:b] = sums[places[a:b] - at] * np.uint64(scale) + np.uint64(total)
            if places is starts:
                back[a:b] = inverse[places[a:b] - at] * np.uint64(unscale)
        total = (total + int(sums[len(part)]) * scale) & _ALL_BITS
        scale = scale * int(powers[CHUNK_BYTES]) & _ALL_BITS
        unscale = unscale * int(inverse[CHUNK_BYTES]) & _ALL_BITS
    return mix((after - before) * back)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, keep: np.ndarray, separator: bytes) -> pa.Array:
    """For each text, its ranges of bytes marked in ``keep``, with the one-byte ``separator`` between them.

    Text i owns the ranges from offsets[i] to offsets[i + 1]. Ranges are in order, and a byte follows each but a text's last.
    """
    kept = np.flatnonzero(keep)
    places = np.searchsorted(kept, offsets)
    starts, ends = starts[kept], ends[kept]
    followed = np.ones(len(kept), bool)
    followed[places[1:][np.diff(places) > 0] - 1] = False
    data = data.copy()
    data[ends[followed]] = separator[0]
    ends = ends + followed
    sizes = ends - starts
    change = np.zeros(len(data) + 1, np.int8)
    some = sizes > 0
    change[starts[some]] += 1
    change[ends[some]] -= 1
    out = data[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    bounds = np.concatenate([[0], np.cumsum(sizes)])[places]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)])


def find_words(column: pa.Array, lower: bool = False, is_space: np.ndarray = _IS_SPACE) -> Words:
    """Words of every text; ``lower`` hashes A-Z as a-z, ``is_space`` tells which bytes stand between words."""
    data, bounds = text_buffer(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, np.zeros(0, np.uint64), none, none, np.zeros(len(bounds), np.int64), np.diff(bounds))
    in_word = ~is_space[data]
    edge = np.zeros(len(data) + 1, bool)  # a text ends here and the next one begins
    edge[bounds] = True
    first = in_word.copy()
    first[1:] &= ~in_word[:-1] | edge[1:-1]
    last = in_word.copy()
    last[:-1] &= ~in_word[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    return Words(data, range_hashes(data, starts, ends, lower), starts, ends, np.searchsorted(starts, bounds), np.diff(bounds))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive entries, whatever text they belong to."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    powers = _power_tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[0][:len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers[1][:len(words) - length + 1])


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text; a longer text stays whole, alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
