"""Many texts at once as one flat byte array: blocks of bounded size, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

#: Maps A-Z to lower case and every ASCII character other than a letter or digit to a space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:48] = FOLD[58:65] = FOLD[91:97] = FOLD[123:128] = 32
FOLD[65:91] += 32


@dataclass
class Block:
    """Rows first to last (exclusive) of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The UTF-8 bytes of a string column, block by block; a null counts as an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of symbols[start:stop] for each pair; equal spans have equal hashes anywhere."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(symbols) + 1)[:-1], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * powers(_INVERSE, len(symbols) + 1)[starts])


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` neighbouring bytes; equal bytes have equal hashes anywhere."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(_INVERSE, len(data))[: max(0, len(data) - size + 1)])


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, word starts, word stops, and the number of words before each text.

    A word is a longest run of ASCII letters, digits and non-ASCII characters within a text.
    """
    folded = FOLD[block.data]
    inside = np.zeros(len(folded) + 2, bool)
    inside[1:-1] = folded != 32
    begins = inside[1:] & ~inside[:-1]
    ends = begins ^ (inside[1:] ^ inside[:-1])
    cuts = block.offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    starts = np.flatnonzero(begins)
    return folded, starts, np.flatnonzero(ends), np.searchsorted(starts, block.offsets)


def runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these lengths laid end to end: each element's group and its place in the group."""
    group = np.repeat(np.arange(len(lengths)), lengths)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def in_held_out_third(key: Column) -> Column:
    """True for ids kept out of training, so that accuracy can be measured on them."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1
