"""Words of a text, as column expressions and as hashed arrays.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"

_SPACE_TABLE = np.zeros(256, dtype=bool)
_SPACE_TABLE[[ord(c) for c in SPACES]] = True


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), "")


def count_words(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.size(words(text)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


#: An odd base, so that its powers can be inverted modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of every text, in one array, and each text's first index.

    The second array has one more entry than there are texts.  Words are
    compared in lower case; null texts have none.
    """
    texts = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACE_TABLE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(raw)]
    first[edges] = inside[edges]  # a text may begin right after another's last word
    starts = np.flatnonzero(first)
    # A word's hash is the sum of its bytes' values times powers of the base,
    # taken per word so that equal words agree wherever they stand.
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)
    place = np.arange(len(raw), dtype=np.int64)
    place -= np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(raw)]))
    powers = _powers(_BASE, int(place.max()) + 2)
    terms = _BYTE_VALUES[raw] * powers[place]
    terms[~inside] = 0
    hashes = np.add.reduceat(terms, starts) if len(starts) else np.empty(0, np.uint64)
    return mix(hashes + lengths.astype(np.uint64)), np.searchsorted(starts, bounds)


def shingle_hashes(words_: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and each text's first index.

    A text with fewer words has one shingle of all its words, or none if it has none.
    """
    counts = np.diff(bounds)
    powers = _powers(0xD6E8FEB86659FD93, size)
    full = np.zeros(max(0, len(words_) - size + 1), np.uint64)
    for k in range(size):
        full += words_[k:len(full) + k] * powers[k]
    per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.r_[0, np.cumsum(per_text)]
    index = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], per_text)
    out = np.zeros(len(index), np.uint64)
    whole = np.repeat(counts >= size, per_text)
    out[whole] = full[index[whole]]
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        own = words_[bounds[t]:bounds[t + 1]]
        out[out_bounds[t]] = (own * powers[:len(own)]).sum(dtype=np.uint64)
    return mix(out), out_bounds


def slices(texts: pa.Array, max_bytes: int = 1 << 21) -> list[tuple[int, int]]:
    """Cut a column into runs of whole texts of about ``max_bytes``, to bound the arrays made of them."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(texts)]
    return [(int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
