"""Words and word shingles of whole Arrow batches of texts, as arrays of 64-bit hashes.

A word is a run of bytes other than space and tab to carriage return; A-Z count as
a-z.  All work is vectorised over runs of texts of about ``CHUNK_BYTES`` bytes, so a
task's memory follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C55
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on uint64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, bytes, start of each text and the end); NULL reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, raw[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row]
        row = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (plus the total)."""
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(bounds), dtype=np.int64)
    space = _SPACE[data]
    before = np.empty(n, dtype=bool)
    before[0] = True
    before[1:] = space[:-1]
    before[bounds[:-1][bounds[:-1] < n]] = True
    after = np.empty(n, dtype=bool)
    after[-1] = True
    after[:-1] = space[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    return starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's lower-cased bytes, wherever the word stands."""
    n = len(data)
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * _powers_of(_BASE, n), out=prefix[1:])
    back = _powers_of(pow(_BASE, -1, 1 << 64), n)
    return mix((prefix[ends] - prefix[starts]) * back[starts])


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text its sorted distinct hashes of ``width`` successive words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    starts, ends, first = word_spans(data, bounds)
    words = word_hashes(data, starts, ends)
    count = max(len(words) - width + 1, 0)
    runs = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        runs = runs * np.uint64(_BASE) + words[i : i + count]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            keep = np.empty(len(own), dtype=bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for w in words[a:b]:
                whole = whole * np.uint64(_BASE) + w
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def parity_sketches(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of 64-bit numbers per set of hashes: each bit tells whether an odd number of them fall on it."""
    out = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    if sets:
        own = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = mix(np.concatenate(sets) ^ np.uint64(_BASE)) % np.uint64(bits)
        np.bitwise_xor.at(out, (own, (at >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (at & np.uint64(63)))
    return out.view(np.int64)


def differing_bits(sketch: str, bits: int) -> Column:
    """In how many of their ``bits``, a power of two, the sketches of x and y in this column differ."""
    differ = [F.bit_count(F.col(f"x.{sketch}")[i].bitwiseXOR(F.col(f"y.{sketch}")[i])) for i in range(bits // 64)]
    while len(differ) > 1:  # a chain of so many additions would take Spark very long to analyse
        differ = [a + b for a, b in zip(differ[::2], differ[1::2], strict=True)]
    return differ[0]


def may_be_similar(bits: int, percent: int) -> Column:
    """Whether sets x and y can have the Jaccard similarity, by their sizes ``n_shingles`` and ``parity`` sketches.

    Only an element that one set lacks can make the sketches differ, and in one bit at most, so
    no similar pair is lost.  ``bits`` is a power of two.
    """
    return differing_bits("parity", bits) * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)
