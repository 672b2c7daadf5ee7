"""Words and word shingles of whole texts as 64-bit fingerprints, computed column-wise.

Operators on words need the words of every text, at hundreds of millions of
words per core.  The functions here work on the bytes of a whole Arrow text
column at once: a lookup table lower-cases and marks separators, one cumulative
sum gives every word's polynomial fingerprint, and no Python code runs per word.
Texts are cut nowhere; long columns are processed in blocks of whole texts, so
memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93
_POWERS: dict[int, np.ndarray] = {}

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_LETTER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)

#: Separators of words between white space, of words of letters and digits, and of what stands between those.
SPACES = _SPACE
SYMBOLS = ~(_DIGIT | _LETTER | (_BYTES >= 0x80))
LETTERS = ~SYMBOLS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit (one-to-one)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
#: The same without lower-casing, for operators that compare bytes as they are.
RAW_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text begins (null counts as empty)."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, begins, data = column.buffers()
    begins = np.frombuffer(begins, np.int64 if wide else np.int32) if begins else np.zeros(1, np.int64)
    begins = begins[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[begins[0] : begins[-1]], begins - begins[0]


def blocks(begins: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``size`` bytes each; a longer text stands alone."""
    lo, n = 0, len(begins) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(begins, begins[lo] + size, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def prefix_sums(data: np.ndarray, code: np.ndarray) -> np.ndarray:
    """S with S[j] - S[i] = the fingerprint of data[i:j] times base**i."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte strings from ``begin`` to ``end``; equal strings have equal ones."""
    inverse = powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


def word_hashes(data: np.ndarray, begins: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every lower-cased word, in order, and the index of each text's first word."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(begins), np.int64)
    inside = ~separators[_LOWER[data]]
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(prefix_sums(data, _CODE), begin, end), np.searchsorted(begin, begins)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every run of ``size`` words within a text, and the index of each text's first run.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    n = np.diff(begins)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.concatenate(([0], np.cumsum(count)))
    start = np.repeat(begins[:-1] - out[:-1], count) + np.arange(out[-1])
    length = np.repeat(np.minimum(n, size), count)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = length.astype(np.uint64)
    for k, weight in enumerate(powers(STEP, size + 1)[1:]):
        part = padded[start + k] * weight
        total += np.where(k < length, part, np.uint64(0))
    return mix(total), out


class Lookup:
    """Positions of 64-bit keys in a sorted array; a small table of their lower bits turns most others away."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys & np.uint64((1 << 20) - 1)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the values that are keys, and which key each is."""
        maybe = np.flatnonzero(self.seen[values & np.uint64((1 << 20) - 1)])
        at = np.minimum(np.searchsorted(self.keys, values[maybe]), max(len(self.keys) - 1, 0))
        true = self.keys[at] == values[maybe] if len(self.keys) else np.zeros(0, bool)
        return maybe[true], at[true]


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def add_columns(
    df: DataFrame,
    inputs: Sequence[str],
    keep: Sequence[str],
    added: StructType,
    start: Callable[[], Callable[..., list[pa.Array]]],
) -> DataFrame:
    """``keep`` columns of ``df`` plus the columns ``added``, computed from ``inputs`` batch by batch.

    ``start`` runs once in each task and returns the function that turns a
    batch's input columns into the added ones.  A kept column whose name
    equals an added one (in any case) gives way to it.
    """
    new = {f.name.lower() for f in added}
    keep = [c for c in keep if c.lower() not in new]
    every = list(dict.fromkeys([*keep, *inputs]))
    schema = StructType([*(df.schema[c] for c in keep), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            columns = {c: batch.column(i) for i, c in enumerate(every)}
            made = compute(*(columns[c] for c in inputs))
            yield pa.RecordBatch.from_arrays([*(columns[c] for c in keep), *made], names=schema.names)

    return df.select(*(f"`{c}`" for c in every)).mapInArrow(run, schema)
