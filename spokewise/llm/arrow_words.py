"""Words of Arrow text columns as numpy arrays, without a Python object for each word.

A slice of a text column is lower-cased (A-Z only), cut into words by a byte class and hashed in a
few vector operations. Bytes above 0x7F always belong to a word in the classes used here, so cutting
UTF-8 bytes cuts the same words as cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; the working arrays take about 60 times as much, in each of an executor's workers.
SLICE_BYTES = 500_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Letters, digits and every character outside ASCII, after lower-casing.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = ALPHANUMERIC[ord("a") : ord("z") + 1] = ALPHANUMERIC[0x80:] = True

#: Everything but space and the control characters from tab to carriage return.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[0x20] = NOT_BLANK[0x09:0x0E] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2^64; kept for the next slice."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(1, n, 2 * len(_powers.get(base, ()))), base, dtype=np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at ``starts``, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def numbered_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``np.unique`` with first places and inverse, but only the distinct values are sorted."""
    found = pa.array(values).dictionary_encode()
    distinct, number = found.dictionary.to_numpy(), found.indices.to_numpy()
    first = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))
    order = np.argsort(distinct)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return distinct[order], first[order], rank[number]


@dataclass
class Words:
    """Words of consecutive documents: bytes, byte ranges, 64-bit hashes, and where each document's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()

    def texts(self, chosen: np.ndarray) -> list[str]:
        """The chosen words, of a class without line feeds."""
        sizes = self.end[chosen] - self.start[chosen] + 1
        lines = np.append(self.data, np.uint8(0x0A))[spread(self.start[chosen], sizes)]
        lines[np.cumsum(sizes) - 1] = 0x0A
        return lines.tobytes().decode().split("\n")[:-1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text array and the offset of each text in them; a null is an empty text."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def cut_words(texts: pa.Array, kind: np.ndarray, lower: bool = True) -> Words:
    """Lower-case a text array (A-Z) and cut it into maximal runs of the byte class ``kind``."""
    data, offsets = text_buffer(texts)
    data = LOWER[data] if lower else data
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = kind[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a text's first character never continues the text before
    start = np.flatnonzero(begins)
    stops = ~inside[1:] | np.append(begins[1:], True)
    end = np.flatnonzero(inside[:-1] & stops) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    sums[1:] = data  # and on in place: each copy would take eight times the memory of the texts
    sums[1:] += np.uint64(1)
    sums[1:] *= powers(_BASE, len(data))
    np.cumsum(sums, out=sums)
    hashes = mix((sums[end] - sums[start]) * powers(_INVERSE, len(data) + 1)[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` text bytes; a longer text comes alone and whole."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
