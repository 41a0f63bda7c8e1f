"""Benchmark passages in documents, found by multi-pattern search over words.

The patterns are all runs of ``window_words`` consecutive words of the benchmark items. The search is
Wu and Manber's, with words in the place of characters: a shift table, indexed by the hash of the
last two words under the window, tells how far the window may move without missing a pattern; where
it may not move, the hash of those words selects the patterns to test, and the words themselves are
compared. Most words of a clean document are never looked at.

The search advances many stretches of text at once, one vector operation for each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrow_words import ALPHANUMERIC, Words, cut_words, mix, slices
from spokewise.sources.intermediate import stored

#: Patterns searched for in one pass over the documents, which bounds what is sent to the executors.
#: More patterns take more passes.
PATTERNS_PER_PASS = 400_000
#: Words of one stretch that the search walks through.
STRETCH = 256
TABLE_BITS = 20


class Patterns:
    """Shift table and suffix buckets for patterns of the same number of words."""

    def __init__(self, hashes: np.ndarray, numbers: np.ndarray):
        self.numbers, self.length = numbers, hashes.shape[1]
        self.block = min(2, self.length)
        self.factors = np.random.default_rng(3).integers(0, 1 << 63, self.length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shift = np.full(1 << TABLE_BITS, self.length - self.block + 1, dtype=np.int64)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self.slot(self.tail(hashes[:, :end].T)), self.length - end)
        self.suffixes = np.unique(self.tail(hashes.T))
        whole = (hashes * self.factors).sum(1)
        self.order = np.argsort(whole)
        self.whole = whole[self.order]

    def tail(self, words: np.ndarray) -> np.ndarray:
        """Hash of the last block of words; the first axis runs over the words."""
        return words[-1] if self.block == 1 else mix(words[-2] * np.uint64(3) + words[-1])

    @staticmethod
    def slot(tail: np.ndarray) -> np.ndarray:
        return (tail >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions at which a window may end, and the number of the pattern to compare there."""
        h = words.hash
        begins = words.first[:-1] + self.length - 1
        counts = np.maximum(0, words.first[1:] - begins)
        pieces = -(-counts // STRETCH)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(begins, pieces) + piece * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(words.first[1:], pieces))
        found = []
        while len(at):
            tail = self.tail(np.stack([h[at - 1], h[at]]) if self.block == 2 else h[at][None])
            step = self.shift[self.slot(tail)]
            still = step == 0
            if still.any():
                near = np.minimum(np.searchsorted(self.suffixes, tail[still]), len(self.suffixes) - 1)
                found.append(at[still][self.suffixes[near] == tail[still]])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(found) if found else np.zeros(0, np.int64)
        whole = (h[ends[:, None] + np.arange(1 - self.length, 1)] * self.factors).sum(1)
        near = np.minimum(np.searchsorted(self.whole, whole), len(self.whole) - 1)
        same = self.whole[near] == whole
        return ends[same], self.numbers[self.order[near[same]]]


class Matcher:
    """All patterns of one pass, by their number of words."""

    def __init__(self, texts: list[str]):
        self.texts = [t.encode() for t in texts]
        words = cut_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        lengths = np.diff(words.first)
        self.groups = [
            Patterns(words.hash[words.first[:-1][rows, None] + np.arange(n)], rows)
            for n in np.unique(lengths)
            for rows in [np.flatnonzero(lengths == n)]
        ]

    def search(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """First word, end and pattern number of every occurrence."""
        for group in self.groups:
            for end, number in zip(*group.search(words), strict=True):
                start = end - group.length + 1
                if b" ".join(words.text(i) for i in range(start, end + 1)) == self.texts[number]:
                    yield int(start), int(end) + 1, int(number)


def _windows(size: int):
    """The windows of each benchmark item, as words joined by blanks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = cut_words(part["text"], ALPHANUMERIC)
                for item, a, b in zip(part["item_id"].to_pylist(), words.first[:-1], words.first[1:], strict=True):
                    text = [words.text(i).decode() for i in range(a, b)]
                    found = {" ".join(text[i : i + size]) for i in range(max(1, len(text) - size + 1))} if text else set()
                    yield pa.RecordBatch.from_pydict({"pattern": pa.array(found, pa.string()), "item": pa.array([item] * len(found), pa.string())})

    return run


def _scan(patterns, keep_text: bool):
    """Add one pass's occurrences to each document's word ranges and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher([text for text, _ in patterns.value])
        for batch in batches:
            for part in slices(batch):
                words = cut_words(part["text"], ALPHANUMERIC)
                hits: dict[int, tuple[list, set]] = {}
                for row, ranges in enumerate(part["hit_ranges"].to_pylist()):
                    if ranges:
                        hits[row] = list(zip(ranges[::2], ranges[1::2], strict=True)), set(part["items"][row].as_py())
                for start, end, number in matcher.search(words):
                    row = int(np.searchsorted(words.first, start, side="right")) - 1
                    ranges, items = hits.setdefault(row, ([], set()))
                    ranges.append((start - int(words.first[row]), end - int(words.first[row])))
                    items.update(patterns.value[number][1])
                ranges, items = [[]] * len(part), [[]] * len(part)
                for row, (spans, found) in hits.items():
                    merged: list[int] = []
                    for start, end in sorted(spans):
                        if merged and start <= merged[-1]:
                            merged[-1] = max(merged[-1], end)
                        else:
                            merged += start, end
                    ranges[row], items[row] = merged, sorted(found)
                columns = {
                    "doc_id": part["doc_id"],
                    "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "hit_ranges": pa.array(ranges, pa.list_(pa.int64())),
                    "items": pa.array(items, pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_pydict(columns | ({"text": part["text"]} if keep_text else {}))

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Mark the words of ``docs`` (``doc_id, text``) that repeat passages of ``benchmark`` (``item_id, text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A passage is
    ``window_words`` consecutive words of an item, or the whole of a shorter item. Returns a row per
    document: ``doc_id, n_words, n_hit`` (words inside any occurrence), ``hit_ranges`` (start and end
    word numbers of the marked stretches, one pair after another) and ``items`` (ids of the items
    found, as sorted strings). A null text has no words; an item without an id marks words but isn't
    listed.
    """
    spark = docs.sparkSession
    windows = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(_windows(window_words), "pattern string, item string")
    patterns = stored(windows.groupBy("pattern").agg(F.array_sort(F.collect_set("item")).alias("items")), "patterns")
    passes = max(1, -(-patterns.count() // PATTERNS_PER_PASS))
    out = docs.select(
        F.col("doc_id").cast("long"), "text", F.array().cast("array<long>").alias("hit_ranges"), F.array().cast("array<string>").alias("items")
    )
    for i in range(passes):
        part = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(passes)) == i)
        sent = spark.sparkContext.broadcast([(r["pattern"], r["items"]) for r in part.toLocalIterator()])
        schema = "doc_id long, n_words long, hit_ranges array<long>, items array<string>" + ", text string" * (i < passes - 1)
        out = out.mapInArrow(_scan(sent, i < passes - 1), schema)
    hit = F.aggregate("hit_ranges", F.lit(0).cast("long"), lambda total, x: x - total)
    return out.select("doc_id", "n_words", hit.alias("n_hit"), "hit_ranges", "items")
