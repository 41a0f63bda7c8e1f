"""Passages that documents share, found by hashing lines and sentences.

Texts are cut after each line break and after each sentence end that a blank follows. A unit is
normalised to its lower-cased words and hashed. Digests are grouped over all documents; the first
document with a unit, by doc_id, keeps it, and within a document its first place does. Whole lines
are hashed as well: a line that an earlier line repeats is removed whatever its length. Other repeated
sentences are removed where enough of them follow each other, so a short sentence that two texts have
by chance stays in a line that is otherwise new. What was removed is reported by its place in the
original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrow_words import ALPHANUMERIC, cut_words, mix, powers, slices, text_buffer

FACTORS = 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9


@dataclass
class Units:
    """Units of consecutive texts: where they begin, their words and digests, and each text's first unit.

    ``lines`` holds each line's first unit; lines have words and digests of their own.
    """

    data: np.ndarray
    begin: np.ndarray
    words: np.ndarray
    digests: tuple[np.ndarray, np.ndarray]
    first: np.ndarray
    lines: np.ndarray
    line_words: np.ndarray
    line_digests: tuple[np.ndarray, np.ndarray]


def cut_units(texts: pa.Array) -> Units:
    words = cut_words(texts, ALPHANUMERIC)
    data, offsets = text_buffer(texts)
    ends = data == ord("\n")
    lines = np.union1d(np.flatnonzero(ends) + 1, offsets)
    ends[1:] |= (data[1:] == ord(" ")) & np.isin(data[:-1], np.frombuffer(b".!?", np.uint8))
    begin = np.union1d(np.flatnonzero(ends) + 1, offsets)
    lines = np.searchsorted(begin, lines)
    first_word = np.searchsorted(words.start, begin)
    digests, line_digests = [], []
    for base in FACTORS:
        sums = np.append(np.uint64(0), np.cumsum(words.hash * powers(base, len(words.hash)), dtype=np.uint64))
        back = powers(pow(base, -1, 1 << 64), len(words.hash) + 1)
        for found, edges in ((digests, first_word), (line_digests, first_word[lines])):
            found.append(mix((sums[edges[1:]] - sums[edges[:-1]]) * back[edges[:-1]]).view(np.int64))
    first = np.searchsorted(begin, offsets)
    return Units(data, begin, np.diff(first_word), (digests[0], digests[1]), first, lines, np.diff(first_word[lines]), (line_digests[0], line_digests[1]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct units and lines; ``line`` tells whether one of them is a whole line."""
    for batch in batches:
        for part in slices(batch):
            units = cut_units(part["text"])
            h1, h2 = (np.concatenate(x) for x in zip(units.digests, units.line_digests, strict=True))
            line = np.arange(len(h1)) >= len(units.words)
            doc = np.searchsorted(units.first, np.append(np.arange(len(units.words)), units.lines[:-1]), side="right") - 1
            order = np.lexsort((~line, h1, doc))
            new = np.append(True, (np.diff(doc[order]) != 0) | (np.diff(h1[order]) != 0))[: len(order)]
            rows = order[new & (np.append(units.words, units.line_words)[order] > 0)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(doc[rows])), pa.array(h1[rows]), pa.array(h2[rows]), pa.array(line[rows])], ["doc_id", "h1", "h2", "line"]
            )


def _again(digests: np.ndarray, known: pa.Scalar) -> np.ndarray:
    """Which digests came before in the same document or are known from earlier ones."""
    again = np.ones(len(digests), dtype=bool)
    again[np.unique(digests, return_index=True)[1]] = False
    return again | np.isin(digests, known.values.to_numpy(zero_copy_only=False)) if known.is_valid else again


def _runs(chosen: np.ndarray, total: np.ndarray, least: int) -> np.ndarray:
    """The chosen units without runs of fewer than ``least`` words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], chosen, [False]]))).reshape(-1, 2)
    out = np.zeros(len(chosen), dtype=bool)
    for x, y in edges:
        out[x:y] = total[y] - total[x] >= least
    return out


def _remove(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                units = cut_units(part["text"])
                texts, removed, lost = [], [], []
                for a, b, known, known_lines in zip(units.first[:-1], units.first[1:], part["repeated"], part["repeated_lines"], strict=True):
                    words = units.words[a:b]
                    begin = units.begin[a : b + 1]
                    x, y = np.searchsorted(units.lines, (a, b))
                    whole = np.repeat(_again(units.line_digests[0][x:y], known_lines), np.diff(units.lines[x : y + 1]))
                    blank = words == 0  # a unit without words goes with those around it
                    total = np.append(0, np.cumsum(words))
                    gone = _runs(whole | blank, total, 1) | _runs(whole | blank | _again(units.digests[0][a:b], known), total, min_words)
                    runs = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                    keep = np.ones(begin[-1] - begin[0] if b > a else 0, dtype=bool)
                    for x, y in runs:
                        keep[begin[x] - begin[0] : begin[y] - begin[0]] = False
                    text = units.data[begin[0] : begin[-1]] if b > a else units.data[:0]
                    texts.append(text[keep].tobytes().decode())
                    lost.append(sum(int(total[y] - total[x]) for x, y in runs))
                    chars = np.append(0, np.cumsum((text & 0xC0) != 0x80)) if len(runs) else None
                    removed.append([int(chars[begin[i] - begin[0]]) for run in runs for i in run])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "text": pa.array(texts, pa.string()),
                    "removed": pa.array(removed, pa.list_(pa.int64())),
                    "n_removed": pa.array(lost, pa.int64()),
                })

    return run


def remove_repeated_passages(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Remove from ``docs`` (``doc_id, text``) lines and sentences that an earlier document or place has.

    Repeated whole lines always go, other repeated sentences in runs of ``min_words`` words or more.
    Returns a row per document: ``doc_id``, the remaining ``text`` (empty for a null), ``removed``
    (character offsets in the original text where removed stretches start and end, one pair after
    another) and ``n_removed`` (words removed). Rows with the same doc_id keep what they share; a row
    without doc_id is only compared with itself.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    units = docs.where("doc_id is not null").mapInArrow(_digests, "doc_id long, h1 long, h2 long, line boolean")
    shared = (
        units.groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min(F.when(F.col("line"), F.col("doc_id"))).alias("first_line"))
        .where("first < last")
    )
    later = (
        units.join(shared, ["h1", "h2"])
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_set("h1").alias("repeated"), F.collect_set(F.when(F.expr("line and doc_id > first_line"), F.col("h1"))).alias("repeated_lines"))
    )
    return docs.join(later, "doc_id", "left").select("doc_id", "text", "repeated", "repeated_lines").mapInArrow(
        _remove(min_words), "doc_id long, text string, removed array<long>, n_removed long"
    )
