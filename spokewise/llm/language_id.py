"""Language of documents from Bloom filters that answer for all languages at once.

A filter's slots hold one bit for each language instead of a single bit. Looking up an n-gram reads
a few slots and joins them with AND: the result has a bit for every language that contains the
n-gram. The bits of all n-grams of a text are counted by language, the hits that a filter of that
fill gives by chance are taken off, and the language with most hits left wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.llm.arrow_words import ALPHANUMERIC, mix, slices, text_buffer

#: Documents learned from, at most about so many for each language, chosen by a hash of their id.
TRAINING_DOCS = 2_000
#: A language contains an n-gram that this share of its documents has, and that no other language has
#: several times as often.
MIN_SHARE, MIN_OF_BEST = 0.01, 0.25
HASHES, SLOTS_PER_GRAM = 3, 12
#: N-grams looked up together; their places in the filter take several times the memory of the texts.
GRAMS_AT_ONCE = 1 << 17
UNDETERMINED = "und"
#: A text with so many n-grams is in none of the learned languages if these contain a smaller share of them.
JUDGED_GRAMS, KNOWN_SHARE = 40, 0.2

LETTERS = ALPHANUMERIC.copy()
LETTERS[ord("0") : ord("9") + 1] = False


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte windows of lower-cased texts, as integers, and each text's first window.

    What isn't a letter counts as a blank. Windows that hold two blanks or more are zero.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("").cast(pa.string())), "   ", " ")
    data, offsets = text_buffer(padded)
    data = np.where(LETTERS[data], data, 0x20).astype(np.uint32)
    out = np.zeros(len(data), dtype=np.uint32)
    blanks = np.zeros(len(data), dtype=np.uint8)
    n = max(0, len(data) - 3)
    for i in range(4):
        out[:n] = (out[:n] << np.uint32(8)) | data[i : n + i]
        blanks[:n] += data[i : n + i] == 0x20
    out[blanks > 1] = 0
    return out, offsets


def _gram_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, the n-grams seen and in how many documents."""
    for batch in batches:
        for part in slices(batch):
            values, offsets = grams(part["text"])
            langs = part["lang"].to_pylist()
            for lang in set(langs):
                own = [np.unique(values[a:b]) for x, a, b in zip(langs, offsets[:-1], offsets[1:], strict=True) if x == lang]
                seen, counts = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "gram": pa.array(seen, pa.int64()), "docs": pa.array(counts, pa.int64())})


class LanguageFilter:
    """Bloom filter with a bit for each language in every slot."""

    def __init__(self, languages: list[str], common: int, members: list[tuple[int, list[int]]]):
        """``common``: the language to name where a text shows none; ``members``: n-grams with their languages' numbers."""
        self.languages, self.common = languages, common
        self.size = max(64, SLOTS_PER_GRAM * len(members))
        self.slots = np.zeros((-(-len(languages) // 64) or 1, self.size), dtype=np.uint64)
        values = np.array([g for g, _ in members], dtype=np.uint32)
        for number in range(len(languages)):
            own = values[[number in langs for _, langs in members]] if members else values
            for places in self.places(own):
                self.slots[number // 64][places] |= np.uint64(1 << number % 64)
        self.by_chance = np.array([self.bit(self.slots, i).mean() ** HASHES for i in range(len(languages))])

    def places(self, values: np.ndarray) -> list[np.ndarray]:
        mixed = mix(values.astype(np.uint64) + np.uint64(1))
        return [((mixed >> np.uint64(21 * i)) & np.uint64((1 << 21) - 1)) * np.uint64(self.size) >> np.uint64(21) for i in range(HASHES)]

    @staticmethod
    def bit(masks: np.ndarray, number: int) -> np.ndarray:
        return (masks[number // 64] >> np.uint64(number % 64)) & np.uint64(1)

    def masks(self, values: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of the languages that contain it."""
        masks = np.empty((len(self.slots), len(values)), dtype=np.uint64)
        for start in range(0, len(values), GRAMS_AT_ONCE):
            part = values[start : start + GRAMS_AT_ONCE]
            found = np.bitwise_and.reduce([self.slots[:, p.astype(np.int64)] for p in self.places(part)])
            found[:, part == 0] = 0
            masks[:, start : start + GRAMS_AT_ONCE] = found
        return masks

    def foreign(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts are long enough to judge and have hardly an n-gram of any language; none if there is no language."""
        looked, known = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (values != 0, self.masks(values).any(0)))
        return (looked >= JUDGED_GRAMS) & (known < KNOWN_SHARE * looked) & bool(self.languages)

    def hits(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the n-grams that the language contains, less those expected by chance."""
        masks = self.masks(values)
        looked = np.diff(np.concatenate([[0], np.cumsum(values != 0)])[offsets])
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for i, chance in enumerate(self.by_chance):
            count = np.diff(np.concatenate([[0], np.cumsum(self.bit(masks, i), dtype=np.int64)])[offsets])
            out[:, i] = np.maximum(0, count - looked * chance) / max(1e-9, 1 - chance)
        return out


def learn_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageFilter:
    """Fit a filter on the rows of ``docs`` (``doc_id, text, lang``) that have a text and a language."""
    known = docs.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilter([], 0, [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, training_docs / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]).select("lang", "text")
    chosen = chosen.repartition(16, F.xxhash64("text"))
    languages = sorted(counts)
    of = {lang: min(n, training_docs) for lang, n in counts.items()}
    sizes = F.create_map(*[F.lit(x) for lang, n in of.items() for x in (lang, float(n))])
    seen = chosen.mapInArrow(_gram_documents, "lang string, gram long, docs long").where("gram != 0").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
    shares = seen.withColumn("share", F.col("docs") / sizes[F.col("lang")]).where(F.col("share") >= MIN_SHARE)
    found = shares.groupBy("gram").agg(F.collect_list(F.struct("lang", "share")).alias("by")).collect()
    number = {lang: i for i, lang in enumerate(languages)}
    members = [
        (r["gram"], [number[x["lang"]] for x in r["by"] if x["share"] >= MIN_OF_BEST * max(y["share"] for y in r["by"])])
        for r in found
    ]
    return LanguageFilter(languages, number[max(counts, key=lambda x: (counts[x], x))], sorted(members))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*model.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for part in slices(batch):
                hits = model.value.hits(*grams(part["text"]))
                lettered = pc.match_substring_regex(part["text"].fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
                total = hits.sum(1)
                best = np.where(total > 0, hits.argmax(1) if hits.shape[1] else 0, model.value.common)
                score = np.where(total > 0, hits.max(1, initial=0) / np.maximum(total, 1e-9), 0.0)
                best = np.where(lettered, best, -1) if hits.shape[1] else np.full(len(part), -1)
                found = {"lang_pred": pa.array(languages[best], pa.string()), "score": pa.array(np.where(best < 0, 0.0, score), pa.float64())}
                yield pa.RecordBatch.from_pydict({x: part[x] for x in part.schema.names} | found)

    return run


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents with a ``text``; columns of these names are replaced.

    ``score`` is the language's share of all hits. A text that is null or has no letter is ``und``
    with score 0. A text with letters but without a known n-gram gets the most common language, with
    score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(_predict(sent), schema)


def _in_known_language(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lettered = pc.match_substring_regex(part["text"].fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
                yield part.filter(pa.array(lettered & ~model.value.foreign(*grams(part["text"]))))

    return run


def in_known_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """The documents whose ``text`` has letters and may be in a learned language.

    Short texts stay, since too few n-grams speak against them. Where no language was learned, every
    text with letters stays.
    """
    return docs.mapInArrow(_in_known_language(docs.sparkSession.sparkContext.broadcast(model)), docs.schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
