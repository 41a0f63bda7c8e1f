"""Token ids through a lexicon of frequent words, and texts back from token ids.

The most frequent words of a corpus are tokenised once and compiled into an automaton that shares equal
beginnings and equal endings (a minimal acyclic transducer). Every edge adds a number, and the sum along a
word's path is the word's place in the table of ids. The automaton is one file that Spark hands to every
executor, whose workers map it into memory and share the pages. Words that it lacks are merged by the
tokenizer itself, once in each worker, so the ids are always the tokenizer's own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.arrow_words import NOT_BLANK, Words, cut_words, slices, spread
from spokewise.llm.tokens import TextEncoder, encoder
from spokewise.sources.intermediate import new_path, stored

#: The lexicon holds at most so many words, the most frequent ones of at most so many bytes.
LEXICON_WORDS, WORD_BYTES = 100_000, 40
#: Other words that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Bytes of text encoded and tokens decoded at once. Two of an executor's workers take under a gigabyte with these.
ENCODED_BYTES, DECODED_IDS = 500_000, 200_000
PARTS = ("edges", "targets", "skips", "final", "starts", "ids")


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal automaton of distinct ``words`` in ascending order; its last state is the first to enter.

    ``edges`` holds 256 times an edge's state plus its byte, ascending; ``targets`` the state it leads to;
    ``skips`` how many words come before those that go on through it; ``final`` says which states end a word.
    """
    states: dict[tuple, int] = {}  # what follows a state -> its number, so that equal endings are one state
    below: list[int] = []  # words that a state leads to
    path: list[tuple[bool, list]] = [(False, [])]

    def close(depth: int, last: bytes) -> None:
        """Number the states of the last word's path beyond ``depth``."""
        while len(path) > depth:
            ends, edges = path.pop()
            state = states.setdefault((ends, *edges), len(states))
            if state == len(below):
                below.append(ends + sum(below[target] for _, target in edges))
            if path:
                path[-1][1].append((last[len(path) - 1], state))

    before = b""
    for word in words:
        close(len(commonprefix([before, word])) + 1, before)
        path += [(False, []) for _ in range(len(word) - len(path) + 1)]
        path[-1] = (True, path[-1][1])
        before = word
    close(1, before)
    states[(None, *path[0][1])] = len(states)  # the first state stays apart and has the largest number

    rows = []
    for (ends, *edges), state in states.items():
        skipped = int(bool(ends))
        for byte, target in edges:
            rows.append((state * 256 + byte, target, skipped))
            skipped += below[target]
    edges = np.array(rows, dtype=np.int32).reshape(-1, 3).T
    return dict(zip(PARTS[:4], [*edges, np.array([bool(ends) for ends, *_ in states], dtype=np.int32)], strict=True))


class Lexicon:
    """A compiled lexicon, mapped from its file."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype="<i4", mode="r")
        ends = np.cumsum(np.append(len(PARTS), data[: len(PARTS)]))
        self.edges, self.targets, self.skips, self.final, self.starts, self.ids = (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))

    def places(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each word (a byte range of ``data``), or -1 for words that the lexicon lacks."""
        out = np.full(len(start), -1, dtype=np.int64)
        at, state, number = np.arange(len(start) if len(self.edges) else 0), len(self.final) - 1, 0
        state, number = np.full(len(at), state), np.full(len(at), number)
        length = 0
        while len(at):
            ended = end[at] - start[at] == length
            whole = ended & (self.final[state] == 1)
            out[at[whole]] = number[whole]
            at, state, number = at[~ended], state[~ended], number[~ended]
            key = state * 256 + data[start[at] + length]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            there = self.edges[edge] == key
            at, state, number = at[there], self.targets[edge[there]], number[there] + self.skips[edge[there]]
            length += 1
        return out


def lexicon_bytes(words: list[str], encode: TextEncoder) -> bytes:
    """A lexicon file: the sizes of its parts, then the parts, as little-endian 32-bit integers."""
    texts = sorted({x.encode() for x in words})
    ids, sizes = encode.encode_texts([x.decode() for x in texts])
    parts = compile_words(texts) | {"starts": np.append(0, np.cumsum(sizes)), "ids": ids}
    return b"".join(x.astype("<i4").tobytes() for x in (np.array([len(parts[p]) for p in PARTS]), *(parts[p] for p in PARTS)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=ENCODED_BYTES):
            words = cut_words(part["text"], NOT_BLANK, lower=False)
            _, first, counts = np.unique(words.hash, return_index=True, return_counts=True)
            short = words.end[first] - words.start[first] <= WORD_BYTES
            texts = [words.text(i) for i in first[short]]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts[short], pa.int64())], ["word", "n"])


def build_lexicon(docs: DataFrame, tokenizer_json: str, size: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of all texts in ``docs``, at most ``size``, and hand them to the executors.

    Words whose counts differ by less than a tenth may get in together or not at all. Returns the
    file's name.
    """
    spark = docs.sparkSession
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts.where("n > 1").withColumn("level", F.floor(8 * F.log2("n")).cast("int")), "word-counts")
    least, held = 0, 0
    for r in counts.groupBy("level").count().orderBy(F.desc("level")).collect():  # at most 504 levels
        held += r["count"]
        if held > size:
            least = r["level"] + 1
            break
    words = [r["word"] for r in counts.where(F.col("level") >= least).select("word").collect()]
    path = new_path(spark, "lexicon")
    _write_file(spark, path, lexicon_bytes(words, encoder(tokenizer_json)))
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def _write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one file to the folder that all executors share, whatever its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(content)
    finally:
        out.close()


@lru_cache(maxsize=2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def encode_words(words: Words, lexicon: Lexicon, encode: TextEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and the number of each document's ids."""
    distinct, first, number = np.unique(words.hash, return_index=True, return_inverse=True)
    places = lexicon.places(words.data, words.start[first], words.end[first])
    new = np.flatnonzero(places < 0)
    if len(encode.known) > REMEMBERED:
        encode.forget()
    unknown = new[~np.isin(distinct[new], encode.known, assume_unique=True)]
    encode.learn([words.text(i).decode() for i in first[unknown]], distinct[unknown])
    merged = np.searchsorted(encode.known, distinct[new])
    at, count = lexicon.starts[places].astype(np.int64), np.diff(lexicon.starts, append=0)[places].astype(np.int64)
    at[new], count[new] = len(lexicon.ids) + encode.at[merged], encode.size[merged]
    store = np.append(lexicon.ids, encode.store.astype(np.int32))
    return store[spread(at[number], count[number])], np.diff(np.append(0, np.cumsum(count[number]))[words.first])


def _encode(tokenizer, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value)
        for batch in batches:
            for part in slices(batch, size=ENCODED_BYTES):
                if encode.by_word:
                    ids, counts = encode_words(cut_words(part["text"], NOT_BLANK, lower=False), _lexicon(name), encode)
                else:
                    ids, counts = encode.encode_texts(part["text"].fill_null("").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    return run


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of ``docs`` (``doc_id, text``), without special tokens: a row ``doc_id, ids`` for each row.

    Null and empty texts have no ids. Tokenizers that keep white space get whole texts instead of words.
    """
    name = build_lexicon(docs, tokenizer_json)
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(sent, name), "doc_id long, ids array<int>")


def decoder(tokenizer_json: str) -> Callable[[list[int]], str]:
    """What turns ids into text. Tokenizers without a decoder join their tokens by blanks."""
    tokenizer = encoder(tokenizer_json).tokenizer
    if tokenizer.decoder is not None:
        return partial(tokenizer.decode, skip_special_tokens=False)
    tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return lambda ids: " ".join([tokens[i] for i in ids])


def _decode(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(tokenizer.value)
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, DECODED_IDS + (ends[at - 1] if at else 0), side="right")))
                part = batch.slice(at, to - at)
                texts = [decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])
                at = to

    return run


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add to ``encoded`` (``doc_id, ids``) the text ``decoded`` that the ids stand for, special tokens included."""
    sent = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    return encoded.select("doc_id", "ids").mapInArrow(_decode(sent), "doc_id long, ids array<int>, decoded string")
