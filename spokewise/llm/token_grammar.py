"""Token ids stored as grammar-compressed shards that decode from any document.

Documents are tokenised in ascending doc_id order and cut into shards. In each shard, frequent pairs
of neighbouring ids are replaced by new symbols again and again, as in Re-Pair: a rule says which two
symbols a new one stands for. A round replaces all frequent pairs at once; where two of them overlap,
the more frequent one wins. Rounds go on until no pair is frequent. No symbol spans two documents.

A shard is one Parquet row. Its ``payload`` holds, as little-endian 32-bit integers: magic number,
first new symbol, numbers of rules, symbols and documents; the rules (two symbols each); the number of
ids that each rule expands to; the symbols; and for each document its first symbol and its number of
ids. With these, one document decodes without the ones before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.arrow_words import slices
from spokewise.llm.tokens import encoder

MAGIC = 0x52505231
SHARD_IDS = 1_000_000
#: Bytes of text encoded at once for a shard. A word is looked up once in each slice, so larger slices take less time.
WRITTEN_BYTES = 2_000_000
#: A pair is frequent from so many occurrences on, and gets a rule where a round can replace so many of them.
LEAST_COUNT, LEAST_REPLACED = 6, 3
COUNTER_BITS = 20
#: An odd factor whose products have well mixed leading bits.
SPREADING = np.uint64(0x9E3779B97F4A7C15)
SHARD_COLUMNS = "part int, shard int, n_ids long, doc_ids array<long>, payload binary"


def ranked_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The frequent values, most frequent first; where they occur; and which of them is there.

    Hashed counters leave out most rare values, and the rest is counted exactly.
    """
    slot = (pairs * SPREADING >> np.uint64(64 - COUNTER_BITS)).astype(np.int32)
    often = np.flatnonzero((np.bincount(slot, minlength=1 << COUNTER_BITS) >= LEAST_COUNT)[slot])
    found = pa.array(pairs[often]).dictionary_encode()
    values, number = found.dictionary.to_numpy(), found.indices.to_numpy()
    exact = np.bincount(number, minlength=len(values))
    order = np.flatnonzero(exact >= LEAST_COUNT)
    # Equally frequent pairs come in mixed order: in that of the text, each would beat its neighbour, and few were replaced.
    order = order[np.lexsort((values[order] * SPREADING, -exact[order]))]
    rank = np.full(len(values), len(order))
    rank[order] = np.arange(len(order))
    rank = rank[number]
    chosen = np.flatnonzero(rank < len(order))
    return values[order], often[chosen], rank[chosen]


def replaceable(where: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the frequent pairs at the ascending places ``where`` are replaced: no two overlap, and lower ranks win.

    A symbol that repeats itself gives a run of equal pairs, of which every other one is taken.
    """
    touching, number = np.diff(where) == 1, np.arange(len(where))
    beaten = np.append(False, touching & (rank[:-1] < rank[1:])) | np.append(touching & (rank[1:] < rank[:-1]), False)
    same = np.append(False, touching & (rank[1:] == rank[:-1]))
    run = np.maximum.accumulate(np.where(same, 0, number))
    return ~beaten & ((number - run) % 2 == 0)


def compress(ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """Grammar-compress documents of the given sizes, whose ids follow each other."""
    first_new = symbol = int(ids.max(initial=0)) + 1
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(ids), dtype=bool)  # whether a symbol ends a document
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    rules, lengths = np.zeros((0, 2), dtype=np.uint32), np.ones(first_new, dtype=np.uint32)
    # Where a frequent pair may begin: anywhere at first, then where one was left or a new symbol came in.
    maybe = ~last
    while True:
        places = np.flatnonzero(maybe)
        chosen, where, rank = ranked_pairs(symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1])
        if not len(chosen):
            break
        where = places[where]
        taken = replaceable(where, rank)
        # The most frequent pair is always taken often enough, so every round replaces something.
        taken &= (np.bincount(rank[taken], minlength=len(chosen)) >= LEAST_REPLACED)[rank]
        at = where[taken]
        used, number = np.unique(rank[taken], return_inverse=True)
        new = np.stack([chosen[used] >> np.uint64(32), chosen[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        symbols[at], last[at] = symbol + number, last[at + 1]
        maybe[:] = False
        maybe[where] = maybe[at - 1] = True
        maybe &= ~last
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols, last, maybe = symbols[stays], last[stays], maybe[stays]
        rules, lengths = np.concatenate([rules, new]), np.append(lengths, lengths[new].sum(1, dtype=np.uint32))
        symbol += len(new)
    starts = np.zeros(len(sizes), dtype=np.uint32)
    begins = np.cumsum(np.append(0, lengths[symbols]))
    starts[:] = np.searchsorted(begins, np.cumsum(sizes) - sizes)
    head = np.array([MAGIC, first_new, len(rules), len(symbols), len(sizes)])
    return b"".join(x.astype("<u4").tobytes() for x in (head, rules.ravel(), lengths[first_new:], symbols, starts, sizes))


class Shard:
    """Reads a compressed shard."""

    def __init__(self, payload: bytes):
        data = np.frombuffer(payload, dtype="<u4")
        if data[0] != MAGIC:
            raise ValueError("not a shard of token ids")
        self.first_new, rules, symbols, docs = (int(x) for x in data[1:5])
        ends = np.cumsum([5, 2 * rules, rules, symbols, docs, docs])
        self.rules, self.lengths, self.symbols, self.starts, self.sizes = (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
        self.rules = self.rules.reshape(-1, 2)

    def sizes_of(self, symbols: np.ndarray) -> np.ndarray:
        """The number of token ids that each symbol stands for."""
        new = symbols >= self.first_new
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[new] = self.lengths[symbols[new] - self.first_new]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The token ids that the symbols stand for; each is put in its place, which the stored lengths give."""
        ends = np.cumsum(self.sizes_of(symbols))
        at = np.append(0, ends)[:-1]
        ids = np.empty(ends[-1] if len(ends) else 0, dtype=np.uint32)
        while len(symbols):
            new = symbols >= self.first_new
            ids[at[~new]] = symbols[~new]
            left, right = self.rules[symbols[new] - self.first_new].T
            at = np.concatenate([at[new], at[new] + self.sizes_of(left)])
            symbols = np.concatenate([left, right])
        return ids

    def document(self, number: int) -> np.ndarray:
        """The ids of one document; no other is decoded."""
        end = self.starts[number + 1] if number + 1 < len(self.starts) else len(self.symbols)
        return self.expand(self.symbols[self.starts[number] : end])


def _write(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        part, shard = TaskContext.get().partitionId(), 0
        ids, sizes, doc_ids = [], [], []

        def row() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            payload = compress(flat, np.concatenate(sizes))
            values = [[part], [shard], [len(flat)], [[x for many in doc_ids for x in many]], [payload]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], SHARD_COLUMNS.replace(",", "").split()[::2])

        for batch in batches:
            for rows in slices(batch, size=WRITTEN_BYTES):
                found, counts = encode(rows["text"])
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
                doc_ids.append(rows["doc_id"].to_pylist())
                if sum(map(len, ids)) >= SHARD_IDS:
                    yield row()
                    ids, sizes, doc_ids, shard = [], [], [], shard + 1
        if ids:
            yield row()

    return run


def write_token_shards(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Tokenise ``docs`` (``doc_id, text``; null texts are empty) into compressed shards under ``path``.

    Every document is followed by ``end_id``. Shards follow ``doc_id`` through their columns ``part``
    and ``shard``; rows without doc_id come first, and rows with the same doc_id in any order.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write(sent, end_id), SHARD_COLUMNS).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = Shard(row["payload"])
            flat = shard.expand(shard.symbols).astype("<u4")
            ends = np.cumsum(shard.sizes, dtype=np.int64)
            starts = ends - shard.sizes
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * len(ends), pa.int32()),
                "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "offset": pa.array(starts),
                "n_tokens": pa.array(shard.sizes, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(flat[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
            })


def read_token_documents(spark, path: str) -> DataFrame:
    """Decode the shards under ``path``: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each written part
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("shard_start")).join(parts, "part")
    decoded = shards.select("part", "shard", "doc_ids", "payload").mapInArrow(
        _read, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    )
    start = F.col("part_start") + F.col("shard_start") + F.col("offset")
    return decoded.join(starts, ["part", "shard"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
