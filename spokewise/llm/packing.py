"""Batches of documents of similar length, with as little padding as possible.

Documents are measured in tokens, and longer ones are cut to the longest sequence a model takes. A
histogram of all lengths is enough to find the best bucket widths exactly: dynamic programming over
the distinct lengths minimises the padding of all sequences. Inside a bucket, batches are filled up
to a budget of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.arrow_words import slices
from spokewise.llm.tokens import encoder
from spokewise.sources.intermediate import stored

#: Sequences numbered together; a bucket with more is dealt to several tasks, each of which may leave
#: one batch that isn't full.
SEQUENCES_PER_TASK = 20_000


def best_widths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket widths that pad sequences least; ``lengths`` ascend, ``counts`` says how many have each."""
    many = np.append(0, np.cumsum(counts, dtype=np.int64))
    tokens = np.append(0, np.cumsum(lengths * counts, dtype=np.int64))
    n = len(lengths)
    least = np.full(n + 1, np.iinfo(np.int64).max // 4, dtype=np.int64)
    least[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        after, cut = least.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            padded = least[:j] + lengths[j - 1] * (many[j] - many[:j]) - (tokens[j] - tokens[:j])
            i = int(padded.argmin())
            if padded[i] < after[j]:
                after[j], cut[j] = padded[i], i
        least = after
        cuts.append(cut)
    widths, j = [], n
    for cut in reversed(cuts):
        if cut[j] < j:
            widths.append(int(lengths[j - 1]))
            j = int(cut[j])
    return widths[::-1]


def _measure(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(encode(part["text"])[1] + 1, pa.int64())], ["doc_id", "n_tokens"])

    return run


def token_lengths(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokens of each document (``doc_id, text``), with one for its end: ``doc_id, n_tokens``."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure(sent), "doc_id long, n_tokens long")


def pack(lengths: DataFrame, max_tokens: int = 4096, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Deal documents (``doc_id, n_tokens``) to batches.

    A document of more than ``max_tokens`` becomes several sequences. Returns a row per sequence:
    ``doc_id``, ``start`` and ``length`` (the tokens it holds), ``width`` (the bucket's, to which it is
    padded), ``task`` and ``batch``; these three name a batch, which holds at most ``batch_tokens``
    tokens with padding, or one sequence. No document is left out; one without tokens has no sequence.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(max_tokens).cast("long")))
    sequences = lengths.where("n_tokens > 0").select("doc_id", "n_tokens", starts.alias("start"))
    sequences = stored(sequences.select("doc_id", "start", F.least(F.lit(max_tokens), F.col("n_tokens") - F.col("start")).alias("length")), "sequences")
    histogram = sequences.groupBy("length").count().orderBy("length").collect()  # a row for each length at most
    widths = best_widths(*(np.array([r[i] for r in histogram], dtype=np.int64) for i in (0, 1)), buckets)
    width = reduce(lambda so_far, w: F.when(F.col("length") <= w, w).otherwise(so_far), reversed(widths), F.lit(max_tokens)).cast("long")
    tasks = {w: -(-sum(r["count"] for r in histogram if low < r["length"] <= w) // SEQUENCES_PER_TASK) for low, w in zip([0, *widths], widths, strict=False)}
    several = reduce(lambda so_far, w: F.when(F.col("width") == w, tasks[w]).otherwise(so_far), widths, F.lit(1))
    dealt = sequences.withColumn("width", width).withColumn("task", F.pmod(F.xxhash64("doc_id", "start"), several.cast("long")))
    number = F.row_number().over(Window.partitionBy("width", "task").orderBy("doc_id", "start")) - 1
    return dealt.withColumn("batch", F.floor(number / F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("width")))))
