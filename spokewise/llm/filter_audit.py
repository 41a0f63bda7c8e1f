"""What each quality filter removes, for every order in which the filters could run.

A document's failures are a set of filters, kept as a bit mask, and documents with equal masks behave
alike in every order. So each part of the corpus is counted once by mask, and all orders follow from
these counts.

One filter fails copies: texts that a document with a smaller id has too. Most texts occur once, and a
counting Bloom filter finds most of those without comparing texts. Every text adds one to two counters;
each task sums its own counters, and the shuffle merges them. A text that has a counter of 1 is unique.
Only the others may be repeats, and only they are shuffled, to find the smallest id of each whole text.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.sources.intermediate import stored

#: The filters by letter; a document's mask has bit i if it fails the i-th. E fails copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: The Bloom filter has so many words of 64 counters for each document.
WORDS_PER_DOCUMENT = 4
#: Counters above 1 go to every task if there are at most so many words of them, at 16 bytes each; more are joined.
BROADCAST_WORDS = 2_000_000


def failures(text: Column) -> Column:
    """The mask of the filters that a text fails by itself.

    A: fewer than 50 words. B: under 65% of the words are distinct. C: over 5% capitals A-Z. D: one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return reduce(Column.__add__, [F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)])


class CountingBloom:
    """The counters of a Bloom filter that exceed 1, for the column ``hash`` of ``rows``."""

    def __init__(self, rows: DataFrame):
        self.words = max(1, WORDS_PER_DOCUMENT * rows.count())
        counted = rows.select(self.word().alias("word"), F.explode(F.array(*self.places())).alias("place"))
        merged = counted.groupBy("word", "place").agg(F.count("*").alias("n")).where("n > 1")
        marks = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place")))
        self.repeated = stored(merged.groupBy("word").agg(marks.alias("marks")), "repeated-counters")
        if self.repeated.count() <= BROADCAST_WORDS:
            self.repeated = F.broadcast(self.repeated)

    def word(self) -> Column:
        return F.pmod(F.shiftright("hash", 12), F.lit(self.words))

    @staticmethod
    def places() -> list[Column]:
        """Two different counters in the text's word."""
        first = F.pmod("hash", F.lit(64)).cast("int")
        return [first, (first + 1 + F.pmod(F.shiftright("hash", 6), F.lit(63)).cast("int")) % 64]

    def possible_repeats(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``hash`` may occur more than once; none that does is missing."""
        own = reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), x) for x in self.places()])
        return rows.join(self.repeated, (self.word() == F.col("word")) & (F.col("marks").bitwiseAND(own) == own), "left_semi")


def failed_filters(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id, part, text``): ``doc_id, part`` and the ``mask`` of all filters that it fails."""
    docs = docs.withColumn("hash", F.xxhash64("text"))
    measured = stored(docs.select("doc_id", "part", "hash", failures(F.col("text")).alias("mask")), "filter-masks")
    bloom = CountingBloom(measured)
    firsts = bloom.possible_repeats(docs).groupBy("hash", "text").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.select("doc_id", "hash", F.lit(True).alias("first")).distinct()
    copies = bloom.possible_repeats(measured.where("doc_id is not null")).join(firsts, ["doc_id", "hash"], "left_anti")
    copies = copies.select("doc_id", "hash", F.lit(COPY).alias("copy")).distinct()
    masks = measured.join(copies, ["doc_id", "hash"], "left")
    return masks.select("doc_id", "part", (F.col("mask") + F.coalesce("copy", F.lit(0))).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what every filter removes from ``docs`` (``doc_id, source, text``) in all orders of the filters.

    ``labels`` has ``doc_id, quality, toxic``; of several labels of a document, one that says 1 counts. A
    null text is empty, and a null source belongs to the part ``''``. Rows without doc_id are neither copies
    nor originals and have no label; rows with one doc_id and equal texts aren't copies of each other.

    Returns a row for each ``part`` (source), ``filter_order`` (letters) and ``step`` (from 1), with counts of
    the part's documents: ``kept`` after the step; ``removed`` by it; ``redundant``, which fail its filter but
    were removed before; ``unique_fails``, which fail no other filter; ``good_lost`` and ``toxic_lost``, removed
    with quality 1 and toxic 1; ``shapley``, what its filter removes, summed over all orders.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    known = [F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("int").alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*known)
    counts = failed_filters(docs).join(labels, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("all"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    )

    def left(column: str) -> Column:
        """Documents that stay when a set of filters has run, by the set's mask."""
        stay = [F.sum(F.when(F.col("mask").bitwiseAND(F.lit(ran)) == 0, F.col(column)).otherwise(0)) for ran in range(1 << len(FILTERS))]
        return F.array(*stay).alias(column)

    only = F.array(*[F.sum(F.when(F.col("mask") == 1 << i, F.col("all")).otherwise(0)) for i in range(len(FILTERS))])
    parts = counts.groupBy("part").agg(*map(left, ("all", "good", "toxic")), only.alias("only"))

    orders = ",".join(map("".join, permutations(FILTERS)))
    steps = parts.withColumn("filter_order", F.explode(F.split(F.lit(orders), ","))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    ran = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    before = reduce(Column.__add__, [F.when(F.contains(ran, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(FILTERS)])
    steps = steps.withColumns({"letter": letter, "before": before, "number": F.instr(F.lit(FILTERS), letter) - 1})
    steps = steps.withColumn("own", F.call_function("shiftleft", F.lit(1), F.col("number")))

    def removed(column: str) -> Column:
        return F.get(column, F.col("before")) - F.get(column, F.col("before") + F.col("own"))

    steps = steps.select(
        "part",
        "filter_order",
        "step",
        "letter",
        F.get("all", F.col("before") + F.col("own")).alias("kept"),
        removed("all").alias("removed"),
        (F.get("all", F.lit(0)) - F.get("all", F.col("own")) - removed("all")).alias("redundant"),
        F.get("only", F.col("number")).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
    )
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")
