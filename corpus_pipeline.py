"""From raw documents to training batches: language, copies, near copies, benchmark passages, packing.

Each stage takes ``(spark, docs, root)`` and returns what it keeps of ``docs``, with the columns of
``documents``; the last returns the batches. ``run`` stores every stage's result before the next one
reads it, so a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.decontamination import find_benchmark_passages
from spokewise.llm.exact_dedup import exact_duplicates
from spokewise.llm.jobs import table, tokenizer_json
from spokewise.llm.language_id import in_known_language, learn_languages
from spokewise.llm.near_dedup import near_duplicates
from spokewise.llm.packing import pack, token_lengths
from spokewise.sources.intermediate import stored


#: A file holds fewer rows than this power of two.
ROW_BITS = 40


def numbered(docs: DataFrame) -> DataFrame:
    """The documents as ``row, document``: a unique number, since doc_ids can be missing or repeated, and all columns.

    The number is the row's place in its file, so it is the same whenever the files are read and no text is
    stored again. Documents that don't come straight from Parquet files are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(place["file_path"].alias("file"), place["row_index"].alias("at"), F.struct("*").alias("document"))
    except AnalysisException:
        return numbered(stored(docs, "documents"))
    files = sorted(r["file"] for r in rows.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(x, i << ROW_BITS) for i, x in enumerate(files)], "file string, first long")
    return rows.join(F.broadcast(numbers), "file").select((F.col("first") + F.col("at")).alias("row"), "document")


def by_row(rows: DataFrame) -> DataFrame:
    """Each row as a document of its own."""
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` but for the dropped ones (``row``)."""
    return rows.join(dropped, "row", "left_anti").select("document.*")


def one_of_each(rows: DataFrame, found: DataFrame, group: str, stays: Column) -> DataFrame:
    """The documents of ``rows`` that are alone in their group, and of each other group the row that ``stays`` picks.

    ``found`` has each row as ``doc_id``, the row that represents its group in the column ``group``, and
    whether it is that row as ``kept``.
    """
    others = stored(found.where("not kept").select(F.col("doc_id").alias("row"), F.col(group).alias("group")), "copies")
    members = others.unionByName(others.select(F.col("group").alias("row"), "group").distinct())
    members = members.join(rows.select("row", F.col("document.doc_id").cast("long").alias("doc_id")), "row")
    staying = members.groupBy("group").agg(stays.alias("row")).select("row")
    return without(rows, members.select("row").join(staying, "row", "left_anti"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the languages that documents declare; texts in others and texts without letters go."""
    return in_known_language(docs, learn_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id."""
    rows = numbered(docs)
    return one_of_each(rows, exact_duplicates(by_row(rows)), "keep_id", F.max(F.struct("doc_id", "row"))["row"])


def distinct_contents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id: five-word shingles, similarity 0.8 or more."""
    rows = numbered(docs)
    return one_of_each(rows, near_duplicates(by_row(rows)), "component_id", F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"])


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no ten-word passage of the benchmark."""
    rows = numbered(docs)
    found = find_benchmark_passages(by_row(rows), table(spark, root, "benchmark"))
    return without(rows, found.where("n_hit > 0").select(F.col("doc_id").alias("row")))


def training_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All remaining documents in batches of similar token lengths."""
    return pack(token_lengths(docs, tokenizer_json()))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmark passages", without_benchmark),
    ("packing", training_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the batches."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
