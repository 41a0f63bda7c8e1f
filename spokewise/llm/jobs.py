"""Runnable document jobs: each takes a session and a folder of tables and returns a DataFrame.

``root`` holds ``documents``, ``benchmark``, ``labels`` and ``conversations`` as
``<root>/<table>.parquet``. The tokenizer file is ``word_bpe_49k.json`` in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.centroids import cluster_vectors
from spokewise.llm.chat_repair import repair_conversations
from spokewise.llm.decontamination import find_benchmark_passages
from spokewise.llm.exact_dedup import exact_duplicates
from spokewise.llm.filter_audit import audit_filters
from spokewise.llm.language_id import held_out, identify_languages, learn_languages
from spokewise.llm.line_dedup import remove_repeated_passages
from spokewise.llm.near_dedup import near_duplicates
from spokewise.llm.packing import pack, token_lengths
from spokewise.llm.quality import learn_quality, measure_documents, score_quality
from spokewise.llm.secret_scan import BASE_RULES, find_secrets
from spokewise.llm.token_grammar import read_token_documents, write_token_shards
from spokewise.llm.word_lexicon import decode_documents, encode_documents
from spokewise.sources.intermediate import new_path, stored

END_ID = 1


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def chat_formatting(spark: SparkSession, root: str) -> DataFrame:
    """All conversations, repaired to legal turn orders and rendered for training."""
    return repair_conversations(table(spark, root, "conversations"))


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat ten-word passages of benchmark items, and of which items."""
    found = find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_ranges",
    )


def exact_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the copy that stays in its place."""
    return exact_duplicates(table(spark, root, "documents"))


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written as compressed shards and described from what the files hold."""
    path = new_path(spark, "token-shards")
    write_token_shards(table(spark, root, "documents"), path, tokenizer_json(), END_ID)
    return read_token_documents(spark, path)


def near_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(table(spark, root, "documents"), shingle_words=4, percent=80)


def passage_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines and sentences that earlier documents have."""
    return remove_repeated_passages(table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document by kind, with a digest of their places."""
    found = find_secrets(table(spark, root, "documents"))
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]

    def places(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("spans", lambda x: x["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select("doc_id", *counts, places("spans").alias("spans"), F.sha2(places(base), 256).alias("base_sha256"))


def length_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to batches of similar token lengths."""
    return pack(token_lengths(table(spark, root, "documents"), tokenizer_json()))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    measured = stored(measure_documents(table(spark, root, "documents")), "quality-measures")
    return score_quality(measured, learn_quality(measured, table(spark, root, "labels")))


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that declare one."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def centroid_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen clusters of all embedding vectors, after three rounds."""
    return cluster_vectors(table(spark, root, "embeddings"), dimensions=64, clusters=16, rounds=3)


def filter_interaction_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source, in all 120 orders."""
    return audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' token ids and of the texts that these decode to."""
    encoded = stored(encode_documents(table(spark, root, "documents"), tokenizer_json()), "token-ids")
    found = decode_documents(encoded, tokenizer_json())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
