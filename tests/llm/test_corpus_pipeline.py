"""Stages of the corpus pipeline on odd documents: extra columns, empty tables, missing and repeated ids."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, distinct_contents, distinct_texts, without_benchmark

#: Made-up prose long enough to be told apart.
STORY = "the quick brown fox jumps over the lazy dog while seven wise owls watch from old trees near a calm river at night"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, document int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), f"own {n}", n) for n, (i, t) in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("a", STORY)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_a_stage_decides_by_row_and_keeps_all_columns(spark, root, tmp_path):
    docs = documents(spark, [(5, "one text"), (5, "other text"), (9, "ONE text"), (None, "other text"), (None, "third"), (7, None)])
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    for frame in (docs, spark.read.parquet(str(tmp_path / "docs"))):  # from memory and from files
        left = distinct_texts(spark, frame, root)
        assert left.schema == docs.schema
        assert {r["row"] for r in left.collect()} == {"own 1", "own 2", "own 4", "own 5"}


def test_near_copies_and_benchmark_passages_go(spark, root):
    near = documents(spark, [(4, STORY + " and more words " + STORY[::-1]), (3, STORY + " and more words " + STORY[::-1] + " end"), (8, "clean words")])
    assert {r["doc_id"] for r in distinct_contents(spark, near, root).collect()} == {3, 8}
    assert {r["doc_id"] for r in without_benchmark(spark, near, root).collect()} == {8}


def test_no_documents(spark, root):
    docs = documents(spark, [])
    for name, stage in STAGES[:-1]:
        assert stage(spark, docs, root).schema == docs.schema and stage(spark, docs, root).count() == 0, name
    assert STAGES[-1][1](spark, docs, root).count() == 0


def test_run_packs_what_the_stages_keep(spark, root):
    documents(spark, [(i, f"{STORY.split()[i]} number {i} stands alone") for i in range(9)] + [(20, STORY), (21, "12345")]).write.parquet(f"{root}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()} == set(range(9))
