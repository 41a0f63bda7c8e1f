"""Document operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spokewise.llm import near_dedup, packing
from spokewise.llm.chat_repair import repair_conversations
from spokewise.llm.decontamination import find_benchmark_passages
from spokewise.llm.exact_dedup import exact_duplicates
from spokewise.llm.language_id import identify_languages, learn_languages
from spokewise.llm.line_dedup import remove_repeated_passages
from spokewise.llm.quality import learn_quality, measure_documents, score_quality
from spokewise.llm.secret_scan import find_secrets, trigram_query
from spokewise.llm.token_grammar import LEAST_COUNT, Shard, compress, read_token_documents, write_token_shards
from spokewise.sources.intermediate import new_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, text_sha256 string, node long"
RANDOM = random.Random(5)
VOCABULARY = {
    "en": [a + b for a in "th wh st re an in".split() for b in "er ing ed on at ly".split()],
    "fr": [a + b for a in "éa oi que ai eu mo".split() for b in "eau tion ment elle ère aux".split()],
}


def prose(words, lang="en"):
    return " ".join(RANDOM.choice(VOCABULARY[lang]) + RANDOM.choice(["", "", "", ",", "."]) for _ in range(words))


def changed(text, places):
    words = text.split(" ")
    for i in RANDOM.sample(range(len(words)), places):
        words[i] = "x%d" % RANDOM.randrange(10**6)
    return " ".join(words)


BASE = prose(120)
# Made-up texts: nulls, blanks, one word, signs only, a very long text, copies, near copies and others.
TEXTS = [None, "", " \n\t", "Word", "wORD", "¡!…", "É a É", prose(9_000), BASE, BASE, BASE.upper()]
TEXTS += [changed(BASE, n) for n in (1, 1, 2, 2, 3, 4, 6, 8, 12)] + [prose(40, "fr") for _ in range(6)] + [prose(3)]
TEXTS += [changed(TEXTS[11], 2), changed(TEXTS[13], 2), "a b c d e", "a b c d e f"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, "en", "s", None, "clash", None, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def test_exact_copies(docs):
    groups = defaultdict(list)
    for i, text in texts(docs).items():
        groups[lower(text)].append(i)
    got = by_id(exact_duplicates(docs, capacity=3))
    want = {i: (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {i: tuple(r) for i, r in got.items()} == want
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies_equal_brute_force(docs, size):
    sets = {}
    for i, text in texts(docs).items():
        words = lower(text).split()
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # spreads the smallest id along links until nothing changes
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 5 * len(x & y) >= 4 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_dedup.near_duplicates(docs, size))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(x), group[i], group[i] == i) for i, x in sets.items()
    }


def test_sketches_estimate_similar_sets():
    factors = near_dedup._multipliers(near_dedup.SKETCH_SAMPLES, 17)
    values = near_dedup.mix(np.arange(1, 1001, dtype=np.uint64))
    same = near_dedup.minima(values[:900], factors) == near_dedup.minima(values[100:], factors)
    assert abs(same.mean() - 0.8) < 0.06


def test_benchmark_passages_equal_brute_force(spark, docs):
    found = texts(docs)
    long = next(t for t in found.values() if t and len(t) > 40_000)
    items = [(1, " ".join(BASE.split()[20:45])), (2, "a b c"), (2, "a b c"), (3, None), (4, "…"), (10, long[2000:2400]), (None, "word")]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    patterns = defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        for i in range(max(1, len(words) - 9)) if words else ():
            patterns[tuple(words[i : i + 10])] |= {str(item)} - {"None"}
    got = by_id(find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in found.items():
        words, hit, names = word.findall(lower(text)), set(), set()
        for n in {len(p) for p in patterns}:
            for j in range(len(words) - n + 1):
                if tuple(words[j : j + n]) in patterns:
                    hit |= set(range(j, j + n))
                    names |= patterns[tuple(words[j : j + n])]
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(words), len(hit), sorted(names))


def test_token_shards_round_trip(spark, docs):
    json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    path = new_path(spark, "test-shards")
    write_token_shards(docs, path, json, 1)
    got, start, tokenizer = by_id(read_token_documents(spark, path)), 0, Tokenizer.from_str(json)
    for i, text in sorted(texts(docs).items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_grammar_decodes_single_documents():
    parts = [np.array(RANDOM.choices(range(6), k=n), dtype=np.uint32) for n in (0, 1, 2000, 0, 1, 3000)] + [np.zeros(500, np.uint32)]
    shard = Shard(compress(np.concatenate(parts), np.array([len(x) for x in parts])))
    assert len(shard.symbols) < 3000
    assert all(np.array_equal(shard.document(i), x) for i, x in enumerate(parts))


@pytest.mark.parametrize("kinds", [1, 2, 6, 40])
def test_grammar_leaves_no_frequent_pair(kinds):
    parts = [np.array(RANDOM.choices(range(kinds), k=n), dtype=np.uint32) for n in (900, 1, 0, 2500, 7)]
    shard = Shard(compress(np.concatenate(parts), np.array([len(x) for x in parts])))
    ends = [*shard.starts[1:].tolist(), len(shard.symbols)]
    documents = [shard.symbols[a:b].tolist() for a, b in zip(shard.starts.tolist(), ends, strict=True)]
    pairs = Counter(pair for x in documents for pair in zip(x, x[1:]))
    assert max(pairs.values(), default=0) < LEAST_COUNT
    assert all(np.array_equal(shard.document(i), x) for i, x in enumerate(parts))


def test_secrets_by_leftmost_matches(spark):
    # Made-up credentials.
    rows = [
        (1, "é token=abc123x password: 'tok' AKIA" + "Z" * 16 + " " + "0f" * 12),
        (2, "token=token:abcdefg"), (3, None), (4, "API_KEY = \"a.b-c/d\" AKIAshort"), (None, "secret=zzzzzz"),
    ]
    got = {r["doc_id"]: [(x["kind"], x["start"], x["end"]) for x in r["spans"]] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("assign", 2, 15), ("access", 32, 52), ("hex", 53, 77)], 2: [], 3: [], 4: [("assign", 0, 18)], None: [("assign", 0, 13)]}
    assert trigram_query("[0-9]+") is None and trigram_query("ab?cde") == ("and", [("or", [("and", ["abc", "bcd", "cde"]), ("and", ["acd", "cde"])])])


def test_repeated_passages_go_and_offsets_hold(spark):
    shared = "One two three four five. Six seven eight nine ten."
    rows = [(1, f"Start here.\n{shared}\nEnd."), (2, f"Été. {shared} Other words."), (3, "Start here. Own text."), (4, None), (5, f"{shared}\n{shared}")]
    got = by_id(remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1]["text"] == rows[0][1] and got[3]["text"] == rows[2][1] and got[4]["text"] == got[5]["text"] == ""
    assert got[2]["text"] == "Été. Other words." and got[2]["removed"] == [5, 5 + len(shared) + 1]


def test_short_lines_stay_once(spark):
    rows = [(1, "First text.\nAll rights reserved.\nAgain.\nAgain."), (2, "Second text.\nall rights reserved"), (3, "All rights reserved. Third text.\nAgain.\nLast.")]
    got = by_id(remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["text"] for i, r in got.items()} == {
        1: "First text.\nAll rights reserved.\nAgain.\n", 2: "Second text.\n", 3: "All rights reserved. Third text.\nLast."
    }


def test_best_widths_equal_all_choices():
    lengths, counts = np.array([1, 4, 5, 9, 20]), np.array([10, 3, 8, 2, 1])
    waste = lambda widths: sum(n * (min(w for w in widths if w >= x) - x) for x, n in zip(lengths, counts, strict=True))
    best = min(waste([a, b, 20]) for a in lengths for b in lengths)
    assert waste(packing.best_widths(lengths, counts, 3)) == best


def test_packing_keeps_every_token(spark):
    lengths = spark.createDataFrame([(i, n) for i, n in enumerate([1, 5, 70, 64, 200, 3, 3, 3])], "doc_id long, n_tokens long")
    got = packing.pack(lengths, max_tokens=64, buckets=3, batch_tokens=128).collect()
    tokens, batches = defaultdict(int), defaultdict(int)
    for r in got:
        assert r["length"] <= r["width"]
        tokens[r["doc_id"]] += r["length"]
        batches[r["width"], r["task"], r["batch"]] += r["width"]
    assert tokens == {r["doc_id"]: r["n_tokens"] for r in lengths.collect()} and max(batches.values()) <= 128
    assert packing.pack(lengths.limit(0)).count() == 0


def test_conversations_become_legal(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", None), (1, 2, "assistant", None), (2, 0, "assistant", "hi"), (None, 0, "Human", "q")]
    rows += [(3, i, ("user", "assistant")[i % 2], str(i)) for i in range(3001)]  # spans four parts
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("part").collect()
    whole = defaultdict(str)
    for r in got:
        whole[r["conv_id"]] += r["text"]
    assert whole[1] == "<|im_start|>user\na\n\nb<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    for text in whole.values():
        roles = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert roles == ["user", "assistant"] * (len(roles) // 2) and text.count("<|im_end|>\n") == len(roles)
    assert whole[3].count("<|im_start|>") == 3002


def test_languages_of_unseen_texts(spark):
    rows = [(i, prose(30, lang), lang) for i in range(80) for lang in ("en", "fr")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, prose(12), "en"), (2, prose(12, "fr"), "fr"), (3, None, "und"), (4, "12 !?", "und")]
    got = identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang_pred string"), model).collect()
    assert [r["lang_pred"] for r in got] == [x for _, _, x in new]
    none = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in identify_languages(spark.createDataFrame(new, "doc_id long, text string, x string"), none).collect()} == {"und"}


def test_pipeline_keeps_known_languages(spark):
    greek = "το γρήγορο άλογο τρέχει μέσα στο δάσος "
    rows = [(i, prose(30, lang), lang) for i in range(40) for lang in ("en", "fr")] + [(100, greek * 5, None), (101, "12 !?", "en"), (102, "άλογο", None), (103, None, "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ids = lambda docs: {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert ids(frame) == {*range(40), 102}
    assert ids(frame.withColumn("lang", F.lit(None).cast("string"))) == {*range(40), 100, 102}


def test_pipeline_drops_rows_not_ids(spark, tmp_path):
    a, b, c, d = (prose(60) for _ in range(4))
    passage = " ".join(d.split()[10:30])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = lambda stage, rows: sorted((r["doc_id"] or 0, r["text"]) for r in stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect())
    near = a + " end"
    assert left(corpus_pipeline.distinct_texts, [(5, a), (5, b), (9, a), (None, c), (None, c), (None, b), (7, d), (7, d)]) == sorted([(5, b), (9, a), (0, c), (7, d)])
    assert left(corpus_pipeline.distinct_contents, [(5, near), (5, b), (3, a), (None, c), (None, c + " end"), (None, a)])[1:] == sorted([(3, a), (5, b)])
    assert left(corpus_pipeline.without_benchmark, [(5, d), (5, b), (None, d), (None, c)]) == sorted([(5, b), (0, c)])


def test_quality_of_unseen_texts(spark):
    rows = [(i, prose(60) if i % 2 else " | ".join(prose(60).upper().split()), "en", "s", 1) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame = measure_documents(frame)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(1, None)], "doc_id long, quality int")
    got = by_id(score_quality(frame, learn_quality(frame, labels)))
    assert np.mean([got[i]["kept"] == bool(i % 2) for i in range(120, 240)]) > 0.95
    assert all(r["kept"] for r in score_quality(frame, learn_quality(frame, labels.limit(0))).collect())


def test_sources_with_a_common_beginning_differ(spark):
    sites = [RANDOM.randrange(40) for _ in range(1200)]
    rows = [(i, "same text", "en", f"https://site{site}.example", 1) for i, site in enumerate(sites)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame = measure_documents(frame)
    labels = spark.createDataFrame([(i, sites[i] % 2) for i in range(800)], "doc_id long, quality int")
    got = by_id(score_quality(frame, learn_quality(frame, labels)))
    assert all((r["metadata_score"] > 0.5) == bool(sites[i] % 2) for i, r in got.items())


def test_every_language_has_a_weight_of_its_own(spark):
    # Made-up language names, more than any small table of slots could tell apart.
    langs = [RANDOM.randrange(150) for _ in range(3000)]
    rows = [(i, None, f"lang{lang}", None, None) for i, lang in enumerate(langs)] + [(None, None, None, None, None)] * 3
    frame = measure_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    labels = spark.createDataFrame([(i, langs[i] % 2) for i in range(2400)], "doc_id long, quality int")
    found = score_quality(frame, learn_quality(frame, labels)).collect()
    assert len(found) == len(rows)
    right = [(r["metadata_score"] > 0.5) == bool(langs[r["doc_id"]] % 2) for r in found if r["doc_id"] is not None]
    assert np.mean(right) > 0.99


def test_views_teach_each_other_about_new_sources(spark):
    # Labels cover one source only; what other sources are worth shows in their texts.
    def page(good):
        return prose(60) if good else " | ".join(prose(60).upper().split())

    rows = [(i, page(i % 2), "en", "labelled", 1) for i in range(200)]
    rows += [(200 + i, page(i % 4 < 2), "en", "fine" if i % 4 < 2 else "poor", 1) for i in range(400)]
    frame = measure_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = learn_quality(frame, labels)
    weights = dict(zip(model.sources.tolist(), model.views[1].own[1:], strict=True))
    fine, poor = (weights[x] for x in spark.range(1).select(F.xxhash64(F.lit("fine")), F.xxhash64(F.lit("poor"))).first())
    assert fine > 1 and poor < -1
