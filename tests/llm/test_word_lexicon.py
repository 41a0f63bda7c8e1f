"""The word lexicon: an automaton that answers as a dictionary does, and ids and texts as the tokenizer gives them."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokewise.llm.word_lexicon import compile_words, decode_documents, encode_documents, Lexicon, lexicon_bytes
from spokewise.llm.tokens import encoder


def tokenizer_file(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("seed", range(4))
def test_automaton_finds_its_words_and_no_other(tmp_path, seed):
    draw = random.Random(seed)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(1, 6))) for _ in range(seed * 60)})
    (tmp_path / "lexicon").write_bytes(lexicon_bytes(words, encoder(tokenizer_file())))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    asked = words + ["".join(draw.choices("abéx", k=draw.randint(1, 9))) for _ in range(200)]
    texts = [x.encode() for x in asked]
    ends = np.cumsum([len(x) for x in texts])
    found = lexicon.places(np.frombuffer(b"".join(texts), np.uint8), np.append(0, ends[:-1]), ends)
    numbers = {x: i for i, x in enumerate(sorted(x.encode() for x in words))}
    assert found.tolist() == [numbers.get(x, -1) for x in texts]


def test_automaton_is_minimal():
    words = sorted(a + b + c for a in (b"re", b"un", b"") for b in (b"do", b"make", b"tie") for c in (b"", b"s", b"ing"))
    states = {frozenset(w[i:] for w in words if w[:i] == x[:i]) for x in words for i in range(len(x) + 1)}
    assert len(compile_words(words)["final"]) == len(states)


#: Made-up texts with what tokenizers treat specially.
TEXTS = [
    None, "", "   ", "Hello wOrld, it's fine", "a\x0b\x1cb c d", "é ́x", "12ab 3 <|endoftext|> x<|startoftext|>y", "漢字 ☃ 👩‍👩‍👧",
    "it 's don't DON'T we'll", "x" * 100_000, "word " * 60_000 + "end", "�\x00 tail", "same text", "same text",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_equals_the_tokenizer(spark, name):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    docs = [(i, text, [i]) for i, text in enumerate(TEXTS)] + [(None, "no id", None), (3, "again", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, ids array<int>").repartition(3)
    found = decode_documents(encode_documents(frame, tokenizer_file(name)), tokenizer_file(name))
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for _, text, _ in docs]
    expected = [(i, x, tokenizer.decode(x, skip_special_tokens=False)) for (i, *_), x in zip(docs, ids, strict=True)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_documents(encode_documents(empty, tokenizer_file()), tokenizer_file()).count() == 0
