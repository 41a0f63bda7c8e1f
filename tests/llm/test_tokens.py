"""Words are encoded as the tokenizer encodes them in a text, and pairs that are equally frequent are replaced together."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from spokewise.llm import token_grammar
from spokewise.llm.tokens import encoder


def test_latin_words_need_no_patterns_and_keep_their_ids():
    encode = encoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    assert encode.latin is not encode.tokenizer
    texts = ["Straße, ÀÉÎ. naïve it's a×b x÷y ªº ÿ, ñ. a,b c.. d., É Σας 12, \x1c!", "", None, "The THE the. the, " * 60]
    ids, sizes = encode.encode(pa.array(texts))
    expected = [encode.ids(x or "") for x in texts]
    assert sizes.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])


def test_equally_frequent_pairs_are_replaced_in_few_rounds(monkeypatch):
    rounds, ranked = [], token_grammar.ranked_pairs
    monkeypatch.setattr(token_grammar, "ranked_pairs", lambda pairs: rounds.append(len(pairs)) or ranked(pairs))
    ids = np.tile(np.arange(4096, dtype=np.uint32), 8)
    shard = token_grammar.Shard(token_grammar.compress(ids, np.array([len(ids)])))
    assert (shard.document(0) == ids).all() and len(rounds) < 60
