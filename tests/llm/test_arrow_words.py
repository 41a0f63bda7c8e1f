import tracemalloc

import pyarrow as pa

from spokewise.llm import arrow_words
from spokewise.llm.arrow_words import NOT_BLANK, cut_words, slices


def test_powers_of_no_words(monkeypatch):
    monkeypatch.setattr(arrow_words, "_powers", {})
    assert len(arrow_words.powers(3, 0)) == 0
    assert arrow_words.powers(3, 3).tolist() == [1, 3, 9]


def test_cutting_words_takes_little_more_memory_than_their_hashes():
    texts = pa.array(["some words of a text " * 1000] * 50)
    cut_words(texts, NOT_BLANK)  # fills what is kept for the next slice
    tracemalloc.start()
    cut_words(texts, NOT_BLANK)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 22 * 50 * len(texts[0].as_py())


def test_a_large_batch_is_cut_in_slices_of_little_memory(monkeypatch):
    monkeypatch.setattr(arrow_words, "_powers", {})
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 100] * 4000})
    tracemalloc.start()
    rows = sum(len(cut_words(part["text"], NOT_BLANK).first) - 1 for part in slices(batch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 4000
    assert peak < 40_000_000
