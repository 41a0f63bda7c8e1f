import tracemalloc

import numpy as np

from spokewise.llm.language_id import LanguageFilter


def test_long_texts_are_looked_up_in_little_memory():
    values = np.arange(1 << 21, dtype=np.uint32)
    found = LanguageFilter(["en"], 0, [(n, [0]) for n in range(1, 100)])
    tracemalloc.start()
    masks = found.masks(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert masks[0, 1:100].all() and not masks[0, 0]
    assert peak < 2 * masks.nbytes
