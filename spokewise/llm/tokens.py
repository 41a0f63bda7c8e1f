"""Token ids of Arrow text columns, with repeated words encoded once."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from spokewise.llm.arrow_words import NOT_BLANK, cut_words, numbered_values, spread

#: Words whose ids an encoder remembers before it starts afresh; about 40 bytes each.
REMEMBERED = 1_500_000
_encoders: dict[int, TextEncoder] = {}


LATIN_LETTERS = "".join(x for x in map(chr, range(0x100)) if x.isalpha() and x not in "ªµº")


def word_ends(words: list[str]) -> np.ndarray:
    """Vocabulary words that each word of Latin letters consists of: one, or two with a comma or full stop; else 0."""
    column = pa.array(words, pa.string())
    latin, signed = (pc.match_substring_regex(column, x).to_numpy(zero_copy_only=False) for x in (f"^[{LATIN_LETTERS}]+[,.]?$", "[,.]$"))
    return latin * (1 + signed.astype(np.int64))


class TextEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library.

    Where the tokenizer drops white space, so that the ids of a text are those of its blank-separated
    words in turn, each distinct word is encoded once and remembered. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = self.ids(" a  b\n") == self.ids("a") + self.ids("b")
        special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values() if x.special]
        self.between = next((x for x in special if len(self.ids(x)) == 1), None)
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix and self.by_word:
            self.word_end[[i for x, i in self.tokenizer.get_vocab().items() if x.endswith(suffix)]] = True
        self.latin, self.latin_case = self.latin_tokenizer()
        self.forget()

    def latin_tokenizer(self) -> tuple[Tokenizer, Callable[[str], str]]:
        """A tokenizer for blank-separated Latin words and signs, and the case it wants them in.

        Such words need none of the patterns that cut and normalise other texts, which take a third of
        the time. It has the same model, and is used only if it gives the same ids for all Latin letters.
        """
        sample = " ".join([LATIN_LETTERS, ",", *LATIN_LETTERS, "."])
        plain = Tokenizer(self.tokenizer.model)
        for cut in (Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]), WhitespaceSplit()):
            plain.pre_tokenizer = cut
            for case in (str.lower, str):
                if plain.encode(case(sample), add_special_tokens=False).ids == self.ids(sample) == self.ids(sample.replace(" ,", ",").replace(" .", ".")):
                    return plain, case
        return self.tokenizer, str

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.at = self.size = np.zeros(0, dtype=np.int64)
        self.store = np.zeros(0, dtype=np.uint32)

    def encode_texts(self, texts: list[str], tokenizer: Tokenizer | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's ids."""
        found = [x.ids for x in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32), np.array([len(x) for x in found], dtype=np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode_texts``, for words without blanks, which are joined to longer texts and cut apart again.

        Words of Latin letters, perhaps with a comma or full stop, are joined by blanks where the
        vocabulary marks word ends: one of the letters, one of the sign. Others are joined by a special token.
        """
        ends = word_ends(words) if self.word_end.any() else np.zeros(len(words), dtype=np.int64)
        plain, rest = np.flatnonzero(ends), np.flatnonzero(ends == 0)
        latin = [words[i] for i in plain]
        runs = [" ".join(latin[i : i + 100]) for i in range(0, len(latin), 100)]
        if self.latin is not self.tokenizer:
            runs = [self.latin_case(x).replace(",", " ,").replace(".", " .") for x in runs]
        ids, _ = self.encode_texts(runs, self.latin)
        closed = np.flatnonzero(self.word_end[ids])
        if len(closed) != ends.sum():
            return self.encode_marked(words)
        sizes = np.zeros(len(words), dtype=np.int64)
        sizes[plain] = np.diff(closed[np.cumsum(ends[plain]) - 1], prepend=-1)
        more, sizes[rest] = self.encode_marked([words[i] for i in rest])
        at = np.zeros(len(words), dtype=np.int64)
        at[np.append(plain, rest)] = np.cumsum(sizes[np.append(plain, rest)]) - sizes[np.append(plain, rest)]
        return np.append(ids, more)[spread(at, sizes)], sizes

    def encode_marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode_texts``, for words joined by a special token."""
        if self.between is None or any(self.between in x for x in words):
            return self.encode_texts(words)
        runs = [self.between.join(words[i : i + 100]) for i in range(0, len(words), 100)]
        ids, _ = self.encode_texts([run + self.between for run in runs])
        cuts = np.flatnonzero(ids == self.ids(self.between)[0])
        return np.delete(ids, cuts), np.diff(cuts, prepend=-1) - 1

    def learn(self, words: list[str], hashes: np.ndarray) -> None:
        ids, counts = self.encode_words(words)
        hashes, at = np.append(self.known, hashes), np.append(self.at, len(self.store) + np.cumsum(counts) - counts)
        order = np.argsort(hashes, kind="stable")
        self.known, self.at, self.size = hashes[order], at[order], np.append(self.size, counts)[order]
        self.store = np.append(self.store, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's ids; a null is an empty text."""
        if not self.by_word:
            return self.encode_texts(texts.fill_null("").to_pylist())
        words = cut_words(texts, NOT_BLANK, lower=False)
        distinct, first, number = numbered_values(words.hash)
        if len(self.known) > REMEMBERED:
            self.forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            self.learn(words.texts(first[new]), distinct[new])
        place = np.searchsorted(self.known, distinct)
        at, counts = self.at[place][number], self.size[place][number]
        return self.store[spread(at, counts)], np.diff(np.append(0, np.cumsum(counts))[words.first])


def encoder(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder for a tokenizer, which keeps its words from one task to the next."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]
