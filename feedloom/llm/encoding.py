"""Token ids of whole texts, looked up word by word.

Words repeat, so each task keeps the ids of those it has met and only asks the
tokenizer for new ones. Workers outlive their tasks, so a task clears that memory at its end.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, compress, repeat
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.common import words_of

#: Words whose ids a task keeps; beyond that it starts anew.
REMEMBERED = 500_000


#: Some words, all their ids one after another, and how many each word has.
Learnt = tuple[list[str], np.ndarray, np.ndarray]


def each(words: list[str], ids: list[list[int]]) -> Learnt:
    """Words and their ids, as :class:`Memory` takes them."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return words, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes


class Memory:
    """The ids of words met so far; ``learn`` gives those of a list of new words, in parts and any order."""

    def __init__(self, learn: Callable[[list[str]], Iterable[Learnt]]):
        self.learn = learn
        self.forget()

    def forget(self) -> None:
        """Drop all words, and hand free memory back to the system."""
        self.rows: dict[str, int] = {}
        self.ids, self.stops = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        pa.default_memory_pool().release_unused()

    def _add(self, words: list[str]) -> None:
        # A few at a time: the tokenizer's own results take much more memory than the ids.
        flat, sizes = [self.ids], []
        for i in range(0, len(words), 5000):
            for some, ids, size in self.learn(words[i : i + 5000]):
                self.rows.update(zip(some, range(len(self.rows), len(self.rows) + len(some))))
                flat.append(ids)
                sizes.append(size)
        self.ids = np.concatenate(flat)
        self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` one after another, and how many belong to each text of ``counts`` words."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.rows) > REMEMBERED:
            self.forget()
        rows = np.fromiter(map(self.rows.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(rows < 0)
        if len(new):
            self._add(distinct[new].tolist())
            rows[new] = np.fromiter(map(self.rows.get, distinct[new]), np.int64, len(new))
        rows = rows[coded.indices.to_numpy(zero_copy_only=False)] if len(distinct) else rows
        sizes = self.stops[rows + 1] - self.stops[rows]
        begin = np.cumsum(sizes) - sizes
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(self.stops[rows] - begin, sizes)]
        return ids, np.diff(np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(counts)]])


class WordEncoder:
    """Encodes as a whole text would be by a ``tokenizer.json`` that lower-cases, drops white space
    and splits letters from punctuation before it merges."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        #: For words of a-z, which pass normaliser and splitter unchanged.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        #: Whether an id ends a word.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.memory = Memory(self._learn)

    def _learn(self, words: list[str]) -> Iterator[Learnt]:
        letters = [w.isalpha() for w in words]
        plain = [a and w.isascii() and w.islower() for a, w in zip(letters, words)]
        wide = [a and not p for a, p in zip(letters, plain)]
        others = [*compress(words, map(not_, letters))]
        for coder, some in ((self.merger, [*compress(words, plain)]), (self.tokenizer, [*compress(words, wide)])):
            # Encoded as one text, a word costs less than half. Each has one end at least, so none is torn if there are no more ends than words.
            ids = np.array(coder.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            last = np.flatnonzero(self.ends[ids])
            if len(last) == len(some):
                yield some, ids, np.diff(last, prepend=-1)
            else:
                others += some
        yield each(others, [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many belong to each text."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
            # The tokenizer lower-cases and parts letters from the signs after them anyway; done first, fewer words differ.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-zß-öø-ÿ])([!-@\[-`{-~])", r"\1 \2")
        return self.memory.encode(*words_of(texts))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's own encoder for the file at ``path``, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
