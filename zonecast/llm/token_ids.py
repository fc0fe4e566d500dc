"""Fast, exact token ids for many texts with a word-level BPE tokenizer.

The tokenizers used here drop white space and never merge across it, so the ids
of a text are those of its words in order. Words repeat a great deal; a worker
keeps the ids of words it has seen and gives only new ones to the tokenizer.
Texts for which that would not hold are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

VOCABULARY = "word_bpe_49k.json"
MOST_WORDS = 1_000_000
TEXT_STEP = 1_000_000

# Latin letters that are their own composed form and have a one-letter lower case, with a mark after them or not.
_PLAIN = re.compile("[a-zß-öø-ķ]+[.,]?")
# Python splits at these characters and the tokenizers do not.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


def tokenizer_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A tokenizer's JSON file for the executors; ``path`` defaults to one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class _WordNumbers(dict):
    """Numbers words in the order they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Encodes lists of texts; the result equals encoding each text whole, without special tokens."""

    def __init__(self, file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers = _WordNumbers()
        self.ids, self.starts, self.lengths = array("I"), array("i"), array("i")

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Store the ids of the words numbered since the last call."""
        words, self.numbers.new = self.numbers.new, []
        starts, lengths = np.zeros(len(words), np.int32), np.zeros(len(words), np.int32)
        plain, rest = [], []
        for place, word in enumerate(words):
            (plain if _PLAIN.fullmatch(word) else rest).append(place)
        # The last token of a plain word or mark says so: many can be encoded as one text and told apart.
        for i in range(0, len(plain), 1000):
            some = [words[place] for place in plain[i : i + 1000]]
            ids = np.array(self._whole([" ".join(some)])[0], dtype=np.uint32)
            units = np.cumsum([2 if w[-1] in ".," else 1 for w in some])
            ends = (np.flatnonzero(self.ends_word[ids]) + 1)[units - 1]
            lengths[plain[i : i + 1000]] = sizes = np.diff(ends, prepend=0)
            starts[plain[i : i + 1000]] = len(self.ids) + ends - sizes
            self.ids.frombytes(ids.tobytes())
        for place, ids in zip(rest, self._whole([words[place] for place in rest]), strict=True):
            starts[place], lengths[place] = len(self.ids), len(ids)
            self.ids.extend(ids)
        self.starts.frombytes(starts.tobytes())
        self.lengths.frombytes(lengths.tobytes())

    def _by_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.numbers) > MOST_WORDS:
            self._forget()
        words: list[str] = []
        ends = [0]
        for text in texts:
            words += text.lower().split()
            ends.append(len(words))
        numbers = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        if self.numbers.new:
            self._learn()
        if not words:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        lengths = np.frombuffer(self.lengths, np.int32)[numbers]
        until = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(np.frombuffer(self.starts, np.int32)[numbers] - until[:-1], lengths)
        places += np.arange(until[-1])
        return np.frombuffer(self.ids, np.uint32)[places], np.diff(until[ends])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many belong to each text. Null texts have none."""
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        some: list[str] = []
        size = 0

        def flush() -> None:
            nonlocal some, size
            if some:
                got, lengths = self._by_words(some)
                ids.append(got)
                counts.append(lengths)
            some, size = [], 0

        for text in texts:
            text = text or ""
            if "<|" in text or "Σ" in text or "İ" in text or any(c in text for c in _NOT_SPACE):
                flush()
                ids.append(np.array(self._whole([text])[0], dtype=np.uint32))
                counts.append(np.array([len(ids[-1])]))
                continue
            some.append(text)
            size += len(text)
            if size > TEXT_STEP:
                flush()
        flush()
        if not counts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate(ids), np.concatenate(counts)

    def encode_ended(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with the id ``end`` after every text."""
        ids, counts = self.encode(texts)
        return np.insert(ids, np.cumsum(counts), end), counts + 1


@lru_cache(maxsize=1)
def word_encoder(file: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(file)
