"""Subword ids of texts, looked up word by word.

Both tokenizer families used here never let a token cross white space, so the
ids of a text are the ids of its words in order.  A corpus repeats most of its
words, so each Python worker keeps the ids of words it has seen; the memory is
bounded by ``CACHE_WORDS`` and one call's words, and dropped when full, which
changes no result.
"""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np

#: Distinct words whose ids one Python worker remembers from call to call.
CACHE_WORDS = 1_000_000


class WordIds:
    """Ragged ids of words in UTF-8: ``encode(unseen_words)`` returns one id list per word."""

    def __init__(self, encode):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._index: defaultdict[bytes, int] = defaultdict()
        self._index.default_factory = self._index.__len__  # an unseen word gets the next number
        self.words: list[bytes] = []  # by number
        self._ids = np.empty(1 << 16, np.int32)
        self._starts = np.zeros(1 << 14, np.int64)

    def _learn(self, first: int) -> None:
        """Encode the words numbered from ``first`` on."""
        words = list(islice(reversed(self._index), len(self._index) - first))[::-1]
        self.words += words
        lists = self._encode([w.decode("utf-8", "replace") for w in words])
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        need = int(self._starts[first] + lengths.sum())
        if need > len(self._ids):
            self._ids = np.resize(self._ids, max(need, 2 * len(self._ids)))
        if first + len(words) + 1 > len(self._starts):
            self._starts = np.resize(self._starts, max(first + len(words) + 1, 2 * len(self._starts)))
        self._ids[self._starts[first]:need] = np.fromiter(chain.from_iterable(lists), np.int32, int(lengths.sum()))
        self._starts[first + 1:first + len(words) + 1] = self._starts[first] + np.cumsum(lengths)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """A number for each word, the same for equal words until ``room`` makes room."""
        known = len(self._index)
        at = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        if len(self._index) > known:
            self._learn(known)
        return at

    def full(self, limit: int | None = None) -> bool:
        return len(self.words) > (CACHE_WORDS if limit is None else limit)

    def room(self, limit: int | None = None) -> None:
        """Forget all words if there are more than ``limit``, or than one worker should remember."""
        if self.full(limit):
            self._clear()

    def ends(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last id of the numbered words."""
        return self._ids[self._starts[at]], self._ids[self._starts[at + 1] - 1]

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of ids of each word."""
        self.room()
        return self.ids(self.numbers(words))

    def ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the numbered words in order, and the number of ids of each."""
        if not len(at):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        lengths = self._starts[at + 1] - self._starts[at]
        ends = np.cumsum(lengths)
        inside = np.arange(int(ends[-1])) - np.repeat(ends - lengths, lengths)
        return self._ids[np.repeat(self._starts[at], lengths) + inside], lengths


_LOADED: dict[str, WordIds] = {}


def tokenizer_words(path: str) -> WordIds:
    """Word ids of a ``tokenizers`` file whose tokens never span white space.

    The file may normalise text by case, white space and NFC only.
    """
    if path not in _LOADED:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        def load() -> Tokenizer:
            tokenizer = Tokenizer.from_file(path)
            tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
            return tokenizer

        whole, plain = load(), load()
        plain.normalizer = None  # for words that it would not change

        def encode(words: list[str]) -> list[list[int]]:
            is_plain = [w == w.lower() and is_normalized("NFC", w) for w in words]
            ids = [iter(t.encode_batch_fast([w for w, p in zip(words, is_plain) if p == kind], add_special_tokens=False))
                   for kind, t in ((False, whole), (True, plain))]
            return [next(ids[p]).ids for p in is_plain]

        _LOADED[path] = WordIds(encode)
    return _LOADED[path]


#: Split pattern of the byte-level rank files.
RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranked_words(path: str) -> WordIds:
    """Word ids, each with its leading space, of a byte-level rank file."""
    if path not in _LOADED:
        import base64

        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranked", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})
        encode = encoding.encode_ordinary
        _LOADED[path] = WordIds(lambda words: [encode(" " + w) for w in words])
    return _LOADED[path]
