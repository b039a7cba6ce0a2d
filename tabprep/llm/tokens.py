"""Token ids of many texts with a tokenizers file, encoding each distinct word once per task.

Both kinds of tokenizer supported here never merge text across the space
between two words, so a text's ids are those of its words in order.  Looking
up words is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tabprep.llm.words import blocks, text_bytes

#: Words remembered by a task at most; the memory starts anew beyond it.
REMEMBERED_WORDS = 1_000_000
#: New words encoded in one string.
JOINED_WORDS = 200

_TWO_SPACES = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Marks a word that a line break precedes; texts that hold this character take the slower path.
_AFTER_BREAK = "\x02"


class _Words(dict):
    """Numbers words in order of first use, and keeps those not yet encoded."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, word) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Encoder:
    """Token ids of texts, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        #: Byte-level tokenizers join a space to the word after it; others drop white space.
        self._keeps_space = bool(self._encode([" "])[0])
        #: Stands between words that are encoded in one string; it always is one token of its own.
        self._between = "\n" if self._keeps_space else " \x00 "
        self._between_id, = self._encode([self._between])[0]
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._words = _Words()
        self._ids = np.zeros(0, np.uint32)
        self._starts = self._lengths = np.zeros(0, np.int64)

    def _pieces(self, text: str) -> list:
        if not self._keeps_space:
            return text.replace("\n", " ").split(" ")
        # A space belongs to the next word only if it stands alone between words.
        if _AFTER_BREAK in text:
            return [(text,)]
        if _TWO_SPACES.search(text):
            parts = _LONE_SPACE.split(text)
        else:
            parts = text.replace("\n", " " + _AFTER_BREAK).split(" ")
        parts[0] = (parts[0],)  # the only piece without white space before it
        return parts

    def _text(self, piece) -> str:
        """The text of a piece, without a line break before it."""
        if isinstance(piece, tuple):
            return piece[0]
        if not self._keeps_space:
            return piece
        return piece[1:] if piece.startswith(_AFTER_BREAK) else " " + piece

    def _learn(self) -> None:
        """Encode the words met for the first time, many in one string where that can't change their ids."""
        new, self._words.new = self._words.new, []
        if not new:
            return
        texts = [self._text(piece) for piece in new]
        broken = np.array([self._keeps_space and not isinstance(p, tuple) and p.startswith(_AFTER_BREAK) for p in new])
        starts, lengths = np.zeros(len(new), np.int64), np.full(len(new), -1, np.int64)
        store, size = [self._ids], len(self._ids)
        plain = [k for k, text in enumerate(texts)
                 if text and text.split() == [text.removeprefix(" ")] and "\x00" not in text]
        groups = [plain[k:k + JOINED_WORDS] for k in range(0, len(plain), JOINED_WORDS)]
        joined = [self._between + self._between.join([texts[k] for k in group]) for group in groups]
        for group, ids in zip(groups, self._encode(joined)):
            ids = np.array(ids, np.uint32)
            cuts = np.flatnonzero(ids == self._between_id)
            if len(cuts) == len(group):
                starts[group] = size + cuts + 1
                lengths[group] = np.diff(cuts, append=len(ids)) - 1
                store.append(ids)
                size += len(ids)
        # The token before each word in the joined string is the line break that some words need.
        joined_breaks = broken & (lengths >= 0)
        starts[joined_breaks] -= 1
        lengths[joined_breaks] += 1
        alone = np.flatnonzero(lengths < 0).tolist()
        for k, ids in zip(alone, self._encode([texts[k] for k in alone])):
            ids = [self._between_id, *ids] if broken[k] else ids
            starts[k], lengths[k] = size, len(ids)
            store.append(np.array(ids, np.uint32))
            size += len(ids)
        self._ids = np.concatenate(store)
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def encode(self, texts: list[str | None], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the n + 1 offsets that divide them.

        ``end`` is appended to every text.  A null is an empty text.
        """
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        numbers, counts = [], []
        for text in texts:
            pieces = self._pieces(text) if text else []
            numbers.append(np.fromiter(map(self._words.__getitem__, pieces), np.int64, len(pieces)))
            counts.append(len(pieces))
        self._learn()
        pieces = np.concatenate([*numbers, np.zeros(0, np.int64)])
        lengths = self._lengths[pieces]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._starts[pieces] - before[:-1], lengths) + np.arange(before[-1])]
        bounds = before[np.concatenate([[0], np.cumsum(np.array(counts, np.int64))]).astype(np.int64)]
        if end is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process for a tokenizers file."""
    return Encoder(path)


def text_slices(column: pa.Array, size: int = 1_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of about ``size`` bytes together (or one longer text), each with its first row."""
    _, bounds = text_bytes(column)
    for first, last in blocks(bounds, size):
        yield first, column.slice(first, last - first).to_pylist()
