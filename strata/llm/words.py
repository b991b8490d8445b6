"""Words of texts: hashes of many at once, and encoding word by word with a cache, for tokenizers
that never join over a space."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(letters: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each word, from the bytes of all words in a row and the bytes of each word.

    A byte counts with a power of the base for its place, so any two places differ."""
    first = np.cumsum(length) - length
    place = np.arange(len(letters)) - np.repeat(first, length)
    powers = np.full(int(length.max(initial=1)), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mixed(np.add.reduceat(_BYTE[letters] * powers[place], first) + length.astype(np.uint64))

#: White space next to white space, or at the end: only there can a word hold spaces.
_UNEVEN = re.compile(r"\s\s|\s\Z")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class WordCache:
    """Encoded bytes of words that follow a space, filled through ``encode``.

    ``encode`` takes a list of words, each without the space before it, and returns
    the encoding of a space and the word.  Words stay in memory up to about twice
    ``limit`` bytes: when the recent ones fill it, they replace the older ones, from
    which words that come again are taken back."""

    #: Bytes that an entry takes besides its word and ids.
    ENTRY = 200

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 24 << 20):
        self.encode, self.limit = encode, limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def encode_texts(self, texts: list[str], first: Callable[[str], bytes]) -> list[bytes]:
        """Encode texts; ``first`` encodes a text's first word, which follows no space."""
        split = [(_SINGLE_SPACE.split(text) if _UNEVEN.search(text) else text.split(" "))
                 for text in texts]
        rest = self.join([words[1:] for words in split])
        return [first(words[0]) + after for words, after in zip(split, rest)]

    def join(self, split: list[list[str]]) -> list[bytes]:
        """The encodings of each list of words in a row."""
        missing = set().union(*split).difference(self.recent)
        added = {word: self.older[word] for word in missing & self.older.keys()}
        new = list(missing - added.keys())
        added.update(zip(new, self.encode(new)))
        self.recent.update(added)
        self.size += self.ENTRY * len(added) + sum(map(len, added)) + sum(map(len, added.values()))
        encoded = [b"".join(map(self.recent.__getitem__, words)) for words in split]
        if self.size > self.limit:
            self.older, self.recent, self.size = self.recent, {}, 0
        return encoded
