"""Token ids of whole texts from a lower-casing BPE vocabulary, one word at a time.

The vocabulary drops white space, so a text's ids are those of its words in a row. Each worker keeps
the ids of the words it met, because most words of a text are common ones.
"""

from __future__ import annotations

import re

import numpy as np

_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_KEPT_WORDS = 500_000


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the
    next free one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordTokens(dict):
    """Maps a word (bytes) to its ids as little-endian 32-bit integers (bytes)."""

    _open: dict[str, "WordTokens"] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()

    @classmethod
    def of(cls, path: str) -> "WordTokens":
        """The worker's own instance for a vocabulary file."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in b".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha():  # ASCII letters
            ids = np.array([token.id for token in self._model.tokenize(word.lower().decode())], dtype="<u4").tobytes()
        else:
            text = word.decode("utf-8", "replace")
            if _PLAIN.fullmatch(text):  # one run of letters: the model alone gives the same ids
                plain = text.lower().encode().decode("latin-1").translate(self._letters)
                ids = [token.id for token in self._model.tokenize(plain)]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(ids, dtype="<u4").tobytes()
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))
