"""Token ids of whole texts, with the vocabulary file of a word tokenizer.

Such a tokenizer lower-cases texts, drops white space and never joins letters with
punctuation. The ids of a text are therefore those of its words in a row, and the
ids of a plain word those of its letters and of the points after them. Words
repeat, so each Python worker remembers what it met lately.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a worker remembers, twice over: those met lately and those before.
REMEMBERED = 500_000
#: Latin letters, then points: words that need no more than the vocabulary's merges.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?]*)")
#: The id that ends every document.
END = 1
IDS = np.dtype("<u4")


class WordTokenizer:
    """Token ids as little-endian 32-bit numbers."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.remembered = remembered
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def word(self, word: bytes) -> bytes:
        """The ids of one word, which is then remembered."""
        ids = self.recent.get(word) or self.older.get(word)
        if ids is None:
            text = word.decode()
            plain = PLAIN.fullmatch(text)
            if plain is None:
                ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, IDS).tobytes()
            elif text != text.lower() or plain[1] and plain[2]:
                ids = b"".join([self.word(part.encode()) for part in (plain[1].lower(), plain[2]) if part])
            else:
                letters = text if text.isascii() else self.splitter.pre_tokenize_str(text)[0][0]
                ids = b"".join([token.id.to_bytes(IDS.itemsize, "little") for token in self.merges.tokenize(letters)])
        self.recent[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` and the end id; a null text has only that."""
        words = (text or "").encode().split()
        if len(self.recent) > self.remembered:
            self.older, self.recent = self.recent, {}
        for word in set(words).difference(self.recent):
            self.word(word)
        return b"".join([*map(self.recent.__getitem__, words), END.to_bytes(IDS.itemsize, "little")])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    return WordTokenizer(path)
