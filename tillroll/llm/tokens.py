"""Token ids of whole texts by a tokenizer file, with a cache of words.

The vocabulary files this is made for part a text at white space before
anything else, so the ids of a text are the ids of its words one after the
other. Most words have been seen before, and a look-up costs a fraction of
encoding them.
"""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: Words whose ids a Python worker keeps; beyond that it starts afresh.
CACHED_WORDS = 690_000
_MARKS = b".,!?;:#$%&*"


class _ByteLetters(dict):
    """Maps a letter's code point to the signs that stand for its bytes in the vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, letter: int) -> str:
        self[letter] = signs = self._split(chr(letter))[0][0]
        return signs


class TextEncoder(dict):
    """Maps a word (UTF-8 bytes without ASCII white space) to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge = self._tokenizer.model.tokenize
        self._letters = _ByteLetters(self._tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(_MARKS)
        text = core.decode()
        if not text.lower().isalpha():
            ids = _as_bytes(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        elif len(core) < len(word):
            ids = self[core] + self[word[len(core) :]]  # letters and marks are never joined
        elif (low := core.lower()) != core:
            ids = self[low]  # case is ignored
        elif text.islower() and is_normalized("NFC", text):
            ids = _as_bytes([t.id for t in self._merge(text.translate(self._letters))])
        else:
            ids = _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


def _as_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return TextEncoder(tokenizer_file)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
