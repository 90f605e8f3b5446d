"""Token ids of texts for vocabularies that drop white space."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a Python worker keeps; the store is emptied when full.
KEPT_WORDS = 500_000
#: Latin-1 characters for which lower-casing and splitting a text at white
#: space first changes no id.
PLAIN = bytes({*b"\t\n\r", *range(0x20, 0x7F), *range(0xA1, 0x100)} - {0xAA, 0xAD, 0xBA})


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer(dict):
    """Ids as little-endian unsigned 32-bit bytes, remembered word by word.

    The vocabulary never joins characters across white space, so a text's ids
    are those of its words in a row.  Texts with other than plain Latin-1
    characters, or with the markers of special tokens, go to the tokenizer
    whole.  With ``plain`` those markers are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # A letter and a mark are never one token.
        if word[-1] in ".," and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "<|" in text or not _is_plain(text):
            return self._ids(text)
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


def _is_plain(text: str) -> bool:
    try:
        return not text.encode("latin-1").translate(None, PLAIN)
    except UnicodeEncodeError:
        return False


@lru_cache(maxsize=2)
def word_tokenizer(path: str, plain: bool = False) -> WordTokenizer:
    """One tokenizer for each Python worker and vocabulary."""
    return WordTokenizer(path, plain)
