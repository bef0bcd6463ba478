"""Fast exact tokenization by remembering the ids of single words.

For vocabularies that lower-case texts and drop white space, a text's ids are its
words' ids in a row.  Most words repeat; only new ones go through the tokenizer.
"""

from __future__ import annotations

import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from .byte_bpe import byte_letters

CACHED_WORDS = 1_200_000
LEARN_TOGETHER = 64
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_WORD_END = "</w>"


class WordCacheEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Strings of special tokens found in a text are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        values = {letter: byte for byte, letter in byte_letters().items()}
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        # A zero byte stands for the end of a word.  Its merges have the smallest ids.
        ranks = {bytes(map(values.__getitem__, token.removesuffix(_WORD_END))) + b"\0" * token.endswith(_WORD_END): i
                 for token, i in self.tokenizer.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding(path, pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _words(text: str) -> list[str]:
        if text.isascii() or (unicodedata.is_normalized("NFC", text)
                              and "Σ" not in text and "İ" not in text):
            text = text.lower()
        return text.replace("\n", " ").split(" ")

    def _merge(self, letters: str) -> bytes:
        """Ids of a run of letters, which the tokenizer does not split before merging."""
        return array("I", self.fast.encode_ordinary(letters + "\0")).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add words to the cache; rarely used ones leave it when it is full."""
        if len(self.known) > CACHED_WORDS // 2:
            self.older, self.known = self.known, {}
        known, older, marks, whole = self.known, self.older, self.marks, []
        for word in words.difference(known):
            ids = older.get(word)
            if ids is None:
                letters = word.rstrip(_MARKS)
                tail = word[len(letters):]
                if not (letters.isalpha() and letters.islower()):
                    whole.append(word)
                    continue
                if tail not in marks:
                    marks[tail] = self._encode([tail])[0]
                ids = (known.get(letters) or older.get(letters) or self._merge(letters)) + marks[tail]
            known[word] = ids
        known.update(zip(whole, self._encode(whole)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, in order."""
        out = []
        for at in range(0, len(texts), LEARN_TOGETHER):
            split = [self._words(text) for text in texts[at:at + LEARN_TOGETHER]]
            self._learn(set().union(*split))
            out += [b"".join(map(self.known.__getitem__, words)) for words in split]
        return out


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordCacheEncoder:
    """One encoder per file and worker process."""
    return WordCacheEncoder(path)
