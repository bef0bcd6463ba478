"""Fast exact encoding with byte-level BPE vocabularies in tokenizer JSON files."""

from __future__ import annotations

from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# Where these vocabularies split a text before they merge anything.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts may hold more white space in a row than the fast encoder can take.
FAST_CHARS = 200_000


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteEncoder:
    """Encodes texts with a vocabulary whose ids rise in the order of its merges.

    Strings of special tokens found in a text are ordinary text.  ``token_bytes`` lists
    what the ids from 0 stand for.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        values = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(map(values.__getitem__, token)): i for token, i in self.tokenizer.get_vocab().items()
                 if token not in special}
        self.token_bytes = sorted(ranks, key=ranks.get)
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= FAST_CHARS:
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def load_byte_encoder(path: str) -> ByteEncoder:
    """One encoder per file and worker process."""
    return ByteEncoder(path)
