"""Byte-pair token ids of texts."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How texts are split into words before bytes are merged: contractions, letters, numbers and
#: other characters, each with a space before it, and white space.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


END_OF_TEXT = "<|endoftext|>"


class TokenIds:
    """Ids of texts under one vocabulary file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_pairs", pat_str=WORDS, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})

    def count(self, text: str) -> int:
        return len(self._encoding.encode(text, allowed_special="all"))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; the end mark inside a text is one id."""
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def encode_plain(self, text: str) -> np.ndarray:
        """The ids with the end mark's string inside a text read as ordinary text."""
        return np.array(self._encoding.encode_ordinary(text), dtype=np.int32)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for, by id."""
        return [self._encoding.decode_single_token_bytes(i) for i in range(self._encoding.n_vocab)]


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return TokenIds(path)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
