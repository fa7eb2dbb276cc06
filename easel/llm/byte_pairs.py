"""Byte-pair encoding with rank files, for texts of any kind and length."""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache

import regex
import tiktoken

# The split of a text into pieces that the byte-level rank files go with.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space so long that the pattern's look-ahead would exhaust the stack.
LONG_SPACE = 50_000
_LONG_SPACE = regex.compile(r"\p{White_Space}{%d,}" % LONG_SPACE)


class ByteCoder:
    """An encoder for one rank file's content."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._pieces = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        """Takes a text as one piece."""
        return tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; strings of special tokens are ordinary text."""
        if len(text) < LONG_SPACE:
            return self._pieces.encode_ordinary(text)
        out, last = [], 0
        for found in _LONG_SPACE.finditer(text):
            # The pattern leaves the last space before a word to that word.
            end = found.end() - (found.end() < len(text))
            out += self._pieces.encode_ordinary(text[last : found.start()])
            out += self._whole.encode_ordinary(text[found.start() : end])
            last = end
        return out + self._pieces.encode_ordinary(text[last:])


@lru_cache(maxsize=2)
def coder(ranks: bytes) -> ByteCoder:
    """The encoder for a rank file's content, made once for each Python worker."""
    return ByteCoder(ranks)
