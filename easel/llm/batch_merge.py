"""Byte-pair merges applied to many words together.

Each round merges, in every word at once, all places of the pair that was learned first. Very long
words would take a round for each of their many pairs, so they are merged one by one with a heap.
"""

from __future__ import annotations

from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np

# Bytes from which a word is merged on its own.
LONG = 256


def word_bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all words, which hold no line break, and how many each has."""
    text = np.frombuffer("".join(w + "\n" for w in words).encode("utf-8", "replace"), "u1")
    breaks = text == 10
    return text[~breaks], np.diff(np.flatnonzero(breaks), prepend=-1) - 1


class BatchMerger:
    """The merge rules of a vocabulary whose words start as letters, the last one with a suffix.

    ``names`` holds the text of each symbol: the letters for the 256 bytes, the same with the suffix,
    then what merges make. A merge must come after those that make its halves.
    """

    def __init__(self, pairs: list[tuple[str, str]], letters: list[str], suffix: str):
        ends = [letter + suffix for letter in letters]
        number = {name: i for i, name in enumerate(dict.fromkeys([*letters, *ends, *(a + b for a, b in pairs)]))}
        if len(number) < len(pairs) + 512:
            raise ValueError("two merges make the same token, so merging pair by pair is not exact")
        self.names = list(number)
        sides = np.array([(number.get(a, -1), number.get(b, -1)) for a, b in pairs], "i8").reshape(-1, 2)
        if (sides >= np.arange(512, 512 + len(pairs))[:, None]).any() or (sides < 0).any():
            raise ValueError("a merge comes before those that make its halves")
        keys = sides[:, 0] << 32 | sides[:, 1]
        self.none = len(pairs)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair was learned; ``none`` if never."""
        if not self.none:
            return np.zeros(len(left), "i8")
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), self.none - 1)
        return np.where(self.keys[at] == keys, self.order[at], self.none)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words, none of them empty, and how many each word has."""
        text, lengths = word_bytes(words)
        symbol = text.astype("i8")
        symbol[np.cumsum(lengths) - 1] += 256
        word = np.repeat(np.arange(len(words)), lengths)
        done = []
        for i in np.flatnonzero(lengths >= LONG):
            own = self._merge_long(symbol[np.searchsorted(word, i) : np.searchsorted(word, i, "right")].tolist())
            done.append((np.full(len(own), i), np.array(own, "i8")))
        short = np.repeat(lengths < LONG, lengths)
        symbol, word = symbol[short], word[short]
        rank = np.full(len(word), self.none)
        self._rank_again(np.arange(len(word)), symbol, word, rank)
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_ = best < self.none
            done.append((word[~open_], symbol[~open_]))
            symbol, word, rank, best = symbol[open_], word[open_], rank[open_], best[open_]
            at = np.flatnonzero(rank == best)
            if not len(at):
                break
            # Pairs of one symbol may overlap, as in aaa: of such a run every other one counts.
            begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
            symbol[at] = 512 + rank[at]
            stay = np.ones(len(word), "?")
            stay[at + 1] = False
            symbol, word, rank = symbol[stay], word[stay], rank[stay]
            at -= np.arange(len(at))
            self._rank_again(at, symbol, word, rank)
            self._rank_again(at[at > 0] - 1, symbol, word, rank)
        owner = np.concatenate([w for w, _ in done] or [np.zeros(0, "i8")])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([s for _, s in done] or [np.zeros(0, "i8")])[order], np.bincount(owner, minlength=len(words))

    def _rank_again(self, at: np.ndarray, symbol: np.ndarray, word: np.ndarray, rank: np.ndarray) -> None:
        """Set the rank of the pairs that start at ``at``."""
        rank[at] = self.none
        at = at[at + 1 < len(word)]
        at = at[word[at] == word[at + 1]]
        rank[at] = self.ranks(symbol[at], symbol[at + 1])

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.order.tolist()))

    def _merge_long(self, symbol: list[int]) -> list[int]:
        """One word's symbols: a heap of pairs over a linked list."""
        rank_of, size = self._rank_of.get, len(symbol)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i) for i in range(size - 1) if (r := rank_of(symbol[i] << 32 | symbol[i + 1])) is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if symbol[i] < 0 or j == size or rank_of(symbol[i] << 32 | symbol[j]) != rank:
                continue
            symbol[i], symbol[j] = 512 + rank, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < size and (r := rank_of(symbol[left] << 32 | symbol[right])) is not None:
                    heappush(heap, (r, left))
        return [s for s in symbol if s >= 0]
