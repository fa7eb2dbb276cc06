"""Tokenizer alignment against a plain loop. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from easel.llm import alignment
from easel.llm.alignment import Fragment
from easel.llm.byte_pairs import LONG_SPACE, coder
from easel.llm.queries import vocabulary_bytes

TEXTS = [
    "The quick brown fox, isn't it?  Yes \n\n indeed",
    "naïve café — 東京 12345 \U0001f600",
    "",
    None,
    "lower one eighth ▁ block",
    "<s> <|endoftext|> </s>",
    "same words same words same words " * 40,
    "a\n b\t c  d   e" * 30,
    "nospace" * 200,
]


def plain(texts):
    """Expected rows, by offsets in dictionaries."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    sizes = {rank: len(token) for token, rank in coder(vocabulary_bytes("byte_bpe_50k.tiktoken")).ranks.items()}
    rows = []
    for text in texts:
        a, b = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        pieces = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_side.id_to_piece(i)) for i in b)]
        if b"".join(pieces) != f" {text}".encode():
            a, b, pieces = [], [], []
        ends = dict(zip(np.cumsum([sizes[i] for i in a]).tolist(), range(1, len(a) + 1)))
        groups, last_a, last_b, at = [], 0, 0, 0
        for j, piece in enumerate(pieces, 1):
            at += len(piece)
            if at in ends:
                groups.append((a[last_a : ends[at]], b[last_b:j]))
                last_a, last_b = ends[at], j
        rows.append((a, b, groups))
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in rows for g in groups)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for a, b, groups in rows:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        yield len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest


@pytest.mark.parametrize("size", [100_000, 40])
def test_equals_plain_loop(spark, size):
    df = spark.createDataFrame([*enumerate(TEXTS), (0, TEXTS[0]), (None, "x")], "doc_id long, text string")
    found = alignment.align(df, vocabulary_bytes("byte_bpe_50k.tiktoken"), vocabulary_bytes("piece_bpe_32k.model"), size=size)
    wanted = [(i, *row) for i, row in zip([*range(len(TEXTS)), 0, None], plain([*TEXTS, TEXTS[0], "x"]))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(df, vocabulary_bytes("byte_bpe_50k.tiktoken"), vocabulary_bytes("piece_bpe_32k.model")).count() == 0


LENGTHS = st.lists(st.integers(1, 4), min_size=1, max_size=30)


@given(LENGTHS, LENGTHS, st.lists(st.integers(0, 120), max_size=4), st.randoms())
def test_fragments_add_up_however_cut_and_bracketed(a, b, cuts, rng):
    a_ends, b_ends = np.cumsum(a), np.cumsum(b)
    whole = Fragment.of(np.arange(len(a)), a_ends, np.arange(len(b)), b_ends)
    bounds = [0, *sorted(cuts), 1000]
    parts = []
    for low, high in zip(bounds, bounds[1:]):
        own = [(ends > low) & (ends <= high) for ends in (a_ends, b_ends)]
        parts.append(Fragment.of(np.flatnonzero(own[0]), a_ends[own[0]], np.flatnonzero(own[1]), b_ends[own[1]]))
    while len(parts) > 1:
        i = rng.randrange(len(parts) - 1)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert all(np.array_equal(getattr(whole, n), getattr(parts[0], n)) for n in ("a", "b", "n_a", "n_b"))


def test_long_runs_are_encoded_as_the_pattern_splits_them():
    encoder = coder(vocabulary_bytes("byte_bpe_50k.tiktoken"))
    for space in (" ", "\n", " \n"):
        text = "one" + space * LONG_SPACE + "two" + space * LONG_SPACE
        assert encoder.encode(text) == encoder._pieces.encode_ordinary(text)
    for run in (" " * 2_000_000, "\n" * 2_000_000, "7" * 1_000_000):
        ids = encoder.encode(f"a{run}b{run}")
        names = {rank: token for token, rank in encoder.ranks.items()}
        assert b"".join(names[i] for i in ids) == f"a{run}b{run}".encode()
