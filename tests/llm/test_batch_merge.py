"""Merging many words together against the tokenizers library. All words are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest
from tokenizers import Tokenizer

from easel.llm.batch_merge import LONG, BatchMerger
from easel.llm.lexicon_bpe import WordPieces
from easel.llm.queries import vocabulary_text


@pytest.fixture(scope="module")
def both():
    text = vocabulary_text("word_bpe_49k.json")
    return WordPieces(text), Tokenizer.from_str(text)


def test_words_of_all_lengths_equal_the_library(both):
    pieces, library = both
    rng = random.Random(2)
    words = ["".join(rng.choices("aaabetionrsé'1,Σ", k=rng.randrange(1, 30))) for _ in range(3_000)]
    words += ["".join(rng.choices("etaoin", k=n)) for n in (LONG - 1, LONG, 5 * LONG)] + ["a" * 700, "ab<|endoftext|>c<|endoftext|>"]
    ids, lengths = pieces.encode(words)
    assert ids.tolist() == [i for w in words for i in library.encode(w, add_special_tokens=False).ids]
    assert lengths.tolist() == [len(library.encode(w, add_special_tokens=False).ids) for w in words]


def test_a_word_of_a_million_letters_takes_seconds(both):
    pieces, library = both
    word = "".join(random.Random(3).choices("etaoinshr", k=1_000_000))
    started = time.monotonic()
    ids = pieces.word(word)
    assert time.monotonic() - started < 30
    assert ids == library.encode(word, add_special_tokens=False).ids


def test_rules_that_are_not_exact_are_refused():
    letters = [chr(i + 256) for i in range(256)]
    a, b, c = letters[:3]
    with pytest.raises(ValueError):
        BatchMerger([(a + b, c), (a, b)], letters, "$")
    with pytest.raises(ValueError):
        BatchMerger([(a, b), (b, c), (a + b, c), (a, b + c)], letters, "$")
