"""Title rules: headline case, word case and quote stripping."""

from __future__ import annotations

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from easel.functions.text import headline_case, strip_title_quotes, title_key, word_case

HEADLINE = [
    ("A WALK IN THE WOODS", "A Walk in the Woods"),
    ("MT. MCKINLEY", "Mt. McKinley"),
    ("MOUNTAIN BLOSSOMS", "Mountain Blossoms"),
    ("PEACEFUL WATERS", "Peaceful Waters"),
    ('"THE QUIET COVE AT DUSK"', '"The Quiet Cove at Dusk"'),
    ('"A WALK IN THE WOODS"', '"A Walk in the Woods"'),
    ("MT. MCALDER", "Mt. McAlder"),
    ("WHAT DREAMS ARE MADE OF", "What Dreams Are Made Of"),
    ("BOB'S SNOW-CAP", "Bob's Snow-Cap"),
    ("FROSTY: THE HARBOR AT DUSK", "Frosty: The Harbor at Dusk"),
    ("WHY? OF COURSE", "Why? Of Course"),
    ("THE END OF", "The End Of"),
    ("IN", "In"),
    ("A  WALK ", "A  Walk "),
    ("", ""),
    ("MC", "Mc"),
    ("ÖDE HEIDE RIDGE", "Öde Heide Ridge"),
    (None, None),
]

WORD = [
    ("ORLA'S COVE", "Orla'S Cove"),
    ("MT. MCALDER", "Mt. Mcalder"),
    ("SNOW-CAP 3RD", "Snow-Cap 3Rd"),
    ('"QUIET COVE"', '"Quiet Cove"'),
    ("BOB'S SNOW-CAP", "Bob'S Snow-Cap"),
    ("ÉTANG BLUFF", "Étang Bluff"),
    ("ÉTANG", "ÉTang"),
    ("", ""),
    (None, None),
]

QUOTES = [
    ('"QUIET COVE"', "QUIET COVE"),
    ('"""QUIET COVE"""', "QUIET COVE"),
    ("ORLA'S \"BLUFF\" COVE", "ORLA'S \"BLUFF\" COVE"),
    ('  " QUIET COVE "  ', "QUIET COVE"),
    ('""A"', '"A'),
    ('"', '"'),
    ('""', ""),
    ('"""', '"'),
    ("", ""),
    (None, None),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


@pytest.mark.parametrize("raw, expected", HEADLINE)
def test_headline_case(spark, raw, expected):
    assert _apply(spark, headline_case, [raw]) == [expected]


@pytest.mark.parametrize("raw, expected", WORD)
def test_word_case(spark, raw, expected):
    assert _apply(spark, word_case, [raw]) == [expected]


@pytest.mark.parametrize("raw, expected", QUOTES)
def test_strip_title_quotes(spark, raw, expected):
    assert _apply(spark, strip_title_quotes, [raw]) == [expected]


ascii_titles = st.text(alphabet=string.ascii_letters + string.digits + " '\".-:?!", max_size=30)


@settings(max_examples=40, deadline=None)
@given(st.lists(ascii_titles, min_size=1, max_size=20))
def test_word_case_equals_str_title_on_ascii(spark, titles):
    assert _apply(spark, word_case, titles) == [t.title() for t in titles]


def peel(t: str) -> str:
    """The quote-peeling loop, one pair at a time, as a brute-force reference."""
    t = t.strip(" ")
    while len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1].strip(" ")
    return t


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=' "AB', max_size=9), min_size=1, max_size=25))
def test_strip_title_quotes_matches_the_loop_and_is_idempotent(spark, titles):
    once = _apply(spark, strip_title_quotes, titles)
    assert once == [peel(t) for t in titles]
    assert _apply(spark, strip_title_quotes, once) == once


@settings(max_examples=30, deadline=None)
@given(st.lists(ascii_titles, min_size=1, max_size=20))
def test_headline_case_is_idempotent(spark, titles):
    once = _apply(spark, headline_case, titles)
    assert _apply(spark, headline_case, once) == once


def test_title_key_ignores_quotes_and_case(spark):
    got = _apply(spark, lambda c: title_key(c, fold_case=True), ['"Quiet Cove"', " QUIET COVE ", '""', None])
    assert got == ["quiet cove", "quiet cove", None, None]
