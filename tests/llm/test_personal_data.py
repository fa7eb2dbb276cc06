"""Personal data against plain patterns, and the trees on formats they did not learn from.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from easel.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def plain(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), place, kind, m.end()))
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


PIECES = st.sampled_from(["1", "255", "256", "0", "007", ".", "..", " ", "-", "+", "(", ")", "@", "a", "b.c", "4539578763621486", "x@y.zz", "+34 911 234 567", "é"])


@given(st.lists(PIECES, max_size=30).map("".join))
def test_strict_rules_equal_the_plain_patterns(text):
    assert pii.strict_spans(text) == plain(text)


@pytest.fixture(scope="module")
def model():
    return pii.Detector.fit()


@pytest.mark.parametrize(
    "text",
    ["1.2.3." + "4" * 5_000, "1.2.3." + "0" * 5_000 + "4", "7" * 1_000_000, "1." * 500_000, "+1" + "(" * 500_000, "a" * 1_000_000 + "@", "- " * 500_000],
)
def test_very_long_runs_take_seconds(model, text):
    started = time.monotonic()
    model.spans(text)
    assert time.monotonic() - started < 20
    assert (("ip", 0, len(text), True) in model.spans(text[:6000])) == (text[:6000].endswith("04"))


def test_trees_tell_loose_formats_by_their_words(model):
    """Numbers and cues are put together in ways that the learning examples do not use."""
    real = ["Please phone 612 345 678 after six", "Tel: 0171 5550199", "mobile 07700 900123 thanks", "whatsapp (555) 010-9988", "llame al 915 550 101 hoy", "fax 5550109988."]
    other = ["order 612 345 678 was sent", "the total of 5550109988 items", "ref 915 550 101 is closed", "published on 2019-04-05 12", "invoice no. 0171555019", "serial 77009001234"]
    caught = [any(kind == "phone" for kind, *_ in model.spans(t)) for t in real]
    wrong = [bool(model.spans(t)) for t in other]
    assert sum(caught) >= 5 and sum(wrong) <= 1, (caught, wrong)
