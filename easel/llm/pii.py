"""Personal data: candidates from generous patterns, judged by boosted trees.

Strict rules (a well-formed address, a valid checksum, the right number of digits) always count.
Looser patterns propose further spans that may overlap: written-out addresses, telephone numbers
in national form, numbers with odd separators. Gradient-boosted trees give each a probability
from its format and the words around it, and spans over their kind's threshold are added where
they overlap nothing stronger. Thresholds are set on examples that the trees have not seen.

The trees learn from examples that this module makes up from patterns; no corpus text is needed.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Starts at the first digit of a run only, as later ones would fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, str, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _byte(number: str) -> bool:
    """Whether a decimal number of any length is at most 255."""
    number = number.lstrip("0")
    return len(number) < 3 or (len(number) == 3 and number <= "255")


def _checksum(digits: str) -> bool:
    """Luhn's test of a card number."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from each ``@`` outward: the pattern would try every start of a long word."""
    last, at = 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, "email", found.end()
        last = found.end() if found else at + 1
        at = text.find("@", last)


def strict_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the strict rules find, leftmost and not overlapping in a kind."""
    spans = list(_emails(text))
    if re.search("[0-9]", text):
        spans += [(m.start(), "ip", m.end()) for m in _IP.finditer(text) if all(map(_byte, m[0].split(".")))]
        for found in _CARD.finditer(text):
            if 12 <= len(digits := _digits(found[0])) <= 19 and _checksum(digits):
                spans.append((found.start(), "card", found.end()))
        spans += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


_LOOSE_EMAIL = re.compile(r"\b[\w.%+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,64}){1,5}", re.I)
_LOOSE_NUMBER = re.compile(r"[(+]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?![0-9])")


def loose_spans(text: str) -> Iterator[Span]:
    """Candidates of every kind they might be; spans may overlap."""
    if "at]" in text or "at)" in text or "AT]" in text or "AT)" in text:
        yield from ((m.start(), "email", m.end()) for m in _LOOSE_EMAIL.finditer(text))
    for found in _LOOSE_NUMBER.finditer(text):
        count = len(_digits(found[0]))
        if count >= 12:
            yield found.start(), "card", found.end()
        if count <= 15:
            yield found.start(), "phone", found.end()


_CUES = {
    "email": re.compile(r"mail|contact|write|reach", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|payment|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|cell|fax|whatsapp|llam|appel|ruf", re.I),
}
_OTHER = re.compile(r"order|invoice|isbn|version|total|price|ref|serial|token|id\b|no\.|[$€£#=\"]", re.I)


def candidate_features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, as numbers."""
    start, kind, end = span
    found, before = text[start:end], text[max(0, start - 30) : start]
    digits = _digits(found)
    groups = re.findall("[0-9]+", found)
    return [
        KINDS.index(kind),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        len(groups[-1]) if groups else 0,
        float(bool(digits) and _checksum(digits)),
        *(found.count(c) for c in "+(-./ "),
        float(digits[:1] == "0"),
        float(bool(_CUES[kind].search(before))),
        float(bool(_OTHER.search(before))),
        float(text[start - 1 : start].isalnum() if start else False),
        float(text[end : end + 1].isalnum()),
    ]


def _examples(count: int, seed: int) -> Iterator[tuple[str, Span, bool]]:
    """Made-up candidates in a few words of context, and whether they are personal data."""
    rng = random.Random(seed)

    def fill(pattern: str) -> str:
        return re.sub("9", lambda _: str(rng.randrange(10)), pattern)

    def card(pattern: str) -> str:
        while not _checksum(_digits(number := fill(pattern))):
            pass
        return number

    yes = {
        "phone": ["(999) 555-9999", "999-555-9999", "0999 9999999", "099/9999999", "099 99 99 99 99", "999.555.9999"],
        "card": ["9999.9999.9999.9999", "9999/9999/9999/9999", "9999  9999  9999  9999"],
        "email": ["user99 [at] mail dot example", "jo.doe(at)mail9.example.com", "info [at] example [dot] org"],
    }
    no = {
        "phone": ["2099-99-99 99", "9999999", "9.99.999.99", "99/99/2099", "999999999999999"],
        "card": ["9999999999999999", "999999999999", "2099-99-99 99 99 99", "9999 9999 9999 9999", "99.99.99.99.99.99"],
        "email": ["meet (at) noon. Then", "look [at] this. Well", "stay (at) home.Now"],
    }
    # Common telephone formats that other numbers share: only the words before them tell.
    either = ["99999999999", "9999999999", "999 999 999", "999999999", "99 9999 9999"]
    cues = {"phone": ["call", "tel.", "my phone is", "fax"], "card": ["card", "my visa is"], "email": ["mail", "write to"]}
    plain = ["the of and", "la de que", "order", "invoice no.", "total $", "ref", "version", "id", "was in"]
    for _ in range(count):
        kind, real = rng.choice(("phone", "card", "email")), rng.random() < 0.5
        shared = kind == "phone" and rng.random() < 0.4
        pattern = rng.choice(either if shared else (yes if real else no)[kind])
        found = card(pattern) if real and kind == "card" else pattern if kind == "email" else fill(pattern)
        cued = real if shared else rng.random() < (0.9 if real else 0.1)
        cue = rng.choice(cues[kind] if cued else plain)
        text = f"{cue} {found} and so on"
        yield text, (len(cue) + 1, kind, len(cue) + 1 + len(found)), real


@dataclass
class BoostedTrees:
    """Binary gradient boosting with small trees over a few numeric features."""

    trees: list = field(default_factory=list)
    rate: float = 0.3

    def _grow(self, x: np.ndarray, miss: np.ndarray, weight: np.ndarray, depth: int) -> tuple:
        """A leaf (value,) or (feature, cut, low side, high side); the split that gains most."""
        best, gain = None, 1e-6 + miss.sum() ** 2 / (weight.sum() + 1)
        for feature in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[:, feature])[:-1]:
                low = x[:, feature] <= cut
                score = sum(miss[s].sum() ** 2 / (weight[s].sum() + 1) for s in (low, ~low))
                if score > gain:
                    best, gain = (feature, cut, low), score
        if not best:
            return (miss.sum() / (weight.sum() + 1),)
        feature, cut, low = best
        return feature, cut, *(self._grow(x[s], miss[s], weight[s], depth - 1) for s in (low, ~low))

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3) -> BoostedTrees:
        for _ in range(rounds):
            chance = self.chances(x)
            self.trees.append(self._grow(x, y - chance, chance * (1 - chance), depth))
        return self

    def chances(self, x: np.ndarray) -> np.ndarray:
        return np.array([self.chance(row) for row in x])

    def chance(self, row: list[float] | np.ndarray) -> float:
        total = 0.0
        for node in self.trees:
            while len(node) > 1:
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += self.rate * node[0]
        return float(1 / (1 + np.exp(-total)))


@dataclass
class Detector:
    """Trees, and for each kind the probability from which a candidate counts."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, examples: int = 3_000, precision: float = 0.995) -> Detector:
        """Learn from ``examples`` made-up candidates; set thresholds for ``precision`` on as many others."""
        sets = []
        for seed in (1, 2):
            made = list(_examples(examples, seed))
            sets.append((np.array([candidate_features(t, s) for t, s, _ in made]), np.array([float(r) for *_, r in made])))
        trees = BoostedTrees().fit(*sets[0])
        x, real = sets[1]
        chance, thresholds = trees.chances(x), {}
        for i, kind in enumerate(KINDS):
            order = np.argsort(-chance[x[:, 0] == i], kind="stable")
            hits, sure = real[x[:, 0] == i][order], chance[x[:, 0] == i][order]
            good = np.nonzero(np.cumsum(hits) >= precision * np.arange(1, len(hits) + 1))[0]
            thresholds[kind] = max(0.5, float(sure[good[-1]])) if len(good) else 2.0
        return cls(trees, thresholds)

    def spans(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """(kind, start, end, strict) of all personal data in a text, by start and then kind."""
        if not text or not re.search(r"[0-9@]|at[\])]", text, re.I):
            return []
        strict = strict_spans(text)
        taken = [(a, b) for a, _, b in strict]
        judged = [(self.trees.chance(candidate_features(text, s)), s) for s in loose_spans(text)]
        added = []
        for chance, (start, kind, end) in sorted(judged, key=lambda c: (-c[0], c[1])):
            if chance >= self.thresholds[kind] and all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                added.append((start, kind, end))
        found = [(s, True) for s in strict] + [(s, False) for s in added]
        found.sort(key=lambda f: (f[0][0], KINDS.index(f[0][1])))
        return [(kind, start, end, rule) for (start, kind, end), rule in found]


def find(model: Detector, text: Column) -> Column:
    """The spans of personal data in a text, as ``SPANS``; none for NULL.

    Positions count code points from 0; ends are exclusive. ``strict`` marks what the rules found.
    """

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        keys = ("kind", "start", "end", "strict")
        return pd.Series([[dict(zip(keys, s)) for s in model.spans(t)] for t in texts], dtype=object)

    return found(text)


def redact(model: Detector, text: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def clean(text: str | None) -> str | None:
        out, last = [], 0
        for kind, start, end, _ in model.spans(text):
            if start >= last:
                out += [text[last:start], f"<{kind}>"]
            last = max(last, end)
        return "".join([*out, text[last:]]) if out else text

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return cleaned(text)
