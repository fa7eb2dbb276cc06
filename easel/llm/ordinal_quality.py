"""Quality classifier: ordinal regression on graded ratings.

A cumulative-link model gives each text one number, the sum of the weights of its hashed
features, and places ordered thresholds along it. The chance of a grade above threshold k is the
logistic function of the number less the threshold, so all grades share the weights. From these
chances come the expected grade and the chance of a wanted grade, by which texts are selected.

Features are the words a text holds, and the shares of its word shapes: case, digits and
punctuation as they follow each other, and words that repeat the one before.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
# Rated texts that the model learns from at most.
RATED_LIMIT = 8_000
# A feature counts only if it goes with the grades this many standard errors from chance; with
# hundreds of words to a text, weights of chance features would drown the others.
MIN_LINK = 5.0
# Word features are 1; shares of shapes are below 1 and get room to outweigh several words.
SHAPE_SCALE = 10.0

_SHAPE = [(re.compile(p), s) for p, s in ((r"[^\W\d_]*[^\W\d_A-Z][^\W\d_]*", "a"), (r"[A-Z]+", "A"), (r"\d+", "0"))]
_WORD = re.compile(r"[^\W\d_]+")


def _shape(word: str) -> str:
    for pattern, letter in _SHAPE:
        word = pattern.sub(letter, word)
    return word[:12]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and their values: 1 for a word, the square root of its share for a shape."""
    tokens = (text or "").split()
    shapes: Counter[str] = Counter()
    words: set[str] = set()
    for token, count in Counter(tokens).items():
        shapes[_shape(token)] += count
        words.update(_WORD.findall(token.lower()))
    shapes["again"] = sum(a == b for a, b in zip(tokens, tokens[1:]))
    names = [*("w" + w for w in words), *("s" + s for s, n in shapes.items() if n)]
    values = [*[1.0] * len(words), *(SHAPE_SCALE * (n / len(tokens)) ** 0.5 for n in shapes.values() if n)]
    index = np.fromiter((zlib.crc32(n.encode("utf-8", "replace")) % FEATURES for n in names), "i4", len(names))
    return index, np.array(values, "f4")


@dataclass
class CumulativeLink:
    """Weights over hashed features, and the ascending thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 400) -> CumulativeLink:
        """Maximise the likelihood of the grades by gradient steps with a small penalty on weights."""
        top = int(grades.max(initial=0))
        thresholds = np.arange(top, dtype="f8") - top / 2
        if not top:
            return cls(np.zeros(FEATURES, "f4"), thresholds)
        index = np.concatenate([i for i, _ in rows])
        value = np.concatenate([v for _, v in rows]).astype("f8")
        row = np.repeat(np.arange(len(rows)), [len(i) for i, _ in rows])
        off = grades - grades.mean()
        total, squares, shared = (np.bincount(index, w, minlength=FEATURES) for w in (value, value**2, value * off[row]))
        spread = np.sqrt(np.maximum(squares - total**2 / len(rows), 1e-9))
        common = (np.abs(shared) >= MIN_LINK * off.std() * spread)[index]
        kept, column = np.unique(index[common], return_inverse=True)
        row, value = row[common], value[common]
        weights, gains = np.zeros(len(kept)), np.full(len(kept), 1e-6)
        gap_gains = np.full(top, 1e-6)
        above = grades[:, None] > np.arange(top)  # has the text passed threshold k?
        for _ in range(steps):
            place = np.bincount(row, value * weights[column], minlength=len(rows))
            tail = 1 / (1 + np.exp(np.clip(thresholds - place[:, None], -30, 30)))
            miss = above - tail
            pull = np.bincount(column, value * miss.sum(1)[row], minlength=len(kept)) / len(rows) - 2e-4 * weights
            push = -miss.mean(0)
            gains += pull**2
            gap_gains += push**2
            weights += 0.3 * pull / np.sqrt(gains)
            thresholds = np.sort(thresholds + 2.0 * push / np.sqrt(gap_gains))
        full = np.zeros(FEATURES, "f4")
        full[kept] = weights
        return cls(full, thresholds)

    def tails(self, text: str | None) -> np.ndarray:
        """The chances that a text's grade is above 0, above 1, and so on."""
        index, value = features(text)
        return 1 / (1 + np.exp(np.clip(self.thresholds - float(self.weights[index] @ value), -30, 30)))


def fit(rated: DataFrame, grade_col: str = "grade", text_col: str = "text", limit: int = RATED_LIMIT) -> CumulativeLink:
    """Learn from up to ``limit`` rated texts, picked by their hash; grades are whole numbers from 0.

    Rows without a grade teach nothing. Without any two grades every text has the same chances.
    """
    rows = rated.select(F.col(grade_col).cast("int").alias("grade"), F.col(text_col).alias("text"))
    rows = rows.filter("grade >= 0")

    @F.pandas_udf("index binary, value binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[a.tobytes() for a in features(t)] for t in texts], columns=["index", "value"])

    found = rows.select("grade", hashed("text").alias("f")).limit(limit).collect()
    pairs = [(np.frombuffer(r["f"]["index"], "i4"), np.frombuffer(r["f"]["value"], "f4")) for r in found]
    return CumulativeLink.fit(pairs, np.array([r["grade"] for r in found], int))


def score(model: CumulativeLink, text: Column, wanted: int) -> Column:
    """Struct of ``expected_grade`` and ``tail_probability``, the chance of grade ``wanted`` or more.

    A NULL text counts as empty.
    """

    @F.pandas_udf("expected_grade double, tail_probability double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        tails = [model.tails(t) for t in texts]
        chance = [float(t[wanted - 1]) if 0 < wanted <= len(t) else float(wanted <= 0) for t in tails]
        return pd.DataFrame({"expected_grade": [float(t.sum()) for t in tails], "tail_probability": chance})

    return scored(text)
