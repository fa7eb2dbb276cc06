"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1, and for each bit one binary classifier over hashed
character trigrams learns which side a text is on. A text's language is the one whose codeword
costs the least loss over all bits, each bit weighted by how well its classifier does, so single
bits may be wrong. A text whose two nearest codewords cost nearly the same is flagged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 2_048
# Labelled texts of each language that the classifiers learn from at most.
PER_LANGUAGE = 500
# Least difference in probability between the best two languages of a clear text.
CLEAR_MARGIN = 0.2

# ASCII bytes other than letters become spaces; bytes of other letters stay.
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams in a lower-cased text."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_PLAIN) + b" ", "u1")
    counts = np.zeros(FEATURES)
    for start in range(0, len(raw) - 2, 1 << 20):
        part = raw[start : start + (1 << 20) + 2].astype("u4")
        mixed = (part[:-2] * 65_599 + part[1:-1]) * 65_599 + part[2:]
        counts += np.bincount((mixed * np.uint32(2_654_435_761)) >> 21, minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum())).astype("f4")


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 for each language, far apart from the others.

    Up to seven languages get every way to split them in two; more get the best of some random
    codes, with about ten bits for each doubling of the languages.
    """
    if languages <= 7:
        splits = np.arange(max(0, 2 ** (languages - 1) - 1))
        bits = [np.ones(len(splits), int), *((splits >> i) & 1 for i in range(languages - 1))]
        return 2 * np.array(bits[:languages], int).reshape(languages, len(splits)) - 1
    rng, width = np.random.default_rng(0), math.ceil(10 * math.log2(languages))
    codes = (2 * rng.integers(0, 2, (languages, width)) - 1 for _ in range(50))
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * width * np.eye(languages)))


@dataclass
class LanguageCodes:
    """A fitted model: languages, their codewords, and the classifier and weight of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, profiles: np.ndarray, labels: list[str], steps: int = 300) -> LanguageCodes:
        """Learn all bits at once by logistic regression; each language weighs the same."""
        languages = sorted(set(labels))
        codes = codewords(len(languages))
        row = np.searchsorted(languages, labels) if languages else np.zeros(0, int)
        share = 1 / np.bincount(row, minlength=1)[row] / max(1, len(languages)) if len(row) else np.zeros(0)
        wanted = codes[row].astype("f4") if len(row) else np.zeros((0, codes.shape[1] if codes.ndim > 1 else 0), "f4")
        weights, bias = np.zeros((FEATURES, wanted.shape[1]), "f4"), np.zeros(wanted.shape[1], "f4")
        speed = 0 * weights
        for _ in range(steps if wanted.size else 0):
            pull = wanted / (1 + np.exp(np.clip(wanted * (profiles @ weights + bias), -30, 30))) * share[:, None]
            speed = 0.9 * speed + profiles.T @ pull - 1e-5 * weights
            weights, bias = weights + 5 * speed, bias + 0.5 * pull.sum(0)
        right = ((wanted * (profiles @ weights + bias) > 0) * share[:, None]).sum(0) if wanted.size else np.ones(0)
        trust = np.clip(2 * right - 1, 0.01, 1)
        return cls(languages, codes, weights, bias, trust / max(1e-9, trust.mean()) if trust.size else trust)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability among those known, and whether the text is ambiguous."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        side = trigram_profile(text) @ self.weights + self.bias
        loss = (np.logaddexp(0, -self.codes * side) * self.trust).sum(1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        first = int(chance.argmax())
        second = np.delete(chance, first).max(initial=0)
        return self.languages[first], float(chance[first]), bool(chance[first] - second < CLEAR_MARGIN)


def fit(df: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = PER_LANGUAGE) -> LanguageCodes:
    """Learn from up to ``per_language`` texts of each language in ``df``, picked by their hash.

    Equal texts of a language count once. Rows without a language, a text or letters teach nothing.
    """
    rows = df.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    picked = rows.select("lang", "key").distinct().withColumn("rank", rank).filter(F.col("rank") <= per_language)
    last = picked.groupBy("lang").agg(F.max("key").alias("last"))  # one row a language
    rows = rows.join(F.broadcast(last), "lang").filter("key <= last").dropDuplicates(["lang", "key"])

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_profile(t).tobytes())

    found = rows.select("lang", profile("text").alias("profile")).collect()
    profiles = np.array([np.frombuffer(r["profile"], "f4") for r in found], "f4").reshape(-1, FEATURES)
    return LanguageCodes.fit(profiles, [r["lang"] for r in found])


def predict(model: LanguageCodes, text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A NULL text, or one without letters, is ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return predicted(text)
