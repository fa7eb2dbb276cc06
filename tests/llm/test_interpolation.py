"""The interpolated n-gram model against counts made by hand. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from easel.llm import interpolation

TEXTS = ["The cat sat", "the cat ran\tfar", "a dog sat", "", None, "the cat sat", "É é  x", "word " * 3000]


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w] + ["\n"]


def test_base_score_and_counts(spark):
    df = spark.createDataFrame([(i, t, i % 3 != 2) for i, t in enumerate(TEXTS)], "id long, text string, learn boolean")
    found = {r["id"]: r for r in interpolation.score(df, F.col("learn"), id_col="id").collect()}
    seen = Counter(w for i, t in enumerate(TEXTS) if i % 3 != 2 for w in words(t))
    total = sum(seen.values())
    for i, text in enumerate(TEXTS):
        own = words(text)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert found[i]["base_score"] == pytest.approx(sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
        assert found[i]["score"] < 0


@pytest.mark.parametrize("order", [2, 3])
def test_mixture_equals_its_formula(spark, monkeypatch, order):
    """With fixed weights, each token's chance is the mixture of plain relative frequencies."""
    weights = np.tile(np.arange(1, order + 2) / sum(range(order + 2)), (interpolation.BUCKETS, 1))
    monkeypatch.setattr(interpolation, "learn_weights", lambda cells, order: weights)
    texts = ["a b a b c", "b a b", "c", "a b c c"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in interpolation.score(df, F.col("doc_id") < 3, order).collect()}
    padded = [["<"] * (order - 1) + words(t) for t in texts]
    grams = [Counter(), *(Counter(tuple(p[i - k : i + 1]) for p in padded[:3] for i in range(order - 1, len(p))) for k in range(order))]
    contexts = [Counter(tuple(p[i - k : i]) for p in padded[:3] for i in range(order - 1, len(p))) for k in range(order)]
    for i, p in enumerate(padded):
        total = 0.0
        for at in range(order - 1, len(p)):
            chance = weights[0][-1] / (len(grams[1]) + 1)
            for k in range(order):
                before = contexts[k][tuple(p[at - k : at])]
                chance += weights[0][k] * grams[k + 1][tuple(p[at - k : at + 1])] / before if before else 0
            total += log10(chance)
        assert found[i] == pytest.approx(total)


def test_weights_find_the_mixture():
    """Tokens drawn half by the long context and half evenly give weights near a half."""
    cells = pd.DataFrame({"bucket": [3, 3], "ratios": [[interpolation.UNSEEN, 40], [interpolation.UNSEEN] * 2], "seen": [500_500, 499_500]})
    weights = interpolation.learn_weights(cells, 2)
    assert np.allclose(weights.sum(1), 1) and (weights > 0).all()
    assert weights[3] == pytest.approx([0, 0.5, 0.5], abs=0.01)


def test_learned_order_beats_single_words(spark):
    rng = np.random.default_rng(3)
    step = {w: [f"w{(7 * w + j) % 50}" for j in range(3)] for w in range(50)}
    texts = []
    for _ in range(400):
        at, text = 0, []
        for _ in range(30):
            text.append(step[at][rng.integers(3)])
            at = int(text[-1][1:])
        texts.append(" ".join(text))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = interpolation.score(df, F.col("doc_id") % 5 > 0).filter("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.5 * held[1]


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert interpolation.score(none, F.lit(True)).count() == 0
    rows = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string").withColumn("Score", F.lit(1))
    found = interpolation.score(rows, F.lit(None).cast("boolean")).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["1", "1", "None"] and all(r["train_tokens"] == 0 for r in found)
