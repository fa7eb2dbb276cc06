"""Classes of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from easel.llm import signature_join
from easel.llm.spot_signatures import signatures

SCHEMA = "doc_id long, spots array<int>, Class_ID string, size long"


def classes_of_all_pairs(sets, at_least):
    """Smallest id reachable, by comparing every pair."""
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and (a == b or len(a & b) >= at_least * len(a | b) - 1e-9):
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return {i: root(i) for i in sets}


def edited(rng, base, changes):
    kept = set(base)
    for _ in range(changes):
        if rng.random() < 0.5 and len(kept) > 1:
            kept.remove(rng.choice(sorted(kept)))
        else:
            kept.add(rng.randrange(-(2**31), 2**31))
    return kept


@pytest.mark.parametrize("at_least", [0.7, 0.8])
def test_classes_equal_those_of_all_pairs(spark, at_least):
    rng = random.Random(5)
    passage = [rng.randrange(2**31) for _ in range(12)]  # stands in many texts
    sets = [set(), set(), {1}, {1}, {1, 2}, {1, 2, 3, 4}, {1, 2, 3, 4, 5}]
    for size in (4, 5, 9, 10, 15, 30, 60):
        for _ in range(4):
            base = {rng.randrange(-(2**31), 2**31) for _ in range(size)} | set(rng.sample(passage, rng.choice((0, 6, 12))))
            sets += [edited(rng, base, rng.randrange(1 + size // 4)) for _ in range(12)]
    hot = {rng.randrange(2**31) for _ in range(40)}
    sets += [edited(rng, hot, rng.randrange(9)) for _ in range(150)]  # a group far larger than the others
    rng.shuffle(sets)
    sets = dict(enumerate(sets))
    df = spark.createDataFrame([(i, sorted(s), "kept", 1) for i, s in sets.items()], SCHEMA)
    found = {r["doc_id"]: r["class_id"] for r in signature_join.with_classes(df, "spots", at_least=at_least).collect()}
    want = classes_of_all_pairs(sets, at_least)
    assert 20 < len(set(want.values())) < len(sets) - 100
    assert found == want


def test_odd_rows(spark):
    rows = [(3, [7], "x", 1), (3, [7], "x", 1), (None, [7], "x", 1), (4, None, "x", 1), (5, [], "x", 1), (6, [], "x", 1), (None, None, None, None)]
    found = signature_join.with_classes(spark.createDataFrame(rows, SCHEMA), "spots")
    assert found.columns == ["doc_id", "spots", "size", "class_id"]
    got = sorted(((r["doc_id"], r["class_id"]) for r in found.collect()), key=str)
    assert got == sorted([(3, 3), (3, 3), (None, 3), (4, 4), (5, 5), (6, 5), (None, None)], key=str)
    assert signature_join.with_classes(spark.createDataFrame([], SCHEMA), "spots").count() == 0


def test_texts_with_a_few_changed_words_are_near_copies(spark):
    rng = random.Random(9)
    words = "the is a that was to lake barn hill red old tree cloud river paint brush snow light dark near far quiet".split()
    base = [rng.choice(words) for _ in range(600)]
    copy = base.copy()
    copy[100:103] = ["three", "new", "words"]
    other = [rng.choice(words) for _ in range(600)]
    texts = [(1, " ".join(base)), (2, " ".join(copy)), (3, " ".join(other)), (4, None)]
    df = spark.createDataFrame(texts, "doc_id long, text string").withColumn("spots", signatures(F.col("text")))
    found = {r["doc_id"]: r["class_id"] for r in signature_join.with_classes(df, "spots").collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4}
