"""Whitening against a dense eigensolver. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from easel.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, [int(v) for v in x]) for i, x in enumerate(rows)], "id long, x array<long>")


@pytest.mark.parametrize("size", [5, 48])
def test_equals_dense_solution(spark, size):
    x = np.random.default_rng(1).normal(0, 300, (400, size)) * np.linspace(1, 3, size)
    x = np.vstack([x, x[:7]]).astype(int) + 100_000
    df = table(spark, x)
    model = whitening.fit(df.select("x"))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = (x - x.mean(0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = {r["id"]: r for r in whitening.whiten(model, df, "x").collect()}
    white = np.array([got[i]["whitened"] for i in range(len(x))])
    assert np.allclose(np.abs(white), np.abs(wanted), atol=1e-9)
    assert model.identity_error < 1e-9 and np.isclose(model.trace, values.sum())
    sums = [sum(int(v) for v in x[:, j]) for j in range(size)]
    for i in (0, 401):
        assert got[i]["deviation"] == sum((len(x) * int(v) - s) ** 2 for v, s in zip(x[i], sums))


def test_fewer_directions_than_components(spark):
    line = np.outer(np.arange(9), [1, 2, 3])
    assert np.allclose(whitening.fit(table(spark, line).select("x")).eigenvalues, [14 * np.var(np.arange(9))])
    flat = table(spark, np.ones((4, 3)))
    model = whitening.fit(flat.select("x"))
    assert [r["whitened"] for r in whitening.whiten(model, flat, "x").collect()] == [[]] * 4


def test_empty_table_and_clashing_names(spark):
    empty = table(spark, []).withColumn("Deviation", F.lit("x"))
    found = whitening.whiten(whitening.fit(empty.select("x")), empty, "x")
    assert found.columns == ["id", "deviation", "whitened"] and found.count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    df = table(spark, [[0], [4_000_000_000]])
    assert [r["deviation"] for r in whitening.whiten(whitening.fit(df.select("x")), df, "x").collect()] == [None, None]


def test_usable_vectors(spark):
    rows = [([1.0, 2.0],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r["ok"] for r in df.select(whitening.usable("v").alias("ok")).collect()] == [True, False, False, False, False]
