"""Whitening of integer vectors by their leading principal components.

The covariance matrix is never formed. Each pass over the vectors multiplies it by a narrow block
of directions: every task centres its rows, takes its share of X'(XQ) and sends back that small
matrix. A Chebyshev polynomial of such products damps the unwanted part of the spectrum, then an
orthogonal basis and a small eigenproblem (Rayleigh-Ritz) give the next block. It stops when the
residuals prove the leading components exact to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from easel.llm.columns import without
from easel.session import cut_lineage, release

# Directions carried beyond the wanted ones, and the degree of the damping polynomial.
GUARDS, DEGREE = 24, 8
# Lanczos steps that estimate the lower end of the spectrum.
BOUND_STEPS = 8
# Residual, as a share of the largest eigenvalue, from which a component counts as exact.
EXACT = 1e-13


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors as the rows of a matrix; all must have one length."""
    lengths = set(column.value_lengths().to_pylist())
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(lengths)}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(vectors: DataFrame) -> DataFrame:
    """The vectors as blocks of rows, written once for all passes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                yield pa.RecordBatch.from_arrays([pa.array([len(rows)], "i4"), pa.array([rows.tobytes()])], ["rows", "data"])

    # Blocks are gathered into files of even size, as every pass costs a task for each file.
    return cut_lineage(vectors.mapInArrow(pack, "rows int, data binary").hint("rebalance"), "vectors")


def _summed(blocks: DataFrame, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``share`` over all blocks; each task sends one array. None without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, data in zip(*(c.to_pylist() for c in batch.columns)):
                part = share(np.frombuffer(data, "i8").reshape(rows, -1))
                total = part if total is None else total + part
        if total is not None:
            head = [pa.array([total.dtype.str]), pa.array([list(total.shape)], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*head, pa.array([total.tobytes()])], ["kind", "shape", "data"])

    parts = blocks.mapInArrow(run, "kind string, shape array<int>, data binary").collect()
    arrays = [np.frombuffer(p["data"], p["kind"]).reshape(p["shape"]) for p in parts]
    if len({a.shape for a in arrays}) > 1:
        raise ValueError("vectors of different lengths")
    return sum(arrays[1:], arrays[0]) if arrays else None


@dataclass
class Whitening:
    """Counts, sums and leading components of a list of vectors."""

    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float = 0.0

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """``count * x - sums`` for each row, in whole numbers."""
        return self.count * rows - self.sums

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows: each component has variance 1 over the fitted vectors."""
        return (self.deviations(rows) / self.count) @ (self.components / np.sqrt(self.eigenvalues))


Times = Callable[[np.ndarray], np.ndarray]


def _least(times: Times, size: int) -> float:
    """About the least eigenvalue, from a few Lanczos steps less their last residual."""
    basis = np.zeros((size, 0))
    new = np.random.default_rng(5).standard_normal((size, 1))
    products = np.zeros((size, 0))
    for _ in range(min(size, BOUND_STEPS)):
        basis = np.hstack([basis, new / np.linalg.norm(new)])
        products = np.hstack([products, times(basis[:, -1:])])
        new = products[:, -1:]
        for _ in range(2):
            new = new - basis @ (basis.T @ new)
        if np.linalg.norm(new) <= 1e-12 * np.linalg.norm(products[:, -1]):
            return 0.0  # the steps closed early and saw a part of the spectrum only
    return max(0.0, float(np.linalg.eigvalsh(basis.T @ products)[0] - np.linalg.norm(new)))


def _filtered(times: Times, block: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``block``: small on [low, high], growing above.

    Scaled so that directions at ``top`` keep their size.
    """
    centre, half = (high + low) / 2, (high - low) / 2
    first = scale = half / (centre - top)
    before, now = block, (times(block) - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (times(now) - centre * now) * (2 * after / half) - scale * after * before
        scale = after
    return now


def fit(vectors: DataFrame, components: int = 8, rounds: int = 200) -> Whitening:
    """Fit on a DataFrame whose only column is an array of whole numbers (long), without NULLs.

    There are fewer than ``components`` where the vectors vary in fewer directions, and none for an
    empty table or equal vectors. Repeated rows count each time. A component's sign makes its
    largest entry positive. Vectors of different lengths are an error.
    """
    blocks = _packed(vectors)
    counted = _summed(blocks, lambda x: np.concatenate([[len(x)], x.sum(0)]))
    if counted is None:
        return Whitening(0, np.zeros(0, "i8"), np.zeros(0), np.zeros((0, 0)), 0.0)
    found = Whitening(int(counted[0]), counted[1:], np.zeros(0), np.zeros((len(counted) - 1, 0)), 0.0)
    found.trace = float(_summed(blocks, lambda x: np.sum((found.deviations(x) / found.count) ** 2)[None])[0]) / found.count
    size = len(found.sums)
    if found.trace > 0:

        def times(block: np.ndarray) -> np.ndarray:
            def share(x: np.ndarray) -> np.ndarray:
                centred = found.deviations(x) / found.count
                return centred.T @ (centred @ block)

            return _summed(blocks, share) / found.count

        basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(size, components + GUARDS))))[0]
        low, least = _least(times, size), np.inf
        for _ in range(rounds):
            product = times(basis)
            values, turn = np.linalg.eigh(basis.T @ product)
            values, turn = values[::-1], turn[:, ::-1]
            basis, product = basis @ turn, product @ turn
            kept = min(components, int(np.sum(values > 1e-12 * found.trace)))
            error = np.linalg.norm(product[:, :kept] - basis[:, :kept] * values[:kept], axis=0).max(initial=0) / values[0]
            # Rounding may stop the residuals a little above the bound; then they no longer fall.
            if error <= EXACT or (error <= 100 * EXACT and error > least / 2):
                break
            least = min(least, error)
            high = max(values[-1], low + 1e-9 * values[0])
            basis = np.linalg.qr(_filtered(times, basis, low, high, values[0]))[0]
        else:
            raise ArithmeticError(f"components not exact after {rounds} rounds: residual {error:.1e}")
        signs = np.sign(basis[np.abs(basis).argmax(0), np.arange(basis.shape[1])])
        found.eigenvalues, found.components = values[:kept], (basis * signs)[:, :kept]

        def moments(x: np.ndarray) -> np.ndarray:
            white = found.project(x)
            return np.vstack([white.sum(0), white.T @ white])

        mean, *square = _summed(blocks, moments) / found.count
        found.identity_error = float(np.abs(np.array(square) - np.outer(mean, mean) - np.eye(kept)).max())
    release(blocks)
    return found


def whiten(model: Whitening, df: DataFrame, vector_col: str) -> DataFrame:
    """Replace ``vector_col`` by ``deviation`` and ``whitened``, one number for each component.

    ``deviation`` is the exact sum of (count * x - sums)² over the vector, NULL where that exceeds a
    long. Every other column is kept; one named like a result column gives way.
    """
    rows = without(df, "deviation", "whitened")
    kept = [f for f in rows.schema.fields if f.name != vector_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(vector_col))
            apart = model.deviations(x)
            squares = np.sum(apart * apart, 1)  # right unless it wrapped, which the rough sum tells
            fits = (np.sum(apart.astype(float) ** 2, 1) < 1.5 * 2.0**63) & (squares >= 0)
            white = model.project(x)
            ends = np.arange(len(x) + 1, dtype="i4") * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(squares, mask=~fits), lists],
                [*(f.name for f in kept), "deviation", "whitened"],
            )

    added = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return rows.mapInArrow(run, T.StructType([*kept, *added]))


def usable(vector: str) -> Column:
    """Whether a vector is there and holds neither NULL nor an infinite or undefined entry."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.col(vector).isNotNull() & ~odd
