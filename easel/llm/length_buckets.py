"""Packing: length buckets that waste the least padding, and batches of a fixed token budget.

The lengths of all documents form one histogram, exact up to 256 and then in steps of less than
one percent, so its size does not grow with the corpus. Dynamic programming over it finds the
bucket boundaries with the least padding. Inside a bucket every document is padded to the
boundary, so a batch holds as many documents as fit the budget. Large buckets are numbered in
shards of bounded size, each of which leaves at most one batch unfilled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from easel.llm.columns import without

BUCKETS = 16
TOKEN_BUDGET = 65_536
# Documents that are numbered together.
SHARD_ROWS = 50_000

RESULTS = ("bucket", "padded_length", "batch")


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets that pad all documents least.

    ``lengths`` ascend and are distinct. Padding is the boundary less the length, over all
    documents, so it is least where the sum of boundaries is.
    """
    size, below = len(lengths), np.concatenate([[0], np.cumsum(counts)]).astype("f8")
    cost = np.concatenate([[0.0], lengths * below[1:]])
    steps = []
    for _ in range(min(buckets, size) - 1):
        start = np.zeros(size + 1, int)
        better = cost.copy()
        for end in range(1, size + 1):
            whole = cost[:end] + lengths[end - 1] * (below[end] - below[:end])
            start[end] = whole.argmin()
            better[end] = whole[start[end]]
        steps.append(start)
        cost = better
    found, end = [], size
    for start in [*reversed(steps), np.zeros(size + 1, int)]:
        if end:
            found.append(int(lengths[end - 1]))
            end = start[end]
    return found[::-1]


def _step(length: Column) -> Column:
    """The histogram's class of a length: its eight leading binary digits."""
    shift = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)) + F.lit(0.5))).cast("int") - 7)
    return F.floor(length / F.pow(F.lit(2.0), shift)) * F.pow(F.lit(2.0), shift)


def pack(df: DataFrame, length_col: str, id_col: str = "doc_id", buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """``df`` with ``bucket`` (from 0), ``padded_length`` and ``batch``, all of one bucket.

    A NULL length counts as 0. A document longer than the budget is a batch of its own. Input
    columns named like a result give way. ``df`` is read twice, so it should be stored.
    """
    length = F.coalesce(F.col(length_col), F.lit(0)).cast("long")
    per_step = df.select(length.alias("length")).groupBy(_step(F.col("length")).alias("step"))
    histogram = per_step.agg(F.max("length").alias("length"), F.count(F.lit(1)).alias("count")).orderBy("length").collect()
    tops, counts = (np.array([r[k] for r in histogram], "i8") for k in ("length", "count"))
    bounds = boundaries(tops, counts, buckets) if len(tops) else [0]
    sizes = np.add.reduceat(counts, np.searchsorted(tops, [-1, *bounds[:-1]], side="right")) if len(tops) else [0]

    def each(values: list[int]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("bucket")).cast("long")

    bucket = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds[:-1]]).cast("array<bigint>"), lambda b: b < length))
    rows = without(df, *RESULTS).withColumn("bucket", bucket)
    rows = rows.withColumn("padded_length", each(bounds))
    shards = each([1 + int(n) // SHARD_ROWS for n in sizes])
    rows = rows.withColumn("__shard", F.pmod(F.xxhash64(id_col, F.monotonically_increasing_id()), shards))
    place = F.row_number().over(Window.partitionBy("bucket", "__shard").orderBy(length, id_col)) - 1
    fitting = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))))
    batch = F.concat_ws("-", "bucket", "__shard", F.floor(place / fitting).cast("long"))
    return rows.withColumn("batch", batch).drop("__shard")
