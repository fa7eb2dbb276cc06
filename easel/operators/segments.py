"""Ordered scans within keys that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a key holding a
third of all rows would be processed by a single task. Here rows are instead range-partitioned
on (key, order, salt): a hot key spans many partitions, and the salt (each row's position in
the input scan) splits even a group of exact copies. Each partition is sorted and every row
takes a position; the run of one key inside one partition is a *segment*. Results are computed
inside segments and stitched across them through a per-segment summary whose size is the
number of segments (about the number of keys plus the number of partitions).

The tagged rows are written once to the shared checkpoint folder, so both the per-row pass and
the summary pass see the same segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from easel.session import cut_lineage

SEG = "__seg"
POS = "__pos"


def segment_rows(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with ``__seg`` (partition) and ``__pos`` (rank inside it), sorted by key then order."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("__salt", F.monotonically_increasing_id())
    sort = [*[F.col(k).asc_nulls_first() for k in key], *order, F.col("__salt").asc()]
    ranged = salted.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
    tagged = ranged.select(
        *df.columns, F.spark_partition_id().alias(SEG), F.monotonically_increasing_id().alias(POS)
    )
    return cut_lineage(tagged, "segments")


def _before(key: Sequence[str]):
    return Window.partitionBy(*key).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)


def number_in_order(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], name: str = "version_num"
) -> DataFrame:
    """Add ``name``: each row's 1-based place within its key in ``order`` (no gaps)."""
    seg = segment_rows(df, key, order)
    per = seg.groupBy(*key, SEG).agg(F.count(F.lit(1)).alias("__n"), F.min(POS).alias("__first"))
    done = F.coalesce(F.sum("__n").over(_before(key)), F.lit(0)).alias("__done")
    per = per.select(*key, SEG, "__first", done)
    placed = seg.join(per, [*key, SEG])
    number = (F.col("__done") + F.col(POS) - F.col("__first") + 1).cast("int")
    return placed.select(*df.columns, number.alias(name))


def next_in_order(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Add ``__has_next`` and ``__next_<c>``: the values of the following row of the same key."""
    seg = segment_rows(df, key, order)
    local = Window.partitionBy(*key, SEG).orderBy(POS)
    first_values = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(POS))
    per = seg.groupBy(*key, SEG).agg(F.max(POS).alias("__last"), first_values.alias("__head"))
    per = per.select(
        *key, SEG, "__last", F.lead("__head").over(Window.partitionBy(*key).orderBy(SEG)).alias("__next_head")
    )
    stepped = seg.select(
        *df.columns,
        SEG,
        POS,
        F.lead(F.lit(1)).over(local).isNotNull().alias("__has_local"),
        *[F.lead(F.col(c)).over(local).alias(f"__local_{c}") for c in columns],
    ).join(per, [*key, SEG])
    at_end = F.col(POS) == F.col("__last")
    return stepped.select(
        *df.columns,
        F.when(at_end, F.col("__next_head").isNotNull()).otherwise(F.col("__has_local")).alias("__has_next"),
        *[
            F.when(at_end, F.col("__next_head")[c]).otherwise(F.col(f"__local_{c}")).alias(f"__next_{c}")
            for c in columns
        ],
    )


def fill_forward(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Replace each NULL in ``columns`` by the last non-NULL value earlier in the key's order."""
    seg = segment_rows(df, key, order)
    upto = Window.partitionBy(*key, SEG).orderBy(POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_known = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(f"__tail_{c}") for c in columns
    ]
    per = seg.groupBy(*key, SEG).agg(*last_known)
    carried = per.select(
        *key,
        SEG,
        *[
            F.last(F.col(f"__tail_{c}"), ignorenulls=True).over(_before(key)).alias(f"__carry_{c}")
            for c in columns
        ],
    )
    local = seg.select(
        *[
            F.last(F.col(c), ignorenulls=True).over(upto).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ],
        SEG,
    )
    filled = local.join(carried, [*key, SEG])
    return filled.select(
        *[
            F.coalesce(F.col(c), F.col(f"__carry_{c}")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )
