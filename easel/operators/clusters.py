"""Groups of rows with similar flags, by k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from easel.operators.versions import KEY
from easel.session import cut_lineage


def _grouped(points: DataFrame, k: int) -> DataFrame:
    """``points`` with ``part``, the number of each row's group."""
    distinct = cut_lineage(points.groupBy("point").count(), "points")
    if distinct.count() <= k:
        numbered = distinct.select("point", F.row_number().over(Window.orderBy("point")).alias("part"))
        return points.join(F.broadcast(numbered), "point")  # at most k rows
    features = array_to_vector(F.col("point")).alias("features")
    model = KMeans(k=k, seed=1, maxIter=100, weightCol="count", predictionCol="part").fit(distinct.select(features, "count"))
    return model.transform(points.withColumn("features", features)).drop("features")


def cluster(df: DataFrame, flags: Sequence[str], path: str, key: Sequence[str] = KEY, k: int = 10) -> DataFrame:
    """``key``, ``cluster`` (from 1, larger groups first) and ``distance`` to the group's centre.

    A row is a point with one coordinate for each flag: 1 if true, 0 if false or NULL; equal points
    share a group. With ``k`` distinct points or fewer, each is a group. Writes each group's ``size``
    and its ``shares`` of every flag, which are its centre, to the new folder ``path``.
    """
    point = F.array(*[F.coalesce(F.col(flag), F.lit(False)).cast("double") for flag in flags])
    rows = cut_lineage(_grouped(cut_lineage(df.select(*key, point.alias("point")), "points"), k), "clusters")
    centre = F.array(*[F.avg(F.col("point")[i]) for i in range(len(flags))])
    groups = rows.groupBy("part").agg(F.count(F.lit(1)).alias("size"), centre.alias("centre"))
    groups = cut_lineage(groups.withColumn("cluster", F.row_number().over(Window.orderBy(F.desc("size"), "part"))), "centres")
    names = F.array(*[F.lit(flag) for flag in flags])
    groups.select("cluster", "size", F.map_from_arrays(names, "centre").alias("shares")).write.parquet(path)
    squares = F.zip_with("point", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return rows.join(F.broadcast(groups), "part").select(*key, "cluster", distance.alias("distance"))  # k groups
