"""Ways to lay a table out so that later reads do less work."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.operators.versions import KEY
from easel.sources.catalog import quoted


def save_by_key(df: DataFrame, table: str, path: str, buckets: int, key: Sequence[str] = KEY) -> DataFrame:
    """Save ``df`` as the table ``table`` in the new folder ``path``, dealt into ``buckets`` by key.

    Resolving versions over this table shuffles nothing. Choose ``buckets`` so that each holds some
    hundred megabytes; a key always lies in one bucket.
    """
    dealt = df.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
    dealt.option("path", path).mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(quoted(table))


def write_clustered(df: DataFrame, path: str, column: str, files: int) -> None:
    """Write ``df`` to the new folder ``path`` with equal values of ``column`` side by side.

    A filter on a value then reads the few files whose range holds it, and bloom filters rule out most
    of these if the value is not there. A frequent value is spread over several files.
    """
    ranges = df.repartitionByRange(files, column, F.monotonically_increasing_id()).sortWithinPartitions(column)
    ranges.write.option(f"parquet.bloom.filter.enabled#{column}", "true").mode("errorifexists").parquet(path)


def footer_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``table_name`` and ``row_count`` of Parquet folders, from their files' footers: no column is read."""
    session = spark.newSession()  # the settings below concern these scans only
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    counts = [
        # A folder without rows gives NULL, which Spark holds impossible for a count and so would not coalesce.
        session.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.greatest("rows", F.lit(0)).cast("long").alias("row_count"))
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)
