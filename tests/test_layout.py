"""Table layouts: what later reads no longer do. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from easel.operators.versions import latest_per_key
from easel.sources.layout import footer_counts, save_by_key, write_clustered


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_resolve_without_a_shuffle(spark, tmp_folder):
    rows = spark.range(2_000).select(
        (F.col("id") % 7).cast("int").alias("season"),
        (F.col("id") % 13).cast("int").alias("episode"),
        F.timestamp_seconds("id").alias("ingestion_timestamp"),
        F.lit("a").alias("source_file_name"),
    )
    found = latest_per_key(save_by_key(rows, "versions_by_key", f"{tmp_folder}/t", 4))
    assert "Exchange" not in plan(found) and "Exchange" in plan(latest_per_key(rows))
    assert sorted(found.collect()) == sorted(latest_per_key(rows).collect())


def test_a_filter_reads_a_small_share_of_a_clustered_table(spark, tmp_folder):
    code = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.format_string("c%04d", F.col("id") % 500))
    rows = spark.range(30_000).select("id", code.alias("code"))
    write_clustered(rows, f"{tmp_folder}/t", "code", 20)
    # Without adaptive execution the plan that ran is the one asked for its counts.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = spark.read.parquet(f"{tmp_folder}/t").filter("code = 'c0100'")
        assert len(found.collect()) == rows.filter("code = 'c0100'").count() == 40
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 3_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert spark.read.parquet(f"{tmp_folder}/t").filter("code = 'hot'").select(F.input_file_name()).distinct().count() > 3


def test_counts_come_from_footers(spark, tmp_folder):
    spark.range(70).write.parquet(f"{tmp_folder}/a")
    spark.range(0).write.parquet(f"{tmp_folder}/b")
    found = footer_counts(spark, {"a": f"{tmp_folder}/a", "b": f"{tmp_folder}/b"})
    assert sorted(map(tuple, found.collect())) == [("a", 70), ("b", 0)]
    assert "PushedAggregation: [COUNT(*)]" in plan(found)
