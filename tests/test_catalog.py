"""Catalog registration follows the folder, its new files and its new columns."""

from __future__ import annotations

import os

from easel.sources.catalog import register_parquet, table_name_for


def test_table_names_follow_the_folder():
    assert table_name_for("s3://bucket/processed-paintings/") == "processed_paintings"


def test_registration_follows_location_files_and_columns(spark, tmp_folder):
    first = os.path.join(tmp_folder, "one", "processed-paintings")
    second = os.path.join(tmp_folder, "two", "processed-paintings")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(first)
    spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string").write.parquet(second)
    name = register_parquet(spark, first)
    assert spark.table(name).count() == 1
    assert register_parquet(spark, second) == name
    assert sorted(r["k"] for r in spark.table(name).collect()) == [2, 3]
    spark.createDataFrame([(4, "d", "note")], "k int, v string, notes string").write.mode("append").parquet(second)
    register_parquet(spark, second)
    rows = {r["k"]: r["notes"] for r in spark.table(name).collect()}
    assert rows == {2: None, 3: None, 4: "note"}
