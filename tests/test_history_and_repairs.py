"""Validity periods, holes in seasons, features shown together, and repairs of the processed table.

The catalogue is the small made-up one of ``tests/catalogue.py``; expected rows are worked out by hand.
"""

from __future__ import annotations

import pytest
from catalogue import day, write_catalogue
from pyspark.sql import functions as F

from easel.operators.audit import missing_episodes
from easel.operators.versions import validity_periods
from easel.plans import jobs, repair


@pytest.fixture
def catalogue(spark, tmp_folder):
    write_catalogue(spark, tmp_folder)
    return tmp_folder


def test_periods_join_equal_states_and_reopen_after_a_change(spark):
    rows = [
        (1, 1, day(1), "a", "Fog", True, None),
        (1, 1, day(2), "a", "Fog", True, None),
        (1, 1, day(3), "a", "Fog", False, None),
        (1, 1, day(3), "b", "Fog", None, None),
        (1, 1, day(4), "a", "Fog", True, None),
        (1, 2, day(2), "a", None, None, "n"),
    ]
    schema = "season int, episode int, ingestion_timestamp timestamp, source_file_name string, title string, barn boolean, notes string"
    found = validity_periods(spark.createDataFrame(rows, schema), ["title", "barn", "notes"]).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:3]) == [
        (1, 1, day(1), day(3), "Fog", True, None),
        (1, 1, day(3), day(4), "Fog", None, None),
        (1, 1, day(4), None, "Fog", True, None),
        (1, 2, day(2), None, None, None, "n"),
    ]


def test_holes_of_seasons(spark):
    keys = [(1, 0), (1, 3), (1, 3), (1, 4), (1, 8), (2, 1), (2, 2), (3, 0), (4, 2)]
    found = missing_episodes(spark.createDataFrame(keys, "season int, episode int"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (1, 5, 7), (4, 1, 1)]


def test_copies_of_unsuccessful_runs_go_unless_they_are_the_only_ones(spark):
    ledger = spark.createDataFrame([(1, 10), (1, 11), (2, 11), (3, 10), (3, 10), (4, 99)], "file_id bigint, run_id bigint")
    runs = spark.createDataFrame([(10, "SUCCEEDED"), (11, "FAILED")], "run_id bigint, status string")
    kept = repair.without_uncommitted_copies(ledger, runs).select("file_id", "run_id")
    assert sorted(map(tuple, kept.distinct().collect())) == [(1, 10), (2, 11), (3, 10), (4, 99)]
    assert repair.without_uncommitted_copies(kept, runs).count() == kept.count() == 5


def test_a_failed_repair_leaves_the_old_content(spark, catalogue):
    rows = jobs.remove_uncommitted_rows(spark, catalogue, "repair_case")
    before = sorted((r["season"], r["episode"], r["ingestion_timestamp"]) for r in rows.collect())
    assert len(before) == 7
    failing = spark.range(1).select(F.raise_error(F.lit("stop")).cast("string").alias("title"))
    with pytest.raises(Exception, match="stop"):
        repair.replace_content(spark, "repair_case", failing, f"{catalogue}/failed")
    assert spark.table("repair_case").count() == 7


def test_rejected_rows_are_recovered_once(spark, tmp_folder):
    rejected = [(1, "s07e04", "FOG", 1), (1, " S07E05 ", "FOG", 0), (1, "xS01E02", "FOG", 1), (1, None, "FOG", 1), (2, "s01e01", "FOG", 1)]
    df = spark.createDataFrame(rejected, "file_id bigint, episode string, title string, barn bigint").withColumn("notes", F.lit("n"))
    repair.replace_content(spark, "rejected_case", df, f"{tmp_folder}/rejected")
    writes = spark.createDataFrame(
        [(1, 5, day(1), "a"), (1, 6, day(2), "a")], "file_id bigint, run_id bigint, ingestion_timestamp timestamp, source_file_name string"
    )
    found = repair.recover_rejected(spark, "rejected_case", writes, f"{tmp_folder}/processed", f"{tmp_folder}/rest")
    assert sorted(map(tuple, found.collect())) == [
        (7, 4, "s07e04", "Fog", True, "n", day(1), "a"),
        (7, 4, "s07e04", "Fog", True, "n", day(2), "a"),
        (7, 5, " S07E05 ", "Fog", False, "n", day(1), "a"),
        (7, 5, " S07E05 ", "Fog", False, "n", day(2), "a"),
    ]
    assert {r["episode"] for r in spark.table("rejected_case").collect()} == {"xS01E02", None, "s01e01"}
    again = repair.recover_rejected(spark, "rejected_case", writes, f"{tmp_folder}/processed", f"{tmp_folder}/rest2")
    assert again.count() == 0
    assert spark.read.parquet(f"{tmp_folder}/processed").count() == 4
