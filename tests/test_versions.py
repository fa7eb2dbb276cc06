"""Version resolution: newest row per key, ties, filters after resolution, gaps and fills."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from easel.operators.versions import (
    fill_missing_flags,
    flag_corrections,
    latest_per_key,
    merge_versions,
    number_versions,
    table_as_of,
)

SCHEMA = (
    "season int, episode int, season_episode_text string, title string, "
    "waterfall boolean, mountain boolean, clouds boolean, notes string, "
    "ingestion_timestamp timestamp, source_file_name string"
)
T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture
def history(spark):
    return rows(
        spark,
        [
            (1, 1, "S01E01", "Old", True, False, False, None, T1, "a.csv"),
            (1, 1, "S01E01", "New", False, False, False, None, T2, "b.csv"),
            (1, 2, "S01E02", "Tie A", True, None, None, None, T2, "a.csv"),
            (1, 2, "S01E02", "Tie B", False, True, None, None, T2, "c.csv"),
            (2, 5, "S2E5", "Only", None, None, True, "n", T3, "d.csv"),
            (2, 5, "S02E05", "Only", None, None, True, "n", T1, "e.csv"),
        ],
    )


def test_newest_wins_and_file_breaks_ties(history):
    latest = {(r["season"], r["episode"]): r for r in latest_per_key(history).collect()}
    assert latest[(1, 1)]["title"] == "New"
    assert latest[(1, 2)]["title"] == "Tie B"
    assert latest[(2, 5)]["season_episode_text"] == "S2E5"
    assert len(latest) == 3


def test_latest_is_idempotent_and_layout_free(history):
    once = sorted(latest_per_key(history).collect())
    assert sorted(latest_per_key(latest_per_key(history)).collect()) == once
    for n in (1, 3, 7):
        shuffled = history.repartition(n, F.rand(seed=n))
        assert sorted(latest_per_key(shuffled).collect()) == once


def test_exact_repeats_are_one_key(spark):
    r = (1, 1, "S01E01", "T", True, True, True, None, T1, "a.csv")
    assert latest_per_key(rows(spark, [r, r, r])).count() == 1


def test_version_numbers_have_no_gaps(history):
    nums = {}
    for r in number_versions(history).collect():
        nums.setdefault((r["season"], r["episode"]), []).append(r["version_num"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in nums.values())


def test_table_as_of(history):
    old = {(r["season"], r["episode"]): r["title"] for r in table_as_of(history, T1).collect()}
    assert old == {(1, 1): "Old", (2, 5): "Only"}
    later = dt.datetime(2030, 1, 1)
    assert sorted(table_as_of(history, later).collect()) == sorted(latest_per_key(history).collect())


def test_fill_missing_flags_from_older_versions(spark):
    df = rows(
        spark,
        [
            (1, 1, "S01E01", "T", True, False, None, None, T1, "a.csv"),
            (1, 1, "S01E01", "T", None, True, None, None, T2, "b.csv"),
            (1, 1, "S01E01", "T", None, None, None, None, T3, "c.csv"),
        ],
    )
    filled = {r["ingestion_timestamp"]: r for r in fill_missing_flags(df, ["waterfall", "mountain", "clouds"]).collect()}
    assert (filled[T1]["waterfall"], filled[T1]["mountain"]) == (True, False)
    assert (filled[T2]["waterfall"], filled[T2]["mountain"]) == (True, True)
    assert (filled[T3]["waterfall"], filled[T3]["mountain"], filled[T3]["clouds"]) == (True, True, None)


def test_flag_corrections(spark):
    df = rows(
        spark,
        [
            (1, 1, "S01E01", "T", True, False, None, None, T1, "a.csv"),
            (1, 1, "S01E01", "T", False, False, True, None, T2, "b.csv"),
            (1, 1, "S01E01", "T", False, False, True, None, T2, "b.csv"),
        ],
    )
    got = sorted(
        (r["flag"], r["old_value"], r["new_value"])
        for r in flag_corrections(df, ["waterfall", "mountain", "clouds"]).collect()
    )
    assert got == [("clouds", None, True), ("waterfall", True, False)]


def test_merge_order_does_not_matter(history):
    a = history.filter(F.col("ingestion_timestamp") <= T1)
    b = history.filter(F.col("ingestion_timestamp") > T1)
    ab = sorted(merge_versions(merge_versions(None, a), b).collect())
    ba = sorted(merge_versions(merge_versions(None, b), a).collect())
    assert ab == ba == sorted(latest_per_key(history).collect())
    assert sorted(merge_versions(latest_per_key(history), b).collect()) == ab


def test_corrections_summary(spark):
    from easel.operators.versions import summarise_corrections

    df = rows(
        spark,
        [
            (1, 1, "S01E01", "T", True, False, None, None, T1, "a.csv"),
            (1, 1, "S01E01", "T", False, False, True, None, T2, "b.csv"),
            (1, 2, "S01E02", "T", True, False, None, None, T1, "a.csv"),
            (1, 2, "S01E02", "T", False, False, None, None, T3, "c.csv"),
        ],
    )
    flags = ["waterfall", "mountain", "clouds"]
    got = {
        (r["flag"], r["old_value"], r["new_value"]): (r["changes"], r["keys"])
        for r in summarise_corrections(flag_corrections(df, flags)).collect()
    }
    assert got == {("waterfall", True, False): (2, 2), ("clouds", None, True): (1, 1)}
