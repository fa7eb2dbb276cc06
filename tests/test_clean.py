"""Cleaning: flags chosen by type, codes parsed, titles recased, empty and clean input kept."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from easel.operators.clean import cast_flags, clean_records, parse_episode, select_by_type
from easel.functions.text import word_case

SCENES = "notes string, barn bigint, episode string, lighthouse bigint, title string, rating int"


@pytest.fixture
def narrow(spark):
    """Three made-up scenes with the flags among the other columns."""
    rows = [
        ("first take", 0, "S12E07", 1, "HARBOUR AT THE EDGE OF NIGHT", 4),
        (None, 1, "S4E11b", None, "old mcarthur barn", 5),
        ("", 0, "S05E002", 0, None, None),
    ]
    return spark.createDataFrame(rows, SCENES)


def test_scenes_are_cleaned(narrow):
    got = {
        (r["season_episode_text"], r["season"], r["episode"], r["title"], r["barn"], r["lighthouse"], r["rating"])
        for r in clean_records(narrow).collect()
    }
    assert got == {
        ("S12E07", 12, 7, "Harbour at the Edge of Night", False, True, 4),
        ("S4E11b", 4, 11, "Old McArthur Barn", True, None, 5),
        ("S05E002", 5, 2, None, False, False, None),
    }


def test_output_types(narrow):
    types = dict(clean_records(narrow).dtypes)
    assert types["season"] == "int" and types["episode"] == "int"
    assert types["lighthouse"] == "boolean" and types["rating"] == "int"


def test_empty_table_cleans_to_nothing(spark):
    empty = spark.createDataFrame([], T.StructType([]))
    assert clean_records(empty).count() == 0


def test_no_flag_columns_means_no_parsing(spark):
    df = spark.createDataFrame([("xS1", "lower title")], "episode string, title string")
    assert clean_records(df).collect() == df.collect()


def test_cleaning_twice_changes_nothing(narrow):
    once = clean_records(narrow)
    twice = clean_records(once)
    assert twice.schema == once.schema
    assert set(twice.collect()) == set(once.collect())


def test_flag_values_other_than_zero_and_one(spark):
    df = spark.createDataFrame(
        [(2,), (-1,), (None,), (0,), (1,)], T.StructType([T.StructField("barn", T.LongType())])
    )
    assert [r[0] for r in cast_flags(df).collect()] == [True, True, None, False, True]


def test_exclusion_list_keeps_long_ids(spark):
    df = spark.createDataFrame([(7, "S01E01", 1)], "file_id bigint, episode string, barn bigint")
    out = cast_flags(df)
    assert dict(out.dtypes)["file_id"] == "bigint"
    assert select_by_type(df).first()["flags"] == {"barn": 1}


def test_on_error_modes(spark):
    df = spark.createDataFrame(
        [("S1E2tail", "T", 1), ("xS1E2", "T", 0), (None, "T", 0), ("S99999999999E1", "T", 0)],
        "episode string, title string, barn bigint",
    )
    assert parse_episode(df, on_error="drop").count() == 1
    kept = parse_episode(df, on_error="null").collect()
    assert len(kept) == 4 and sum(r["season"] is None for r in kept) == 3
    with pytest.raises(Exception):
        parse_episode(df, on_error="fail").collect()
    with pytest.raises(ValueError):
        parse_episode(df, on_error="ignore")


def test_casing_is_a_parameter(spark):
    df = spark.createDataFrame([("S01E01", "ORLA'S COVE", 1)], "episode string, title string, barn bigint")
    assert clean_records(df, casing=word_case).first()["title"] == "Orla'S Cove"
