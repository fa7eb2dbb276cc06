"""Feature matches: scores, NULL ordering, overflow, per-season top-k, frequencies, positions."""

from __future__ import annotations

import datetime as dt

from easel.functions.flags import any_flag, match_count

T1 = dt.datetime(2024, 1, 1)
SCHEMA = (
    "season int, episode int, title string, waterfall boolean, mountain boolean, clouds boolean, "
    "ingestion_timestamp timestamp, source_file_name string"
)


def test_match_count_of_all_flags_does_not_overflow(spark):
    names = [f"f{i}" for i in range(67)]
    df = spark.createDataFrame([tuple([True] * 67)], ", ".join(f"{n} boolean" for n in names))
    assert df.select(match_count(names)).first()[0] == 67
    assert df.select(any_flag(names)).first()[0] is True
