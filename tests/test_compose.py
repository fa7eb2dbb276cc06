"""Transform chains and callers' record functions."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F
from easel.operators.lineage import stamp_ingestion_time

# Made-up ferry crossings.
CROSSINGS = [("north", 40, None), ("south", 25, "fog"), ("island", 90, "swell")]
CROSSING = "route string, minutes int, remark string"


def test_stamps_share_one_value_within_the_run(spark):
    df = spark.range(50).repartition(5)
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = stamp_ingestion_time(df, name="loaded-at").select(F.col("`loaded-at`")).distinct().collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(stamps) == 1
    assert start - dt.timedelta(seconds=1) <= stamps[0][0] <= end + dt.timedelta(seconds=1)


def test_a_time_without_a_zone_is_utc_on_any_host(spark, monkeypatch):
    noon = dt.datetime(2025, 6, 1, 12)
    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        stamped = stamp_ingestion_time(spark.range(1), at=noon).select(F.unix_timestamp("ingestion_timestamp"))
        assert stamped.first()[0] == noon.replace(tzinfo=dt.timezone.utc).timestamp()
    finally:
        monkeypatch.undo()
        time.tzset()
