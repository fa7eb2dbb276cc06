"""A tiny catalogue (raw rows, landing listing, ledger, run log) built in memory for tests.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

RAW = "file_id bigint, episode string, title string, waterfall bigint, mountain bigint, clouds bigint, notes string"
LANDING = "file_id bigint, path string, landed_at timestamp, size_bytes bigint, etag string, header string"
LEDGER = (
    "file_id bigint, path string, etag string, size_bytes bigint, landed_at timestamp, "
    "run_id bigint, ingestion_timestamp timestamp"
)
RUNS = (
    "run_id bigint, job_name string, started_at timestamp, finished_at timestamp, status string, "
    "attempt int, arguments string, error_message string"
)
HEADER = "EPISODE,TITLE,WATERFALL,MOUNTAIN,CLOUDS"


def day(d: int, h: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, d, h)


def write_catalogue(spark: SparkSession, folder: str) -> None:
    raw = [
        (1, "S01E01", '"QUIET COVE"', 1, 0, 0, None),
        (1, "S01E01", '"QUIET COVE"', 1, 0, 0, None),
        (1, "S01E02", '"RED FOX"', 0, 1, 1, None),
        (1, "xS01E02", "JUNK", 1, 1, 1, None),
        (2, "S01E02", '"RED FOX"', 0, 0, 0, None),
        (2, "S1E3", "MT. MCALDER", 0, 1, 0, None),
        (3, "S01E03", "MT. MCALDER", 1, 1, 1, "late fix"),
        (4, "S02E01", "NEW ONE", 1, None, 0, None),
        (5, "S01E01", '"QUIET COVE"', 0, 0, 1, None),
    ]
    landing = [
        (1, "s3://b/raw/batch=2024-01-01/a.csv", day(1), 100, "e1", HEADER),
        (2, "s3://b/raw/batch=2024-01-02/b b.csv", day(2), 100, "e2", HEADER),
        (3, "s3://b/raw/batch=2024-01-03/c.csv", day(3), 100, "e3", HEADER + ",NOTES"),
        (4, "s3://b/raw/batch=2024-01-04/d.csv", day(4), 100, "e4", HEADER),
        (5, "s3://b/raw/batch=2024-01-01/a.csv", day(5), 120, "e5", HEADER),
    ]
    ledger = [
        (1, "s3://b/raw/batch=2024-01-01/a.csv", "e1", 100, day(1), 10, day(1, 6)),
        (2, "s3://b/raw/batch=2024-01-02/b b.csv", "e2", 100, day(2), 11, day(2, 6)),
        (2, "s3://b/raw/batch=2024-01-02/b b.csv", "e2", 100, day(2), 11, day(2, 6)),
        (3, "s3://b/raw/batch=2024-01-03/c.csv", "e3", 100, day(3), 12, day(3, 6)),
        (3, "s3://b/raw/batch=2024-01-03/c.csv", "e3", 100, day(3), 13, day(3, 9)),
    ]
    runs = [
        (10, "ingest", day(1, 6), day(1, 7), "SUCCEEDED", 1, "{}", None),
        (11, "ingest", day(2, 6), day(2, 7), "SUCCEEDED", 1, "{}", None),
        (12, "ingest", day(3, 6), day(3, 7), "FAILED", 1, "{}", "boom"),
        (13, "ingest", day(3, 9), None, "RUNNING", 2, "{}", None),
    ]
    for name, rows, schema in (
        ("painting_rows", raw, RAW),
        ("landing_files", landing, LANDING),
        ("ingest_ledger", ledger, LEDGER),
        ("ingest_runs", runs, RUNS),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
