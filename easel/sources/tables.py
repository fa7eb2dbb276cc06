"""The catalogue's tables as Parquet in one folder.

A catalogue folder holds ``<name>.parquet`` for each table:

* ``painting_rows``: one row per data line of a landing file, columns aligned by name.
* ``landing_files``: one row per object version that landed in the raw folder.
* ``ingest_ledger``: one row per landing file written to the processed table by a run.
* ``ingest_runs``: one row per run of the ingest job.
* ``retyped_rows``: lines typed again by hand from printed records, not ingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_ROWS = "painting_rows"
LANDING_FILES = "landing_files"
LEDGER = "ingest_ledger"
RUNS = "ingest_runs"
RETYPED_ROWS = "retyped_rows"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a catalogue folder."""
    return spark.read.parquet(table_path(folder, name))
