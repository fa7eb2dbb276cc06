"""Lineage stamps: when a row was ingested and which file it came from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utc_time(at: dt.datetime) -> dt.datetime:
    """``at`` with a time zone; a time without one is taken as UTC, whatever the host's zone."""
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def stamp_ingestion_time(
    df: DataFrame, name: str = "ingestion_timestamp", at: dt.datetime | None = None
) -> DataFrame:
    """Add the run's ingestion time under ``name``.

    Without ``at`` the value is the query's current timestamp, which Spark fixes once per
    query, so every row of one run carries the same stamp. Pass ``at`` for reproducible runs.
    """
    value = F.current_timestamp() if at is None else F.lit(utc_time(at)).cast("timestamp")
    return df.withColumn(name, value)


def stamp_source_file(df: DataFrame, name: str = "source_file_name") -> DataFrame:
    """Add each row's source file URI under ``name`` (``file:///a%20b.csv`` style).

    Call it directly on a file scan, before any union, join or shuffle: after those Spark no
    longer knows which file a row came from.
    """
    return df.withColumn(name, F.input_file_name())


def uri_of_path(path_col: str = "path"):
    """A landing path written as a URI: spaces percent-encoded, everything else as given."""
    return F.replace(F.col(path_col), F.lit(" "), F.lit("%20"))
