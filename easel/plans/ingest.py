"""The incremental ingest job and its variants.

A run (1) fixes the list of files it will read, once, (2) cleans and stamps their rows,
(3) appends the valid rows to the processed Parquet folder and the rejected rows to a
quarantine folder, (4) records the written files in its own ledger folder, (5) commits by
recording itself as SUCCEEDED, and (6) refreshes the processed table's registration. Data is
written before progress is recorded, so a crash leaves at worst duplicate copies, which version
resolution hides, and never a committed file whose rows are missing.

Which files a run reads is a rule over the landing listing and the ledger:

* ``committed``: files without a ledger row from a SUCCEEDED run (the normal job);
* ``changed``: listing entries (path, etag, size, landing time) absent from the ledger, which
  also takes files replaced in place as new versions;
* ``left_over``: files a stopped run wrote but no SUCCEEDED run committed (restart).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from easel.functions.codes import invalid_reason
from easel.operators.clean import cast_flags, parse_episode
from easel.operators.lineage import uri_of_path, utc_time
from easel.plans.runs import SUCCEEDED, committed_files, succeeded_runs
from easel.schema import DEFAULT_EXCLUDE, PROCESSED_HEAD, PROCESSED_TAIL, clean_flag_columns
from easel.session import cut_lineage
from easel.sources.catalog import register_parquet
from easel.sources.parquet import append_parquet

LISTING = ("file_id", "path", "etag", "size_bytes", "landed_at")


@dataclass(frozen=True)
class IngestTarget:
    """Where a run writes: processed rows, rejected rows, its ledger and its run log."""

    processed: str
    quarantine: str
    ledger: str
    runs: str
    table: str | None = None


def uncommitted(landing: DataFrame, ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Files with no ledger row from a SUCCEEDED run."""
    return landing.join(committed_files(ledger, runs), "file_id", "left_anti")


def changed(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listing entries whose (path, etag, size, landing time) no ledger row has, any status."""
    seen = ledger.select("path", "etag", "size_bytes", "landed_at").distinct()
    return landing.join(seen, ["path", "etag", "size_bytes", "landed_at"], "left_anti")


def stopped_run(runs: DataFrame) -> int:
    """The run still marked RUNNING (the latest one if several), treated as stopped."""
    row = runs.filter(F.col("status") == "RUNNING").agg(F.max("run_id").alias("r")).first()
    if row is None or row["r"] is None:
        raise ValueError("no RUNNING run to resume")
    return int(row["r"])


def left_over(landing: DataFrame, ledger: DataFrame, runs: DataFrame, run_id: int) -> DataFrame:
    """Files the stopped run ``run_id`` wrote that no SUCCEEDED run committed."""
    wrote = ledger.filter(F.col("run_id") == F.lit(run_id)).select("file_id").distinct()
    return landing.join(wrote, "file_id", "left_semi").join(
        committed_files(ledger, runs), "file_id", "left_anti"
    )


def batch_rows(
    raw: DataFrame, files: DataFrame, at: dt.datetime, exclude: Iterable[str] = DEFAULT_EXCLUDE
) -> DataFrame:
    """The processed rows a run writes for ``files``: valid rows, cleaned and stamped ``at``."""
    staged = stage_rows(raw, files, at, exclude)
    return valid_part(staged)


def stage_rows(
    raw: DataFrame, files: DataFrame, at: dt.datetime, exclude: Iterable[str] = DEFAULT_EXCLUDE
) -> DataFrame:
    """Every raw row of ``files``, cleaned and stamped, with the raw title and a reject reason.

    One pass computes both what a run appends (rows whose reason is NULL) and what it sets
    aside, so the parsing and casing work is done once per run.
    """
    chosen = raw.join(files.select("file_id"), "file_id", "left_semi").select(
        "*", F.col("title").alias("__raw_title"), invalid_reason("episode").alias("__reason")
    )
    cleaned = parse_episode(cast_flags(chosen, exclude), on_error="null")
    writes = files.select(
        "file_id",
        F.lit(utc_time(at)).cast("timestamp").alias("ingestion_timestamp"),
        uri_of_path("path").alias("source_file_name"),
    )
    return cleaned.join(writes, "file_id")


def valid_part(staged: DataFrame) -> DataFrame:
    """The rows of a staged batch that are appended, in processed-table column order."""
    flags = clean_flag_columns(staged)
    tail = [c for c in PROCESSED_TAIL if c in staged.columns]
    return staged.filter(F.col("__reason").isNull()).select(*PROCESSED_HEAD, *flags, *tail)


def rejected_part(staged: DataFrame) -> DataFrame:
    """The rows of a staged batch that go to quarantine, as the raw rows and a reason."""
    return staged.filter(F.col("__reason").isNotNull()).select(
        "file_id",
        F.col("season_episode_text").alias("episode"),
        F.col("__raw_title").alias("title"),
        F.col("__reason").alias("reason"),
    )


def next_run_id(runs: DataFrame) -> int:
    row = runs.agg(F.max("run_id").alias("r")).first()
    return int(row["r"] or 0) + 1


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)


def run_ingest(
    spark: SparkSession,
    raw: DataFrame,
    files: DataFrame,
    target: IngestTarget,
    run_id: int,
    at: dt.datetime,
    job_name: str = "ingest",
    exclude: Iterable[str] = DEFAULT_EXCLUDE,
) -> DataFrame:
    """Run one ingest over ``files`` (listing rows) and return the rows it appended.

    The file list is materialised once at the start, so a file landing mid-run is neither
    read nor recorded; the cleaned rows are materialised once, so the appended rows and the
    quarantined rows come from one pass over the raw rows. Steps run in order and an
    exception stops the later ones; progress is committed only after the data and the ledger
    rows are written.
    """
    fixed = cut_lineage(files.select(*LISTING), "pending")
    staged = cut_lineage(stage_rows(raw, fixed, at, exclude), "staged")
    batch = valid_part(staged)
    append_parquet(rejected_part(staged), target.quarantine)
    wrote = append_parquet(batch, target.processed)
    ledger_rows = fixed.select(
        *LISTING,
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(utc_time(at)).cast("timestamp").alias("ingestion_timestamp"),
    )
    append_parquet(ledger_rows, target.ledger)
    finished = dt.datetime.now(dt.timezone.utc)
    log = spark.createDataFrame([(run_id, job_name, utc_time(at), finished, SUCCEEDED)], RUN_LOG_SCHEMA)
    log.write.mode("append").parquet(target.runs)
    if not wrote:
        return spark.createDataFrame([], batch.schema)
    if target.table:
        register_parquet(spark, target.processed, target.table)
    return spark.read.parquet(target.processed).filter(
        F.col("ingestion_timestamp") == F.lit(utc_time(at)).cast("timestamp")
    )


def committed_ledger(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Ledger rows of SUCCEEDED runs only."""
    return ledger.join(succeeded_runs(runs), "run_id", "left_semi")
